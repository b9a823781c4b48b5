"""Builders for small test corpora. All words and texts are synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from isotherm.llm.definitions import read_corpus_sql
from tests.comparing import assert_same_table

_TEXT = pa.string()
_LONG = pa.int64()
_INT = pa.int32()
SCHEMAS = {
    "documents": {
        "doc_id": _LONG,
        "text": _TEXT,
        "source": _TEXT,
        "lang": _TEXT,
        "n_chars": _LONG,
    },
    "labels": {"doc_id": _LONG, "quality": _INT, "toxic": _INT},
    "benchmark": {"item_id": _LONG, "text": _TEXT},
    "pages": {"page_id": _LONG, "url": _TEXT, "html": _TEXT},
}

_SYLLABLES = "ba de fi go hu ja ké lo mi nü po qua ri sa te vo".split()


def generate_text(seed: int | str, num_words: int) -> str:
    """Generate seeded random text from a large synthetic vocabulary."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_words(text: str, *indices: int) -> str:
    """Replace the words at ``indices`` with placeholders that ``generate_text`` never produces."""
    words = text.split(" ")
    for index in indices:
        words[index] = f"xx{index}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "ÉCOLE École école İ ß ǅ K",
    "no\u00a0break\u2003em\u3000wide\u0085next\x1fseparator\x00null",
    "😀 astral 𝒳 and 漢字 with e\u0301 marks \U0010ffff",
    "it's  they'll\n\n\n  'quoted'. Why?! <|endoftext|> a<|endoftext|>b  \n<|endoftext|>  ",
    "#*$%&|<> ### | | a_b-c 3.14 x\r\nx\r\nx\n \n \nx",
    "a b c d e a b c d e a b c d e f",
    "same " * 400,
    "w" * 70_000,
    generate_text("long", 30_000),
]


def table(table_name: str, rows) -> pa.Table:
    """Build a corpus table from tuples, filling missing trailing values with null."""
    schema = pa.schema(SCHEMAS[table_name])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(spark: SparkSession, table_name: str, rows) -> DataFrame:
    """Build a corpus table as a DataFrame with three partitions."""
    return spark.createDataFrame(table(table_name, rows)).repartition(3)


def documents(spark: SparkSession, texts) -> DataFrame:
    """Build a documents DataFrame with sequential IDs starting at 0."""
    return make_df(spark, "documents", enumerate(texts))


def write_corpus(output_dir: Path, **rows) -> str:
    """Write all corpus tables to a directory as Parquet; unspecified tables are empty."""
    for table_name in SCHEMAS:
        pq.write_table(
            table(table_name, rows.get(table_name, [])),
            output_dir / f"{table_name}.parquet",
        )
    return str(output_dir)


def read_texts(data_dir: str) -> dict[int, str]:
    """Return texts keyed and sorted by ``doc_id``, replacing nulls with empty strings."""
    rows = pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    return {row["doc_id"]: row["text"] or "" for row in rows}


def assert_matches_sql(result: pa.Table, query_name: str, data_dir: str) -> None:
    """Assert that a result matches a SQL definition, comparing only the columns the SQL returns."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
            )
        expected = connection.sql(read_corpus_sql(query_name)).to_arrow_table()
    assert expected.num_rows > 0
    assert_same_table(result.select(expected.column_names), expected, tolerance=1e-6)
