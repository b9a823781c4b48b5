"""Pipeline that turns raw documents into a store of training tokens.

Each stage takes a session, the previous stage's output, and the input table directory. All
stages but the last preserve the input columns, regardless of column names or null values.
Every stage processes full texts and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from isotherm.llm.decontamination import drop_contaminated
from isotherm.llm.quality import drop_low_quality
from isotherm.llm.queries import (
    quality_model,
    plan_standard_mix,
    write_and_checksum_tokens,
)
from isotherm.llm.simhash import drop_near_duplicates
from isotherm.llm.tables import read_corpus_table
from isotherm.sources.workspace import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts.

    The tree model is trained on the labelled documents in ``sf_dir``. Rows are scored
    independently.
    """
    return drop_low_quality(docs, quality_model(spark, sf_dir))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping the row with the lowest id per near-duplicate group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the benchmark in ``sf_dir``. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight, returning each distinct document at most twice.

    A null source is treated as its own source. Texts with no words are never sampled.
    """
    return plan_standard_mix(docs).apply(docs)


def write_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write each row's token ids, and return ``doc_id, start, n_tokens, ids_crc32`` as read back.

    Duplicate documents are written once per row. A null text is written as just the end token id.
    """
    return write_and_checksum_tokens(docs)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("benchmark_decontamination", keep_uncontaminated),
    ("source_mixing", mix_sources),
    ("token_id_output", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
