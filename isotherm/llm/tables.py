"""Input tables for the corpus queries, stored as ``<data_dir>/<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from isotherm.schema import require_columns

REQUIRED_COLUMNS = {
    "documents": ["doc_id", "text"],
    "labels": ["doc_id"],
    "benchmark": ["item_id", "text"],
    "pages": ["page_id", "url", "html"],
    "conversations": ["conv_id", "turn", "role", "text"],
}


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with all its columns, raising an error if a required column is missing."""
    df = spark.read.parquet(f"{data_dir}/{table}.parquet")
    require_columns(df, table, REQUIRED_COLUMNS[table])
    return df
