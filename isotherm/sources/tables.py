"""Readers for input tables stored as ``<table>.parquet`` files or directories."""

from pyspark.sql import DataFrame, SparkSession

from isotherm.schema import TABLE_SCHEMAS, require_columns


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table and cast it to its ``TABLE_SCHEMAS`` schema. Raise if a column is missing."""
    df = spark.read.parquet(f"{data_dir}/{table_name}.parquet")
    schema = TABLE_SCHEMAS[table_name]
    require_columns(df, table_name, list(schema))
    return df.selectExpr(
        *(f"CAST({name} AS {dtype}) AS {name}" for name, dtype in schema.items())
    )


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read multiple tables from ``data_dir`` in the given order."""
    return [read_table(spark, data_dir, table_name) for table_name in table_names]
