"""Report ordering and top-N selection per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from isotherm.functions.text import report_sort_key


def order_report(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Sort rows by ``state`` and two-character ``month``, adding the row number as ``position``.

    The input is already aggregated to twelve rows per state. Each ``partition_by`` group is a
    separate report, numbered from 1.
    """
    window = Window.partitionBy(*partition_by).orderBy(
        report_sort_key(col("state"), col("month"))
    )
    return df.withColumn("position", F.row_number().over(window)).orderBy(
        *partition_by, "position"
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], n: int
) -> DataFrame:
    """Keep each group's first ``n`` rows by ``order``, numbered from 1 in ``position``.

    Groups are limited within each input partition, so no group is shuffled in full. Spark does
    this itself up to its window group limit threshold; for larger ``n`` it is done explicitly here.
    """

    def limit_per_group(input_df: DataFrame, *partition_by: str | Column) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_by).orderBy(*order)
        )
        return input_df.withColumn("position", row_number).where(col("position") <= n)

    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = limit_per_group(df, *keys, spark_partition_id())
    return limit_per_group(df, *keys)
