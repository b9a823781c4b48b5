"""Repartitioning and skew handling for work that Spark does not distribute well by default."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, pmod, spark_partition_id, xxhash64

from isotherm.operators.projection import with_columns_once
from isotherm.schema import SITE_KEY
from isotherm.sources.workspace import materialize

# Sorting or grouping this many readings takes 100-200 MB per task.
_ROWS_PER_TASK = 1_000_000

# A task streams its rows to at most this many shuffle partitions. Above that, it buffers them all.
_BYPASS_MERGE_THRESHOLD_KEY = "spark.shuffle.sort.bypassMergeThreshold"

_SHARE_COLUMN = "site_share"
_TASK_COLUMN = "period_task"


def get_partition_count(df: DataFrame, rows: int = 0) -> int:
    """Return the session's shuffle partition count, increased if needed to fit ``rows`` rows."""
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, math.ceil(rows / _ROWS_PER_TASK))


def spread(df: DataFrame, *keys: str, rows: int = 0) -> DataFrame:
    """Hash partition by ``keys`` with an explicit partition count, which AQE will not coalesce.

    This suits small inputs with expensive per-row work. Given an estimated row count in ``rows``,
    it also bounds how much each task has to sort or group.
    """
    return df.repartition(get_partition_count(df, rows), *keys)


def repartition_by_key_range(df: DataFrame, *keys: str, rows: int) -> DataFrame:
    """Range partition by ``keys``, using the estimated count ``rows`` to bound partition size."""
    return df.repartitionByRange(get_partition_count(df, rows), *keys)


def repartition_by_site(
    df: DataFrame, readings: DataFrame, period: Column | None = None
) -> DataFrame:
    """Shuffle rows derived from ``readings`` into bounded partitions for grouping by site and day.

    Most groups are single rows, so map-side aggregation would hold a whole input split in memory
    for no benefit. Each site's rows are co-located, which avoids later shuffles by site, unless
    resends push a site over ``_ROWS_PER_TASK``. The readings are counted eagerly to detect this.
    In that case every site is salted across all partitions, with the salt in ``_SHARE_COLUMN``.

    ``period`` must be a low-cardinality, non-null function of ``obs_date``, such as the month. If
    given, sites are co-located only within a period, and each partition spans as few as possible.
    """
    site_stats = (
        readings.groupBy(*SITE_KEY)
        .count()
        .selectExpr("sum(count) AS rows", "max(count) AS most")
    )
    rows, max_site_rows = site_stats.fillna(0).first()
    rows = _effective_row_count(rows, period)
    if max_site_rows <= _ROWS_PER_TASK:
        return _hash_partition_sites(
            _repartition_large_splits(df, readings, SITE_KEY, rows),
            readings,
            rows,
            period,
        )
    df = _repartition_large_splits(df, readings, df.columns, rows)
    num_partitions = get_partition_count(df, rows)
    return df.withColumn(
        _SHARE_COLUMN, pmod(F.hash(*df.columns), num_partitions)
    ).repartitionById(num_partitions, _SHARE_COLUMN)


def _effective_row_count(rows: int, period: Column | None) -> int:
    """Adjust a row count for row size: the period and partition ID columns add a third."""
    return rows if period is None else rows * 4 // 3


def _hash_partition_sites(
    df: DataFrame, readings: DataFrame, rows: int, period: Column | None
) -> DataFrame:
    """Hash sites across all partitions, or across a range proportional to each period's size."""
    if period is None:
        return spread(df, *SITE_KEY, rows=rows)
    num_partitions = get_partition_count(df, rows)
    period_rows = col("period_rows")
    date_counts = readings.groupBy("obs_date").count()
    period_ranges = (
        date_counts.groupBy(period.alias("period"))
        .agg(F.sum("count").alias("period_rows"))
        .withColumn(
            "rows_before",
            F.sum(period_rows).over(Window.orderBy("period")) - period_rows,
        )
        .withColumn("all_rows", F.sum(period_rows).over(Window.partitionBy()))
    )
    row_offset = col("rows_before") + pmod(xxhash64(*SITE_KEY), period_rows)
    return (
        df.withColumn("period", period)
        .join(broadcast(period_ranges), "period")
        .select(
            *df.columns,
            "period",
            (row_offset / col("all_rows") * num_partitions)
            .cast("int")
            .alias(_TASK_COLUMN),
        )
        .repartitionById(num_partitions, _TASK_COLUMN)
    )


def _repartition_large_splits(
    df: DataFrame, readings: DataFrame, keys: list[str], rows: int
) -> DataFrame:
    """Add a bypass-merge shuffle first if the main shuffle would buffer a large input split.

    Spark splits files by bytes, so a split of well-compressed ``readings`` has tens of millions
    of rows. The extra shuffle is added only if it more than halves what a task has to buffer.
    """
    bypass_threshold = int(df.sparkSession.conf.get(_BYPASS_MERGE_THRESHOLD_KEY, "200"))
    if not 0 < bypass_threshold < get_partition_count(df, rows):
        return df
    split_counts = readings.groupBy(spark_partition_id()).count()
    max_split_rows = split_counts.agg(F.max("count")).first()[0] or 0
    if max_split_rows <= 2 * max(_ROWS_PER_TASK, rows / bypass_threshold):
        return df
    # Without a generator between the two shuffles, Spark would optimise away the first.
    passthrough_columns = {name: col(name) for name in SITE_KEY}
    return with_columns_once(
        df.repartition(bypass_threshold, *keys), **passthrough_columns
    ).select(df.columns)


def reduce_by_site(
    df: DataFrame,
    readings: DataFrame,
    keys: list[str],
    reducer: Callable[[DataFrame, list[str]], DataFrame],
    period: Column | None = None,
) -> DataFrame:
    """Apply ``reducer(df, keys)`` to rows derived from ``readings``, in partitions of bounded size.

    ``keys`` must include the site, and each site ends up in one partition. Salted sites are
    pre-aggregated per salt value first, so ``reducer`` must accept its own output.

    With a ``period`` determined by the keys, the result also has that column and is clustered by
    it instead, so it can be written partitioned by period without another shuffle.
    """
    partitioned_df = repartition_by_site(df, readings, period)
    if _SHARE_COLUMN in partitioned_df.columns:
        partial_aggregates = reducer(partitioned_df, [*keys, _SHARE_COLUMN]).drop(
            _SHARE_COLUMN
        )
        partitioned_df = _hash_partition_sites(
            partial_aggregates,
            readings,
            _effective_row_count(readings.count(), period),
            period,
        )
    if period is None:
        return reducer(partitioned_df, keys)
    return reducer(partitioned_df, ["period", *keys, _TASK_COLUMN]).drop(_TASK_COLUMN)


def fits_broadcast(materialized_df: DataFrame) -> bool:
    """Check whether a materialized table's estimated size is within Spark's broadcast threshold."""
    size_bytes = (
        materialized_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return (
        size_bytes <= materialized_df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def prepare_hash_join(keys: DataFrame) -> DataFrame:
    """Add a hash join hint to materialized keys to avoid sorting the large side of the join.

    The keys are counted eagerly, and broadcast only if there are at most ``_ROWS_PER_TASK``.
    """
    return keys.hint("broadcast" if keys.count() <= _ROWS_PER_TASK else "shuffle_hash")


def prepare_skew_join(aggregated_df: DataFrame) -> DataFrame:
    """Materialize an aggregate for a join, on its grouping keys, to rows that may have a hot key.

    Spark splits a skewed join only if both sides come directly from a shuffle, which the result
    of an aggregate does not. A materialized table does, unless it is small enough to broadcast.
    """
    return materialize(aggregated_df, "lookup")
