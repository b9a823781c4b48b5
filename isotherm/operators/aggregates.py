"""Aggregations with map-side combining, so a hot key shuffles only one row per task.

*Totals* are the columns ``reading_rows``, ``total_temp`` and ``total_count``. Unlike means, they
are additive, which lets a job pre-aggregate before joining.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct, when

from isotherm.functions.numbers import weighted_total
from isotherm.functions.packing import (
    PACKED_COLUMN_COUNT,
    pack_head,
    pack_tail,
    unpack_text,
)

TOTAL_COLUMNS = ["reading_rows", "total_temp", "total_count"]


def last_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: str | Sequence[str] = "seq",
    **aggregates: Column,
) -> DataFrame:
    """Return the last row per key, ordered by the ``order`` column or columns.

    ``aggregates`` add or replace columns with values aggregated over all rows of the key.
    """
    sort_key = col(order) if isinstance(order, str) else struct(*order)
    value_cols = [
        name for name in df.columns if name not in keys and name not in aggregates
    ]
    return (
        df.groupBy(*keys)
        .agg(
            max_by(struct(*value_cols), sort_key).alias("last"),
            *(expr.alias(name) for name, expr in aggregates.items()),
        )
        .select(*keys, "last.*", *aggregates)
    )


def keep_latest_per_key(
    df: DataFrame, keys: Sequence[str], counted: str | None = None
) -> DataFrame:
    """Keep the row with the highest ``seq`` per key. ``counted`` names an optional row count column.

    Spark sorts all rows in a task to aggregate strings, but hash-aggregates numbers with one entry
    per key. Rows are therefore pre-aggregated with their strings packed into numeric columns. Any
    overflow becomes part of the grouping key, and ``last_per_key`` deduplicates the remaining rows.
    """
    string_cols = [
        name for name, dtype in df.dtypes if dtype == "string" and name not in keys
    ]
    tail_cols = {name: f"{name}_tail" for name in string_cols}
    head_cols = {
        name: [f"{name}_head_{part}" for part in range(PACKED_COLUMN_COUNT)]
        for name in string_cols
    }
    pack_exprs = {tail_cols[name]: pack_tail(col(name)) for name in string_cols}
    for name in string_cols:
        pack_exprs.update(zip(head_cols[name], pack_head(col(name))))
    packed = df.withColumns(pack_exprs).drop(*string_cols)
    group_cols = [*keys, *tail_cols.values()]
    latest_aggs = (
        max_by(name, "seq").alias(name)
        for name in packed.columns
        if name not in group_cols
    )
    pre_aggregated = (
        packed.groupBy(*group_cols)
        .agg(*latest_aggs, F.count("*").alias(counted or "rows"))
        .withColumns(
            {
                name: unpack_text(*map(col, [tail_cols[name], *head_cols[name]]))
                for name in string_cols
            }
        )
    )
    count_aggs = {counted: F.sum(counted)} if counted else {}
    return last_per_key(
        pre_aggregated.select(*df.columns, *count_aggs), keys, **count_aggs
    )


def reading_total_aggs() -> list[Column]:
    """Return aggregate expressions that compute totals from numeric ``temp`` and ``obs_count``."""
    return [
        F.count("*").alias("reading_rows"),
        F.sum(weighted_total(col("temp"), col("obs_count"))).alias("total_temp"),
        F.sum("obs_count").alias("total_count"),
    ]


def merge_total_aggs(copies: str | None = None) -> list[Column]:
    """Return aggregate expressions that sum totals, weighted by the ``copies`` column if given."""
    return [
        F.sum(col(name) * col(copies) if copies else name).alias(name)
        for name in TOTAL_COLUMNS
    ]


def aggregate_totals(df: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Aggregate numeric readings into totals per key."""
    return df.groupBy(*keys).agg(*reading_total_aggs())


def merge_totals(
    totals: DataFrame, keys: Sequence[str | Column], copies: str | None = None
) -> DataFrame:
    """Roll up totals to coarser grouping keys."""
    return totals.groupBy(*keys).agg(*merge_total_aggs(copies))


def weighted_mean(totals: DataFrame, output_col: str = "avg_temp") -> DataFrame:
    """Add the count-weighted mean computed from totals. A total count of zero is treated as one."""
    count = col("total_count")
    return totals.withColumn(
        output_col, col("total_temp") / when(count == 0, 1.0).otherwise(count)
    )
