"""Cross-check daily temperatures against those of each site's nearest neighbours."""

from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_max,
    array_min,
    col,
    collect_list,
    count,
    date_from_unix_date,
    explode,
    expr,
    floor,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
    unix_date,
)

from isotherm.concurrency import run_concurrently
from isotherm.functions.numbers import array_median, non_null_array
from isotherm.operators.cleaning import filter_valid_readings
from isotherm.operators.partitioning import prepare_skew_join, spread
from isotherm.operators.projection import with_columns_once
from isotherm.plans.spatial.sites import find_nearest_sites
from isotherm.schema import NEIGHBOUR_KEY, SITE_KEY, SITE_DAY_KEY, TEMP_TOLERANCE
from isotherm.sources.workspace import kept_in_place, materialize

# Days are packed into array blocks, so shuffling one costs eight bytes instead of a full row.
_BLOCK_DAYS = 16


def disagreements(
    readings: DataFrame,
    stations: DataFrame,
    neighbours: int = 10,
    min_reporting: int = 2,
    max_difference: float = 20.0,
) -> DataFrame:
    """Flag site-days that differ by over ``max_difference`` from their neighbours' median.

    Blocks keep the partitioning they were built with. Both joins reuse it: the lookup of each
    neighbour's blocks, and the join of those back to the site's own blocks.
    """
    with ExitStack() as stack:
        links, blocks = run_concurrently(
            readings.sparkSession,
            lambda: materialize(
                find_nearest_sites(stations, neighbours).select(
                    *SITE_KEY, *NEIGHBOUR_KEY
                ),
                "links",
            ),
            lambda: stack.enter_context(kept_in_place(_pack_daily_blocks(readings))),
        )
        block_links = _wanted_blocks(blocks, links, min_reporting)
        # Force a sort-merge join: blocks compress so well that disk size understates broadcast size.
        blocks = blocks.hint("merge")
        neighbour_blocks = (
            block_links.join(
                blocks.toDF(*NEIGHBOUR_KEY, "block", "temps"), [*NEIGHBOUR_KEY, "block"]
            )
            .groupBy(*SITE_KEY, "block")
            .agg(collect_list("temps").alias("nearby"))
        )
        joined = blocks.join(neighbour_blocks, [*SITE_KEY, "block"])
        flagged = _flag_outlier_days(joined, neighbours, min_reporting, max_difference)
        return materialize(flagged, "disagreements")


def _wanted_blocks(
    blocks: DataFrame, links: DataFrame, min_reporting: int
) -> DataFrame:
    """Explode links by shared ``block``, keeping blocks with at least ``min_reporting`` neighbours."""
    block_ids = sort_array(collect_list("block")).alias("own")
    site_block_ids = prepare_skew_join(blocks.groupBy(*SITE_KEY).agg(block_ids)).hint(
        "merge"
    )
    return (
        spread(
            links.join(site_block_ids.toDF(*NEIGHBOUR_KEY, "theirs"), NEIGHBOUR_KEY),
            *SITE_KEY,
        )
        .join(site_block_ids, SITE_KEY)
        .select(
            *SITE_KEY,
            *NEIGHBOUR_KEY,
            explode(array_intersect("own", "theirs")).alias("block"),
        )
        .withColumn(
            "reporting", count("*").over(Window.partitionBy(*SITE_KEY, "block"))
        )
        .where(col("reporting") >= min_reporting)
        .drop("reporting")
    )


def _flag_outlier_days(
    blocks: DataFrame, neighbours: int, min_reporting: int, max_difference: float
) -> DataFrame:
    """Return the days in ``temps`` that are too far from the same-day median of ``nearby`` blocks."""
    days = (
        blocks.select(
            *SITE_KEY, "block", "nearby", posexplode("temps").alias("slot", "temp")
        )
        .where(col("temp").isNotNull())
        .withColumn(
            "obs_day", date_from_unix_date(col("block") * _BLOCK_DAYS + col("slot"))
        )
    )
    neighbour_temps = [
        expr(f"get(get(nearby, {index}), slot)") for index in range(neighbours)
    ]

    def differs_from(reference: Column) -> Column:
        return F.abs(col("temp") - reference) > max_difference + TEMP_TOLERANCE

    return (
        with_columns_once(days, others=non_null_array(neighbour_temps))
        # Pre-filter on min and max: most days are close to all their neighbours and need no median.
        .where(differs_from(array_min("others")) | differs_from(array_max("others")))
        .select(
            *SITE_DAY_KEY,
            "temp",
            size("others").alias("neighbours"),
            array_median(col("others")).alias("neighbour_median"),
        )
        .where(
            (col("neighbours") >= min_reporting) & differs_from(col("neighbour_median"))
        )
    )


def _pack_daily_blocks(readings: DataFrame) -> DataFrame:
    """Pack the last valid temperature of each day into a ``temps`` array per site and ``block``."""
    slot_exprs = (
        f"max_by(temp, if(slot = {slot}, seq, NULL))" for slot in range(_BLOCK_DAYS)
    )
    epoch_day = unix_date("obs_day")
    return (
        filter_valid_readings(readings)
        .withColumn("slot", pmod(epoch_day, lit(_BLOCK_DAYS)))
        .groupBy(*SITE_KEY, floor(epoch_day / _BLOCK_DAYS).cast("int").alias("block"))
        .agg(expr(f"array({', '.join(slot_exprs)})").alias("temps"))
    )
