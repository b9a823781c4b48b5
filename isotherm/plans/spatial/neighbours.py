"""Co-locate each site with the full time series of its neighbours.

Nearby sites share most of their neighbours, so they are processed in spatial blocks. Each series
is replicated once per block that needs it rather than once per site.
"""

from collections import defaultdict
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    inline,
    sort_array,
    struct,
)

from isotherm.functions.geo import z_order_index
from isotherm.operators.partitioning import (
    prepare_skew_join,
    spread,
    get_partition_count,
)
from isotherm.schema import NEIGHBOUR_KEY, SITE_KEY
from isotherm.shipping import ship_library
from isotherm.sources.workspace import materialize

# Limits the number of records a task holds in memory, even if no two sites share a neighbour.
_LINKS_PER_COPY = 4096


def assign_blocks(sites: DataFrame, links: DataFrame, count: int) -> DataFrame:
    """Materialize each geolocated site's ``block`` and its array of up to ``count`` ``neighbours``."""
    block_size = max(_LINKS_PER_COPY // (count + 1), 1)
    neighbour_lists = links.groupBy(*SITE_KEY).agg(
        collect_list(struct(*NEIGHBOUR_KEY)).alias("neighbours")
    )
    blocks = (
        sites.select(
            *SITE_KEY, z_order_index(col("latitude"), col("longitude")).alias("place")
        )
        .repartitionByRange(get_partition_count(sites), "place", *SITE_KEY)
        .sortWithinPartitions("place", *SITE_KEY)
        .selectExpr(
            *SITE_KEY, f"monotonically_increasing_id() div {block_size} AS block"
        )
        .join(neighbour_lists, SITE_KEY, "left")
        .withColumn("neighbours", coalesce(sort_array("neighbours"), array()))
    )
    return materialize(blocks, "blocks")


def get_block_neighbours(sites: DataFrame) -> DataFrame:
    """Return the distinct neighbours of each ``block``, with their keys renamed to ``SITE_KEY``."""
    return (
        sites.select("block", inline("neighbours")).toDF("block", *SITE_KEY).distinct()
    )


def replicate_to_blocks(records: DataFrame, block_mapping: DataFrame) -> DataFrame:
    """Replicate records to each ``block`` in ``block_mapping``, joining on its other columns.

    ``days`` is delta-encoded as ``gaps``, which compresses very well in the shuffle.
    """
    join_keys = block_mapping.drop("block").columns
    blocks = prepare_skew_join(
        block_mapping.groupBy(*join_keys).agg(collect_set("block").alias("block"))
    )
    day_deltas = expr(
        "transform(days, (day, index) -> day - coalesce(get(days, index - 1), 0))"
    )
    encoded_records = records.withColumn("gaps", day_deltas).drop("days")
    return encoded_records.join(blocks, join_keys).withColumn("block", explode("block"))


def map_sites(
    sites: DataFrame,
    block_records: DataFrame,
    func: Callable[[dict, list[dict]], tuple],
    schema: str,
) -> DataFrame:
    """Map each site and its neighbours, enriched from ``block_records``, to one row with ``func``."""

    def map_block(sites_pdf: pd.DataFrame, records_pdf: pd.DataFrame) -> pd.DataFrame:
        records_by_site = defaultdict(dict)
        for record in records_pdf.to_dict("records"):
            record["days"] = np.cumsum(record.pop("gaps"), dtype=np.int32)
            non_null_fields = {
                name: value for name, value in record.items() if value is not None
            }
            records_by_site[record["station_id"], record["wban"]] |= non_null_fields
        return pd.DataFrame(
            func(
                site | records_by_site[site["station_id"], site["wban"]],
                [
                    records_by_site[tuple(neighbour.values())]
                    for neighbour in site["neighbours"]
                ],
            )
            for site in sites_pdf.to_dict("records")
        )

    ship_library(sites.sparkSession)
    grouped_sites, grouped_records = (
        spread(df, "block").groupBy("block") for df in (sites, block_records)
    )
    return grouped_sites.cogroup(grouped_records).applyInPandas(map_block, schema)
