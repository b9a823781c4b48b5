"""Entity resolution for sites whose ids have changed over time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    struct,
    to_json,
    when,
)

from isotherm.operators.components import connected_components
from isotherm.operators.partitioning import prepare_skew_join
from isotherm.schema import SITE_KEY
from isotherm.sources.workspace import materialize

# Sentinel values for a missing id, which must not link sites.
PLACEHOLDER_IDS = {"station_id": "999999", "wban": "99999"}


def find_identity_groups(stations: DataFrame) -> DataFrame:
    """Group sites that are transitively linked by a shared ``station_id`` or ``wban``.

    A group is identified by its first site in byte order. The ids are the nodes of the graph and
    the sites its edges, which avoids a self-join of sites that share an id.
    """
    sites = stations.select(
        *SITE_KEY,
        _build_node_id("station_id").alias("a"),
        _build_node_id("wban").alias("b"),
    )
    sites = sites.distinct()
    components = connected_components(sites.select("a", "b").dropna())

    fallback_node_id = to_json(struct(*SITE_KEY))
    members = (
        sites.withColumn("node", coalesce("a", "b", fallback_node_id))
        .join(components, "node", "left")
        .select(*SITE_KEY, coalesce("component", "node").alias("component"))
    )
    members = materialize(members, "members")
    first_site = F.min(struct(*SITE_KEY))
    groups = members.groupBy("component").agg(
        first_site["station_id"].alias("group_station_id"),
        first_site["wban"].alias("group_wban"),
        count("*").alias("group_size"),
    )
    return members.join(prepare_skew_join(groups), "component").drop("component")


def _build_node_id(column_name: str) -> Column:
    """Prefix an id with its column name to avoid collisions; null for empty or placeholder ids."""
    value = col(column_name)
    return when(
        ~value.isin("", PLACEHOLDER_IDS[column_name]),
        concat(lit(f"{column_name}:"), value),
    )
