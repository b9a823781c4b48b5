"""Point-in-time history of each site's country and state."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    lag,
    last,
    lead,
    lit,
    month,
    struct,
    when,
)

from isotherm.functions.dates import month_start
from isotherm.operators.aggregates import (
    TOTAL_COLUMNS,
    aggregate_totals,
    last_per_key,
    merge_totals,
    weighted_mean,
)
from isotherm.operators.cleaning import filter_valid_readings
from isotherm.operators.filters import filter_eligible_stations
from isotherm.operators.partitioning import prepare_skew_join
from isotherm.plans.registry.updates import UPSERT, filter_valid_updates
from isotherm.schema import DEFAULT_COUNTRY, SITE_KEY, STATE_MONTH_KEY


def get_daily_changes(updates: DataFrame) -> DataFrame:
    """Return each site's last update per ``day`` as a struct ``place``.

    Its fields are ``listed``, ``country`` and ``state``; after a delete the last two are null.
    """
    is_upsert = col("change_kind") == UPSERT
    place = struct(
        is_upsert.alias("listed"),
        when(is_upsert, col("country")).alias("country"),
        when(is_upsert, col("state")).alias("state"),
    )
    changes = filter_valid_updates(updates).select(
        *SITE_KEY, col("effective_date").alias("day"), "update_id", place.alias("place")
    )
    return last_per_key(changes, [*SITE_KEY, "day"], "update_id").drop("update_id")


def periods(updates: DataFrame) -> DataFrame:
    """Return the validity periods (SCD Type 2) of each site's country and state.

    ``valid_to`` is exclusive, and null for a period that is still current.
    """
    site_window = Window.partitionBy(*SITE_KEY).orderBy("day")
    return (
        get_daily_changes(updates)
        .withColumn("is_new", ~col("place").eqNullSafe(lag("place").over(site_window)))
        .where("is_new")
        .withColumn("valid_to", lead("day").over(site_window))
        .where("place.listed")
        .select(
            *SITE_KEY,
            col("day").alias("valid_from"),
            "valid_to",
            "place.country",
            "place.state"
        )
    )


def compute_month_means_as_of(
    readings: DataFrame,
    stations: DataFrame,
    updates: DataFrame,
    country: str = DEFAULT_COUNTRY,
) -> DataFrame:
    """Average valid readings by month and by their site's state as of the reading date.

    Before its first update, a site belongs to every state listed for it in ``stations``.
    """
    changes = get_daily_changes(updates)
    totals = _aggregate_between_changes(filter_valid_readings(readings), changes)

    # As-of join: union totals and changes, order by day (changes first) and forward-fill ``place``.
    # Unlike a range join this stays linear for a site with many of both.
    is_total = col("reading_rows").isNotNull()
    site_window = Window.partitionBy(*SITE_KEY).orderBy("day", is_total)
    enriched_totals = (
        totals.unionByName(changes, allowMissingColumns=True)
        .withColumn("place", last("place", ignorenulls=True).over(site_window))
        .where(is_total)
    )
    initial_states = filter_eligible_stations(stations, country).groupBy(*SITE_KEY)
    initial_states = initial_states.agg(collect_set("state").alias("initial_states"))
    states = when(col("place").isNull(), col("initial_states")).when(
        (col("place.country") == country) & (col("place.state") != ""),
        array("place.state"),
    )
    state_totals = enriched_totals.join(initial_states, SITE_KEY, "left").select(
        explode(states).alias("state"), month("day").alias("month"), *TOTAL_COLUMNS
    )
    means = weighted_mean(merge_totals(state_totals, STATE_MONTH_KEY), "mean_temp")
    return means.select(*STATE_MONTH_KEY, "reading_rows", "mean_temp")


def _aggregate_between_changes(
    valid_readings: DataFrame, changes: DataFrame
) -> DataFrame:
    """Aggregate each site's readings by month, or by ``day`` in months that contain a change."""
    changed_months = changes.select(
        *SITE_KEY, month_start(col("day")).alias("month")
    ).distinct()
    day = when(col("changed"), col("obs_day")).otherwise(col("month"))
    flagged = valid_readings.withColumn("month", month_start(col("obs_day"))).join(
        prepare_skew_join(changed_months).withColumn("changed", lit(True)),
        [*SITE_KEY, "month"],
        "left",
    )
    return aggregate_totals(flagged, [*SITE_KEY, day.alias("day")])
