"""Remove artificial shifts, such as from a relocation or a new instrument, from site time series.

Weather affects nearby sites alike, so a persistent shift relative to a site's neighbours is
treated as artificial. Each pass compares a series with the median anomaly of its nearest
long-running sites, including their adjustments so far. Sites whose neighbours changed are
reprocessed until the changepoints converge. The most recent level is the reference level.

Every site is assigned a final ``status``:

* ``adjusted`` or ``clean``: tested, with or without changepoints respectively;
* ``unsettled``: its changepoints oscillated with its neighbours', so the last result is kept;
* ``too_short``, ``unplaced`` or ``no_neighbours``: could not be tested and is left unchanged.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_set,
    date_from_unix_date,
    expr,
    inline,
    lit,
    size,
    sort_array,
    unix_date,
    when,
)

from isotherm.functions.changepoints import (
    ChangepointConfig,
    anomalies,
    detect_changepoints,
    median_neighbour_anomaly,
)
from isotherm.operators.aggregates import last_per_key
from isotherm.plans.registry.updates import filter_valid_updates
from isotherm.plans.spatial.neighbours import (
    replicate_to_blocks,
    assign_blocks,
    map_sites,
    get_block_neighbours,
)
from isotherm.plans.spatial.sites import rank_nearest_neighbours, get_geolocated_sites
from isotherm.schema import NEIGHBOUR_KEY, SITE_KEY, SITE_DAY_KEY
from isotherm.shipping import ship_library
from isotherm.sources.workspace import materialize

# A series needs a full annual cycle to be used as a neighbour.
MIN_NEIGHBOUR_DAYS = 365

# With only one neighbour, it is ambiguous which of the two sites has shifted.
MIN_REPORTING_NEIGHBOURS = 2

# A site that reverts to a result it has already had this many times is treated as non-convergent.
_MAX_RETURNS = 2

_FINDINGS_SCHEMA = (
    "station_id string, wban string, days array<int>, anomalies array<float>, status string, "
    "step_days array<int>, step_sizes array<double>, history array<string>, changed boolean"
)


def detect_site_shifts(
    records: DataFrame,
    stations: DataFrame,
    updates: DataFrame,
    neighbours: int = 8,
    rules: ChangepointConfig = ChangepointConfig(),
) -> DataFrame:
    """Return each site's ``status`` and ``shifts``, an array of ``(shift_day, shift)`` structs.

    ``updates`` supplies missing site coordinates and documented dates on which a shift is likely.
    """
    updates = filter_valid_updates(updates)
    geolocated_sites = get_geolocated_sites(stations)
    positions = geolocated_sites.unionByName(
        get_geolocated_sites(updates).join(geolocated_sites, SITE_KEY, "anti")
    )
    positions = materialize(positions, "positions")
    linked_sites = _link_sites_to_neighbours(records, positions, neighbours, rules)
    links = linked_sites.select(*SITE_KEY, inline("neighbours"))
    documented_days = updates.groupBy(*SITE_KEY).agg(
        collect_set(unix_date("effective_date")).alias("documented")
    )
    linked_sites = materialize(
        linked_sites.join(documented_days, SITE_KEY, "left"), "linked-sites"
    )

    passes = [_materialize_pass(_run_initial_pass(records, rules), 0)]
    pending_sites = linked_sites
    while not pending_sites.isEmpty():
        passes.append(
            _materialize_pass(
                _run_neighbour_pass(pending_sites, records, passes, rules), len(passes)
            )
        )
        changed_sites = (
            passes[-1].where("changed").select(*SITE_KEY).toDF(*NEIGHBOUR_KEY)
        )
        affected_sites = (
            links.join(changed_sites, NEIGHBOUR_KEY).select(*SITE_KEY).distinct()
        )
        pending_sites = materialize(
            linked_sites.join(affected_sites, SITE_KEY, "semi"), "due-sites"
        )

    findings = reduce(DataFrame.unionByName, passes).drop("days", "anomalies")
    findings = last_per_key(findings, SITE_KEY, "pass")
    is_missing_position = col("latitude").isNull() & (col("status") != "too_short")
    shifts = expr(
        "zip_with(step_days, step_sizes,"
        " (day, size) -> struct(date_from_unix_date(day) AS shift_day, size AS shift))"
    )
    return findings.join(positions, SITE_KEY, "left").select(
        *SITE_KEY,
        when(is_missing_position, "unplaced").otherwise(col("status")).alias("status"),
        sort_array(shifts).alias("shifts"),
    )


def apply_shift_adjustments(records: DataFrame, site_shifts: DataFrame) -> DataFrame:
    """Return each site-day with the ``adjustment`` that aligns it with the site's latest level."""
    later_shifts_sum = (
        "aggregate(shifts, 0d, (sum, s) -> sum + if(s.shift_day > obs_day, s.shift, 0))"
    )
    exploded_days = inline(arrays_zip("days", "temps")).alias("day", "temp")
    return (
        records.join(site_shifts, SITE_KEY)
        .select(*SITE_KEY, "shifts", "status", exploded_days)
        .withColumn("obs_day", date_from_unix_date("day"))
        .withColumn("adjustment", expr(later_shifts_sum))
        .selectExpr(
            *SITE_DAY_KEY,
            "temp",
            "adjustment",
            "temp + adjustment AS adjusted_temp",
            "status",
        )
    )


def _link_sites_to_neighbours(
    records: DataFrame, positions: DataFrame, count: int, rules: ChangepointConfig
) -> DataFrame:
    """Return geolocated sites with their ``block`` and nearest long-running ``neighbours``.

    Series too short both to contain a changepoint and to be a neighbour are excluded. Their
    result does not depend on neighbour data, so there is no need to shuffle it to them.
    """
    sites = records.select(*SITE_KEY, size("days").alias("length")).join(
        positions, SITE_KEY
    )
    sites = materialize(sites, "sites")
    long_running_sites = sites.where(col("length") >= MIN_NEIGHBOUR_DAYS)
    eligible_sites = sites.where(
        col("length") >= min(rules.min_days, MIN_NEIGHBOUR_DAYS)
    )
    links = rank_nearest_neighbours(eligible_sites, long_running_sites, count)
    return assign_blocks(eligible_sites, links, count).where(size("neighbours") > 0)


def _materialize_pass(findings: DataFrame, pass_number: int) -> DataFrame:
    return materialize(findings, "findings").withColumn("pass", lit(pass_number))


def _run_initial_pass(records: DataFrame, rules: ChangepointConfig) -> DataFrame:
    """Compute initial anomalies for every series, without a weather signal from neighbours."""

    def process_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        initial_state = {"documented": None, "history": []}
        for batch in batches:
            sites = batch.to_dict("records")
            yield pd.DataFrame(
                _detect_record_shifts(rules, site | initial_state, []) for site in sites
            )

    ship_library(records.sparkSession)
    return records.mapInPandas(process_batches, _FINDINGS_SCHEMA)


def _run_neighbour_pass(
    pending_sites: DataFrame,
    records: DataFrame,
    passes: list[DataFrame],
    rules: ChangepointConfig,
) -> DataFrame:
    """Test pending sites against their neighbours' latest anomalies, skipping ``unsettled`` sites."""
    findings = reduce(DataFrame.unionByName, passes)
    latest = last_per_key(
        findings.select(*SITE_KEY, "pass", "status", "history"), SITE_KEY, "pass"
    )
    latest = materialize(latest, "latest-findings")
    sites = pending_sites.join(
        latest.where(col("status") != "unsettled").select(*SITE_KEY, "history"),
        SITE_KEY,
    )

    neighbour_keys = get_block_neighbours(pending_sites).join(
        latest.select(*SITE_KEY, "pass"), SITE_KEY
    )
    required_passes = [
        pass_number
        for (pass_number,) in neighbour_keys.select("pass").distinct().collect()
    ]
    pass_anomalies = findings.where(col("pass").isin(required_passes)).select(
        *SITE_KEY, "pass", "days", "anomalies"
    )
    site_records = replicate_to_blocks(
        records, pending_sites.select("block", *SITE_KEY)
    )
    block_records = site_records.unionByName(
        replicate_to_blocks(pass_anomalies, neighbour_keys).drop("pass"),
        allowMissingColumns=True,
    )
    return map_sites(
        sites, block_records, partial(_detect_record_shifts, rules), _FINDINGS_SCHEMA
    )


def _detect_record_shifts(
    rules: ChangepointConfig, site: dict, nearby: list[dict]
) -> tuple:
    """Detect a site's changepoints relative to ``nearby`` and compute its adjusted anomalies."""
    days, temps = site["days"], site["temps"]
    documented_days = [] if site["documented"] is None else site["documented"]
    neighbour_anomaly = median_neighbour_anomaly(days, nearby, MIN_REPORTING_NEIGHBOURS)
    valid_mask = np.isfinite(neighbour_anomaly)
    step_days, step_sizes = detect_changepoints(
        days[valid_mask],
        (temps - neighbour_anomaly)[valid_mask],
        documented_days,
        rules,
    )
    site_anomalies = anomalies(
        days, temps + np.less.outer(days, step_days) @ step_sizes, neighbour_anomaly
    )

    history = list(site["history"])
    outcome = str(sorted(step_days)) if valid_mask.any() else "alone"
    changed = history[-1:] != [outcome]
    if valid_mask.sum() < rules.min_days:
        status = "too_short" if len(days) < rules.min_days else "no_neighbours"
    elif changed and history.count(outcome) >= _MAX_RETURNS:
        status = "unsettled"
    else:
        status = "adjusted" if step_days else "clean"
    history += [outcome] * changed
    result = status, step_days, step_sizes, history, changed
    return site["station_id"], site["wban"], days, site_anomalies, *result
