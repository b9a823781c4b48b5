"""Test that sketches and samples stay within their error bounds."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from isotherm.plans.climate import estimates, queries
from isotherm.sources.tables import read_tables
from tests.comparing import collect_sorted_rows, read_shared_view


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    groups = read_shared_view(data_dir, "state_readings").groupby(["state", "month"])[
        "t"
    ]
    rows = queries.approx_temperature_quantiles(spark, data_dir).collect()
    assert len(rows) == groups.ngroups
    for row in rows:
        temps = groups.get_group((row.state, row.month)).to_numpy()
        assert row.reading_rows == len(temps)
        assert temps.min() <= row.p01 <= row.p50 <= row.p99 <= temps.max()
        for quantile, estimate in [(0.01, row.p01), (0.5, row.p50), (0.99, row.p99)]:
            assert (temps < estimate).sum() <= (quantile + 0.005) * len(temps) + 1
            assert (temps <= estimate).sum() >= (quantile - 0.005) * len(temps) - 1


def test_active_sites_per_month_year_and_overall(spark, data_dir):
    usable = read_shared_view(data_dir, "usable")
    periods = {
        f"{y}-{m:02d}": rows for (y, m), rows in usable.groupby(["year", "month"])
    }
    periods |= {str(year): rows for year, rows in usable.groupby("year")} | {
        "all": usable
    }
    estimated = queries.approx_active_sites(spark, data_dir).collect()
    assert sorted(row.period for row in estimated) == sorted(periods)
    for period, reading_rows, approx_count in estimated:
        assert reading_rows == len(periods[period])
        exact_count = periods[period].groupby(["station_id", "wban"]).ngroups
        assert approx_count == pytest.approx(exact_count, rel=0.05, abs=2)


@pytest.mark.parametrize("count", [3_000, 300_000])
def test_sketches_are_compact_accurate_and_unaffected_by_duplicates(spark, count):
    readings = spark.range(count * 4 // 3).selectExpr(
        f"string(id % {count}) AS station_id",
        "'0' AS wban",
        f"if(id < {count * 2 // 3}, '20060101', '20060201') AS obs_date",
        "'50' AS temp",
        "'4' AS obs_count",
    )
    sketches = estimates.build_monthly_site_sketches(readings)
    assert sketches.agg(F.max(length("sketch"))).first()[0] < 20_000
    site_counts = dict(
        estimates.active_sites(sketches).select("period", "sites").collect()
    )
    assert site_counts["all"] == pytest.approx(count, rel=0.03)

    sketches_with_duplicates = estimates.build_monthly_site_sketches(
        readings.union(readings).coalesce(1)
    )
    assert (
        dict(
            estimates.active_sites(sketches_with_duplicates)
            .select("period", "sites")
            .collect()
        )
        == site_counts
    )


def test_sample_sizes_and_means(spark, data_dir, tmp_path):
    strata = read_shared_view(data_dir, "state_readings").groupby(["state", "month"])
    rows = queries.sampled_state_month_means(spark, data_dir, str(tmp_path)).collect()
    assert len(rows) == strata.ngroups
    for row in rows:
        stratum = strata.get_group((row.state, row.month))
        assert (row.reading_rows, row.sample_rows) == (
            len(stratum),
            min(len(stratum), 500),
        )
        tolerance = 1e-8 + (0.3 * stratum.t.std(ddof=0) if len(stratum) > 500 else 0)
        assert abs(row.est_temp - np.average(stratum.t, weights=stratum.n)) <= tolerance
    stored = spark.read.parquet(str(tmp_path / "sample")).select(
        "state", "month", "seq"
    )
    assert stored.distinct().count() == sum(row.sample_rows for row in rows)


def test_sample_depends_on_seed_but_not_partitioning(spark, odd_dir):
    readings, stations = read_tables(spark, odd_dir, "readings", "stations")

    def collect_sample(df, seed):
        sample = estimates.draw_stratified_sample(df, stations, size=20, seed=seed)
        return collect_sorted_rows(sample.select("state", "seq"))

    assert (
        collect_sample(readings, 1)
        == collect_sample(readings.repartition(5, "temp"), 1)
        != collect_sample(readings, 2)
    )
