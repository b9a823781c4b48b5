"""Test that jobs minimise shuffles of their large inputs. All rows are synthetic."""

import re
from collections import Counter
from datetime import date
from functools import partial

import pytest
from pyspark.sql.functions import spark_partition_id

from isotherm.operators import partitioning
from isotherm.operators.cleaning import get_latest_daily_readings
from isotherm.operators.records import build_site_series
from isotherm.plans.ingest.archive import ReadingArchive
from isotherm.plans.ingest.queries import merge_feed_into_readings
from isotherm.plans.models import fault_scores
from isotherm.plans.quality.queries import site_level_shifts
from isotherm.plans.spatial import (
    cross_check,
    homogenize,
    neighbours,
    queries,
    reconstruction,
)
from tests.building import (
    make_daily_readings,
    make_df,
    add_row_numbers,
    make_station,
    write_tables,
)
from tests.comparing import assert_matches_sql, assert_same_rows, collect_sorted_rows
from tests.planning import capture_job_plans, get_plan_text

START, SITES = date(2006, 1, 1), 30
CACHED_SHUFFLE_PATTERN = re.compile(
    r"Exchange .*\n(.*(Filter|Project) .*\n)*.*InMemoryTableScan"
)


@pytest.fixture
def network(tmp_path, configure) -> str:
    configure({"spark.sql.shuffle.partitions": 1})
    stations = [
        make_station(str(n), position=(40 + n / 100, -100.0)) for n in range(SITES)
    ]
    readings = add_row_numbers(
        row
        for n in range(SITES)
        for row in make_daily_readings(
            str(n), START, [n + day * 7 % 23 + day * n % 3 for day in range(370)]
        )
    )
    return write_tables(tmp_path, stations=stations, readings=readings)


def count_replicated_records(monkeypatch, job_module) -> list[int]:
    """Track the number of replicated records a job passes to each ``map_sites`` call."""
    counts = []

    def map_sites_spy(sites, replicated_df, *args):
        counts.append(replicated_df.count())
        return neighbours.map_sites(sites, replicated_df, *args)

    monkeypatch.setattr(job_module, "map_sites", map_sites_spy)
    return counts


def test_donors_are_replicated_once_per_block_without_changing_estimates(
    spark, network, monkeypatch
):
    replicated_counts = count_replicated_records(monkeypatch, reconstruction)
    baseline = collect_sorted_rows(queries.reconstruct_site_records(spark, network))
    monkeypatch.setattr(neighbours, "_LINKS_PER_COPY", 1)
    assert_same_rows(
        collect_sorted_rows(queries.reconstruct_site_records(spark, network)), baseline
    )
    assert replicated_counts == [SITES, 25 * SITES]


def test_build_site_series_uses_one_shuffle(spark):
    readings = make_df(
        spark, "readings", add_row_numbers(make_daily_readings("1", START, [1, 2]))
    )
    assert get_plan_text(build_site_series(readings)).count("Exchange") == 1


def test_skewed_site_is_split_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "_ROWS_PER_TASK", 100)
    resent_rows = add_row_numbers(
        row for n in range(1200) for row in make_daily_readings("1", START, [n / 10])
    )
    readings = make_df(spark, "readings", resent_rows)
    partition_sizes = (
        partitioning.repartition_by_site(readings, readings)
        .groupBy(spark_partition_id())
        .count()
    )
    assert max(row["count"] for row in partition_sizes.collect()) < 150
    assert collect_sorted_rows(
        get_latest_daily_readings(readings).select("temp", "versions")
    ) == [(119.9, 1200)]


def test_homogenisation_replicates_series_and_anomalies_once_per_block(
    spark, network, monkeypatch
):
    replicated_counts = count_replicated_records(monkeypatch, homogenize)
    assert queries.homogenize_site_series(spark, network).count() == 370 * SITES
    assert max(replicated_counts) == 2 * SITES


def test_archive_is_scanned_once_when_merging_large_feed(spark, tmp_path, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    configure({"spark.sql.maxMetadataStringLength": 1000})
    archive = ReadingArchive(spark, str(tmp_path))
    archive.start_from(
        make_df(
            spark, "readings", add_row_numbers(make_daily_readings("1", START, [1, 2]))
        )
    )
    messages = [
        (n, n, *row)
        for n, row in enumerate(make_daily_readings("1", START, [None, 3, 4]))
    ]
    archive.merge(make_df(spark, "reading_feed", messages))
    current = archive.current()
    actual = sorted((row.temp, row.origin) for row in current.collect())
    assert actual == [("1", "kept"), ("3", "updated"), ("4", "inserted")]
    assert get_plan_text(current).partition("Initial Plan")[0].count("/settled/") == 1


@pytest.mark.parametrize(
    "resends, shuffles", [(0, 1), (2_000, 2)], ids=["whole", "in shares"]
)
def test_archive_reuses_dedup_shuffle_to_partition_by_month(
    spark, tmp_path, configure, monkeypatch, resends, shuffles
):
    configure({"spark.sql.shuffle.partitions": 2})
    monkeypatch.setattr(partitioning, "_ROWS_PER_TASK", 2_000)
    rows = [
        row
        for n in range(150)
        for row in make_daily_readings(str(n), START, range(365 if n < 9 else 20))
    ]
    rows += [
        row for n in range(resends) for row in make_daily_readings("0", START, [n])
    ]
    data_dir = write_tables(tmp_path / "input", readings=add_row_numbers(rows))
    plans = capture_job_plans(
        spark, partial(merge_feed_into_readings, output=str(tmp_path)), data_dir
    )
    write_plan = plans.split("Physical Plan")[1]
    partition_counts = [
        int(count) for count in re.findall(r"(\d+)\), REPARTITION_BY_NUM", write_plan)
    ]
    assert (
        len(partition_counts) == shuffles and min(partition_counts) >= len(rows) / 2_000
    )
    assert "REBALANCE" not in write_plan

    file_counts = Counter(
        path.parent.name for path in tmp_path.glob("settled/**/*.parquet")
    )
    assert len(file_counts) == 12 and file_counts["part=2006-01-01"] > 1
    assert file_counts.total() < len(file_counts) + partition_counts[0]
    stored = ReadingArchive(spark, str(tmp_path)).current()
    assert_matches_sql(stored, merge_feed_into_readings, data_dir)


def test_large_archive_upsert_uses_one_shuffle_and_no_join(spark, tmp_path, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    archive = ReadingArchive(spark, str(tmp_path))
    archive.start_from(
        make_df(
            spark, "readings", add_row_numbers(make_daily_readings("1", START, [1, 2]))
        )
    )
    archive.merge(
        make_df(
            spark, "reading_feed", [(1, 1, *make_daily_readings("1", START, [3])[0])]
        )
    )
    plan = get_plan_text(archive.current())
    assert plan.count("Exchange") == 1 and "Join" not in plan


@pytest.mark.parametrize(
    "threshold, rows_per_task",
    [("10m", 100), ("-1", 100), ("-1", 2)],
    ids=["broadcast", "shuffled", "in shares"],
)
def test_upsert_never_replaces_readings_with_null_keys(
    spark, tmp_path, configure, monkeypatch, threshold, rows_per_task
):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    monkeypatch.setattr(partitioning, "_ROWS_PER_TASK", rows_per_task)
    non_null_keys = [("1", "0", "20060101"), ("1", "0", "2006-01"), ("", "", "")]
    null_keys = [(None, "0", "20060101"), ("1", None, "20060101"), ("1", "0", None)]
    readings = add_row_numbers(
        (*key, temp, "4")
        for temp in ("1", "2", None)
        for key in non_null_keys + null_keys
    )
    messages = add_row_numbers(
        (0, *key, temp, "4")
        for temp in ("3", "4", "")
        for key in non_null_keys + null_keys
    )
    archive = ReadingArchive(spark, str(tmp_path))
    archive.start_from(make_df(spark, "readings", 2 * readings))
    expected = [(*key, "4", "4", "updated") for key in non_null_keys]
    expected += [(*key, "2", "4", "kept") for key in null_keys]
    for _ in range(2):
        archive.merge(make_df(spark, "reading_feed", 2 * messages))
        expected += [(*key, "4", "4", "inserted") for key in null_keys]
        assert_same_rows(collect_sorted_rows(archive.current()), expected)
        archive.compact()


def test_lag_and_lead_features_are_computed_after_shuffle(spark):
    rows = make_daily_readings("1", START, [10, None, 30, 40]) + make_daily_readings(
        "1", START, [None, None, 35]
    )
    readings = make_df(spark, "readings", add_row_numbers(rows))
    reviews = [(1, 2, True)]
    examples = fault_scores.examples(
        readings, make_df(spark, "reading_reviews", reviews)
    )
    assert not re.search(r"Exchange .*obs_day", get_plan_text(examples))
    assert collect_sorted_rows(
        examples.select("seq", "before_1", "temp", "after_1", "label")
    ) == [
        (1, None, 10, 35, None),
        (2, 10, 30, 40, True),
        (3, 35, 40, None, None),
        (4, 10, 35, 40, None),
    ]


@pytest.mark.parametrize("rows_per_task", [2_000, 20_000])
def test_level_shifts_keep_daily_readings_partitioned_by_site(
    spark, network, configure, monkeypatch, rows_per_task
):
    configure(
        {"spark.sql.shuffle.partitions": 2, "spark.sql.autoBroadcastJoinThreshold": -1}
    )
    monkeypatch.setattr(partitioning, "_ROWS_PER_TASK", rows_per_task)
    plans = capture_job_plans(spark, site_level_shifts, network)
    assert re.findall(r"Exchange hashpartitioning\(state#.*\n\W*(\w+)", plans) == [
        "HashAggregate"
    ]
    assert not CACHED_SHUFFLE_PATTERN.search(plans)
    assert re.findall(r"BroadcastHashJoin \[(\w+)#\d+, (\w+)", plans) == [
        ("state", "obs_day")
    ]


@pytest.mark.parametrize(
    "rows_per_task", [300, 20_000], ids=["sums shuffled", "sums broadcast"]
)
def test_level_shifts_distinguish_edge_case_site_keys(
    spark, tmp_path, monkeypatch, rows_per_task
):
    monkeypatch.setattr(partitioning, "_ROWS_PER_TASK", rows_per_task)
    sites = [
        ("1", None, 365),
        ("1", "", 370),
        ("1", "=", 380),
        ("2", "0", 364),
        (None, "0", 380),
    ]
    rows = [
        row
        for n, (station_id, wban, days) in enumerate(sites)
        for row in make_daily_readings(
            station_id, START, [d * n % 7 + (d > 99 + n) * n for d in range(days)], wban
        )
    ]
    readings = add_row_numbers(
        [*rows, *make_daily_readings("1", START, [9, "n/a", 9999.9], None)]
    )
    stations = [
        make_station("1"),
        make_station("1"),
        make_station("1", "NV"),
        make_station("2"),
        make_station(None),
    ]
    data_dir = write_tables(
        tmp_path, readings=readings + readings[:9], stations=stations
    )
    shifts = site_level_shifts(spark, data_dir)
    assert_matches_sql(shifts, site_level_shifts, data_dir)
    assert collect_sorted_rows(shifts.select("state", "wban")) == [
        (state, wban) for state in ("CA", "NV") for wban in (None, "", "=")
    ]


def test_day_block_join_reuses_existing_partitioning(spark, network, configure):
    configure(
        {"spark.sql.shuffle.partitions": 2, "spark.sql.autoBroadcastJoinThreshold": -1}
    )
    plans = capture_job_plans(spark, queries.neighbour_check, network)
    shuffle_keys = re.findall(r"Exchange hashpartitioning\((\w+)#.*, block#", plans)
    assert shuffle_keys == ["station_id", "neighbour_id"]


def test_site_requests_only_blocks_with_enough_neighbour_coverage(
    spark, tmp_path, monkeypatch
):
    years = {
        "1": [2006, 2007, 2008],
        "2": [2006, 2007],
        "3": [2006, 2009],
        "silent": [],
    }
    rows = (
        row
        for station_id in years
        for y in years[station_id]
        for row in make_daily_readings(station_id, date(y, 1, 1), [50])
    )
    stations = [
        make_station(station_id, position=(40.0, -100.0)) for station_id in years
    ]
    data_dir = write_tables(tmp_path, readings=add_row_numbers(rows), stations=stations)
    original_wanted_blocks = cross_check._wanted_blocks
    requested_pairs = []

    def wanted_blocks_spy(*args):
        requests_df = original_wanted_blocks(*args)
        requested_pairs.extend(
            collect_sorted_rows(requests_df.select("station_id", "neighbour_id"))
        )
        return requests_df

    monkeypatch.setattr(cross_check, "_wanted_blocks", wanted_blocks_spy)
    assert queries.neighbour_check(spark, data_dir).isEmpty()
    assert requested_pairs == [
        (site, neighbour) for site in "123" for neighbour in "123" if neighbour != site
    ]


def test_neighbour_check_handles_nulls_duplicates_and_gaps(spark, tmp_path):
    gap = [None] * 40
    temps_by_site = {
        ("1", "0"): [90, *gap, 90, *gap, 90, *gap, 90],
        ("2", ""): [50, *gap, 50, *gap, "n/a"],
        ("3", "0"): [52, *gap, None, *gap, 52, *gap, 52, *gap, 52],
        ("4", "0"): [54, *gap, None, *gap, None, *gap, 80, *gap, -20],
        ("5", None): [0] * 200,
        (None, "0"): [0] * 200,
    }
    stations = [
        make_station(station_id, wban=wban, position=(40.0, -100.0))
        for station_id, wban in temps_by_site
    ]
    stations += [
        make_station("silent", position=(40.0, -100.0)),
        make_station("unplaced"),
    ]
    rows = [
        row
        for site, temps in temps_by_site.items()
        for row in make_daily_readings(site[0], START, temps, site[1])
    ]
    readings = add_row_numbers(
        [
            *rows,
            *make_daily_readings("unplaced", START, [0] * 200),
            *make_daily_readings("1", START, [91]),
        ]
    )
    data_dir = write_tables(tmp_path, readings=2 * readings, stations=2 * stations)
    assert collect_sorted_rows(queries.neighbour_check(spark, data_dir)) == [
        ("1", "0", START, 91, 3, 52),
        ("1", "0", date(2006, 5, 4), 90, 2, 66),
        ("3", "0", date(2006, 5, 4), 52, 2, 85),
    ]
