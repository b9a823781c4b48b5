"""Test that homogenisation detects shifts injected into synthetic data, with no false positives."""

from datetime import date, timedelta
from unittest.mock import patch

import numpy as np
import pytest

from isotherm.functions.changepoints import ChangepointConfig, detect_changepoints
from isotherm.plans.spatial import neighbours
from isotherm.plans.spatial.queries import homogenize_site_series
from isotherm.session import session_setting
from tests.building import (
    make_daily_readings,
    add_row_numbers,
    make_station,
    write_tables,
)
from tests.comparing import assert_same_rows, collect_sorted_rows, read_shared_view

START, DAYS = date(2006, 1, 1), 1100

# Station ID -> {offset in days: shift magnitude}.
INJECTED_SHIFTS = {
    "0": {400: 4.0},
    "1": {250: -5.0, 800: 3.0},
    "2": {700: -3.0},
    "brief": {360: 15.0},
}


@pytest.fixture(scope="module")
def output(spark, tmp_path_factory):
    rng = np.random.default_rng(0)
    days = np.arange(DAYS)
    # The whole region warms permanently on day 550. This is a climate signal and must be preserved.
    weather = np.convolve(rng.normal(0, 3, DAYS), np.ones(4), "same") + 5 * (
        days >= 550
    )
    readings, stations = [], []
    for index in range(12):
        climate = 45 + index - (18 + index) * np.cos(2 * np.pi * days / 365.25)
        temps = climate + weather + rng.normal(0, 1.5, DAYS)
        for offset, size in INJECTED_SHIFTS.get(str(index), {}).items():
            temps[offset:] += size
        # Gradual drift, spikes and faults lasting a few days must not be detected as shifts.
        if index == 4:
            temps += 2.5 * days / DAYS
        temps[rng.choice(DAYS, 10)] += 45
        temps[80 * index : 80 * index + 8] -= 30
        reported_temps = [
            None if rng.random() < 0.05 else round(temp, 1) for temp in temps
        ]
        readings += make_daily_readings(str(index), START, reported_temps)
        stations.append(make_station(str(index), position=(40 + index / 10, -100.0)))
    readings += make_daily_readings(
        "unplaced", START, [10] * 300 + [20] * 300
    ) + make_daily_readings("3", START, [7], "short")
    brief_temps = (
        50 + weather + 15 * (days >= 360) - 20 * np.cos(2 * np.pi * days / 365.25)
    )
    readings += make_daily_readings(
        "brief",
        START + timedelta(300),
        (brief_temps + rng.normal(0, 0.5, DAYS))[300:420],
    )
    readings += make_daily_readings(
        "late", START + timedelta(DAYS), [10] * 100 + [20] * 100
    )
    stations += [
        make_station(station_id, position=(40.5, -100.1))
        for station_id in ("brief", "late")
    ]

    base_dir = tmp_path_factory.mktemp("network")
    data_dir = write_tables(
        base_dir, readings=add_row_numbers(readings), stations=stations
    )
    broadcast_disabled = session_setting(
        spark, "spark.sql.autoBroadcastJoinThreshold", "-1"
    )
    with patch.object(neighbours, "_LINKS_PER_COPY", 3), broadcast_disabled:
        homogenize_site_series(spark, data_dir, str(base_dir / "out"))
    return base_dir / "out"


def test_detected_shifts_match_injected_shifts(spark, output):
    sites = spark.read.parquet(str(output / "sites"))
    detected = sorted(sites.selectExpr("station_id", "inline(shifts)").collect())
    injected = [
        (station_id, *shift)
        for station_id, shifts in INJECTED_SHIFTS.items()
        for shift in shifts.items()
    ]
    assert [row.station_id for row in detected] == [
        station_id for station_id, _, _ in injected
    ]
    for row, (_, offset, size) in zip(detected, injected):
        assert abs(row.shift_day - (START + timedelta(offset))) <= timedelta(5)
        assert row.shift == pytest.approx(size, abs=0.5)


def test_reports_status_for_each_site(spark, output):
    sites = spark.read.parquet(str(output / "series")).select(
        "station_id", "wban", "status"
    )
    assert collect_sorted_rows(sites.where("status <> 'clean'").distinct()) == [
        *((station_id, "0", "adjusted") for station_id in "012"),
        ("3", "short", "too_short"),
        ("brief", "0", "adjusted"),
        ("late", "0", "no_neighbours"),
        ("unplaced", "0", "unplaced"),
    ]


def test_adjusts_series_to_latest_segment_level(spark, output):
    series = spark.read.parquet(str(output / "series")).toPandas()
    expected = [
        sum(
            size
            for offset, size in INJECTED_SHIFTS.get(station_id, {}).items()
            if offset > (day - START).days
        )
        for station_id, day in zip(series.station_id, series.obs_day)
    ]
    assert np.mean(np.abs(series.adjustment - expected) < 0.5) > 0.998
    assert np.allclose(series.adjusted_temp, series.temp + series.adjustment)


def test_preserves_all_site_days(spark, data_dir):
    series = homogenize_site_series(spark, data_dir)
    expected = read_shared_view(data_dir, "daily_temps").itertuples(
        index=False, name=None
    )
    assert_same_rows(
        collect_sorted_rows(series.select("station_id", "wban", "obs_day", "temp")),
        expected,
    )
    assert series.where("adjustment IS NULL OR NOT abs(adjustment) < 40").isEmpty()


def test_detects_small_shift_only_at_documented_changepoint():
    days = np.arange(1461)
    values = np.where(days % 2, 7.0, -7.0) + 1.5 * (days >= 730)
    assert detect_changepoints(days, values, [], ChangepointConfig())[0] == []
    assert detect_changepoints(days, values, [100, 730], ChangepointConfig())[0] == [
        730
    ]
