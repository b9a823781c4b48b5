"""Test reference site selection, temperature events and record reconstruction against brute force."""

import itertools
from collections import defaultdict
from datetime import date, timedelta

import pandas as pd
import pytest

from isotherm.plans.spatial import queries
from tests.building import (
    make_daily_readings,
    add_row_numbers,
    make_station,
    write_tables,
)
from tests.comparing import assert_same_rows, collect_sorted_rows, read_shared_view
from tests.odd_tables import make_edge_case_tables
from tests.test_nearest import make_point_layout

SITE_KEY = ["station_id", "wban"]


def assert_thinned_greedily(spark, data_dir):
    daily = read_shared_view(
        data_dir, "daily_temps JOIN site_positions USING (station_id, wban)"
    )
    ranked = sorted(
        (-count, site) for site, count in daily.groupby(SITE_KEY).size().items()
    )
    distances_m = defaultdict(int)
    for row in read_shared_view(data_dir, "ranked_neighbours").itertuples(index=False):
        distances_m[row[:2], row[2:4]] = round(row.distance_km * 1000)
    selected = []
    for _, site in ranked:
        if all(distances_m[site, other] > 100_000 for other in selected):
            selected.append(site)

    expected = []
    for neg_day_count, site in ranked:
        nearest = min(selected, key=lambda other: distances_m[site, other])
        expected.append(
            (
                *site,
                -neg_day_count,
                nearest == site,
                *nearest,
                distances_m[site, nearest] / 1000,
            )
        )
    assert_same_rows(
        collect_sorted_rows(queries.reference_network(spark, data_dir)), expected
    )


def test_reference_network_matches_greedy_thinning(spark, data_dir):
    assert_thinned_greedily(spark, data_dir)


@pytest.mark.parametrize("name", ["poles and date line", "a third at one spot"])
def test_reference_network_handles_edge_case_layouts(spark, tmp_path, name):
    points = dict(enumerate(make_point_layout(name).tolist()))
    readings = [
        row
        for n in points
        for row in make_daily_readings(str(n), date(2006, 1, 1), [5] * (n % 4))
    ]
    stations = [make_station(str(n), position=point) for n, point in points.items()]
    data_dir = write_tables(
        tmp_path, readings=add_row_numbers(readings), stations=stations
    )
    assert_thinned_greedily(spark, data_dir)


def test_events_match_connected_components_of_cell_days(spark, sample_dir):
    daily = read_shared_view(
        sample_dir, "daily_temps JOIN site_positions USING (station_id, wban)"
    )
    by_site_month = daily.groupby([*SITE_KEY, pd.to_datetime(daily.obs_day).dt.month]).t
    daily = daily.assign(
        y=daily.latitude // 2, x=(daily.longitude // 2 + 90) % 180 - 90
    )
    daily = daily.assign(anomaly=daily.t - by_site_month.transform("mean"))[
        by_site_month.transform("size") >= 60
    ]
    cell_anomalies = daily.groupby(["obs_day", "y", "x"]).anomaly.mean()
    unvisited = cell_anomalies[cell_anomalies.abs() > 10.000001].to_dict()
    expected = []
    while unvisited:
        component = [unvisited.popitem()]
        for (day, y, x), anomaly in component:
            for day_offset, dy, dx in itertools.product((-1, 0, 1), repeat=3):
                neighbour = (
                    day + timedelta(day_offset),
                    y + dy,
                    (x + dx + 90) % 180 - 90,
                )
                if unvisited.get(neighbour, 0) * anomaly > 0:
                    component.append((neighbour, unvisited.pop(neighbour)))
        (start, y, x), (end, _, _) = min(component)[0], max(component)[0]
        peak = max((value for _, value in component), key=abs)
        cells = {cell_day[1:] for cell_day, _ in component}
        if end - start >= timedelta(2):
            event_type = "warm" if peak > 0 else "cold"
            expected.append(
                (
                    event_type,
                    start,
                    int(y),
                    int(x),
                    end,
                    len(cells),
                    len(component),
                    peak,
                )
            )
    assert expected
    assert_same_rows(
        collect_sorted_rows(queries.regional_temperature_events(spark, sample_dir)),
        expected,
    )


def test_reconstruction_beats_persistence_baseline(spark, sample_dir, tmp_path):
    result = queries.reconstruct_site_records(
        spark, sample_dir, str(tmp_path)
    ).toPandas()
    result = result.sort_values([*SITE_KEY, "obs_day"])
    daily = read_shared_view(
        sample_dir, "daily_temps SEMI JOIN site_positions USING (station_id, wban)"
    )
    observed = result.dropna(subset="observed_temp").drop(columns="estimated_temp")
    assert sorted(observed.itertuples(index=False)) == sorted(
        daily.itertuples(index=False)
    )
    for _, site_rows in result.groupby(SITE_KEY):
        first_day = site_rows.obs_day.min()
        last_day = site_rows.obs_day.max()
        assert len(site_rows) == (last_day - first_day).days + 1
        assert site_rows.estimated_temp.notna().all() or first_day.replace(
            day=1
        ) == last_day.replace(day=1)

    pairs = result.assign(
        previous=result.groupby(SITE_KEY).observed_temp.shift()
    ).dropna()
    model_mae, baseline_mae = (
        (pairs[c] - pairs.observed_temp).abs().mean() for c in pairs.columns[-2:]
    )
    assert model_mae <= 0.8 * baseline_mae
    metrics = spark.read.parquet(str(tmp_path / "errors")).first()
    assert tuple(metrics) == pytest.approx((len(pairs), model_mae, baseline_mae))


def test_reconstruction_falls_back_to_farther_site_when_nearest_have_no_data(
    spark, tmp_path
):
    first_day = date(2008, 1, 1)
    temps = [30 + day * 7 % 23 for day in range(91)]
    stations = [
        make_station(str(n), position=(40 + n / 1000, -100.0)) for n in range(202)
    ]
    readings = make_daily_readings(
        "0", first_day, temps[:70] + [None] * 10 + temps[80:]
    )
    readings += [
        row
        for n in range(1, 201)
        for row in make_daily_readings(str(n), first_day, temps[:60])
    ]
    readings += make_daily_readings("201", first_day, [temp + 5 for temp in temps[:90]])
    data_dir = write_tables(
        tmp_path, stations=stations, readings=add_row_numbers(readings)
    )
    result = queries.reconstruct_site_records(spark, data_dir).where("station_id = '0'")
    *neighbour_estimates, last_estimate = (
        row.estimated_temp for row in result.orderBy("obs_day").collect()
    )
    assert neighbour_estimates == pytest.approx(temps[:90], abs=0.01)
    assert min(temps) < last_estimate < max(temps)


def test_reconstruction_has_no_leakage_from_target_site_month(spark, odd_dir, tmp_path):
    tables = make_edge_case_tables()
    tables["readings"] = [
        (
            (*row[:4], "-100", row[5])
            if row[1] == "000002" and row[3].startswith("200803")
            else row
        )
        for row in tables["readings"]
    ]
    before, after = (
        queries.reconstruct_site_records(spark, data_dir)
        .where("station_id = '000002' AND trunc(obs_day, 'month') = '2008-03-01'")
        .select("obs_day", "estimated_temp")
        .dropna()
        for data_dir in (odd_dir, write_tables(tmp_path, **tables))
    )
    assert before.count() == 31
    assert_same_rows(collect_sorted_rows(before), collect_sorted_rows(after))
