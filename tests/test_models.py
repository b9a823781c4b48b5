"""Test fitted models against brute-force results or on held-out data."""

import math
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import array_repeat, col, rand

from isotherm.plans.models import clusters, geography, queries, regressions
from isotherm.plans.quality.queries import celsius_stretches
from isotherm.sources.tables import read_tables
from tests.building import (
    make_daily_readings,
    make_df,
    add_row_numbers,
    make_station,
    write_tables,
)
from tests.comparing import assert_same_rows, collect_sorted_rows, read_shared_view
from tests.odd_tables import make_edge_case_tables


def rmse(errors) -> float:
    return math.sqrt(np.mean(np.square(errors)))


def to_tuples(df: pd.DataFrame, *columns: str) -> list[tuple]:
    return list(df[list(columns)].itertuples(index=False, name=None))


def compute_weighted_means(readings: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
    sums = readings.assign(total=readings.t * readings.n, rows=1).groupby(
        keys, as_index=False
    )
    sums = sums[["total", "n", "rows"]].sum()
    return sums.assign(mean_temp=sums.total / sums.n)


def test_seasonal_fit_recovers_noise_free_curve(spark):
    angles = 2 * np.pi * np.arange(1, 366) / 365.25
    rows = make_daily_readings(
        "curve", date(2007, 1, 1), 50 - 20 * np.cos(angles) + 3 * np.sin(angles)
    )
    rows += make_daily_readings("flat", date(2007, 1, 1), [71.3] * 365)
    rows += make_daily_readings("short", date(2007, 1, 1), [5] * 99)
    curves = regressions.fit_seasonal_curves(
        make_df(spark, "readings", add_row_numbers(rows))
    )
    expected = [
        ("curve", 365, 50.0, -20.0, 3.0, 0.0),
        ("flat", 365, 71.3, 0.0, 0.0, 0.0),
    ]
    assert_same_rows(collect_sorted_rows(curves), expected)


def test_levels_and_offsets_match_least_squares_fit(spark, data_dir, tmp_path):
    levels = queries.state_series_with_station_offsets(
        spark, data_dir, str(tmp_path)
    ).toPandas()
    offsets = spark.read.parquet(str(tmp_path / "offsets")).toPandas()
    month_keys = ["state", "year", "month"]
    station_means = compute_weighted_means(
        read_shared_view(data_dir, "state_readings"), [*month_keys, "station_id"]
    )
    raw_means = station_means.groupby(month_keys, as_index=False).mean_temp.agg(
        ["size", "mean"]
    )
    expected = to_tuples(raw_means, *month_keys, "size", "mean")
    assert_same_rows(
        to_tuples(levels, *month_keys, "station_count", "raw_mean"), expected
    )

    for _, state_rows in (
        station_means.merge(levels).merge(offsets, how="left").groupby("state")
    ):
        effects = [
            pd.get_dummies(state_rows.year * 12 + state_rows.month),
            pd.get_dummies(state_rows.station_id),
        ]
        design_matrix = np.hstack(effects).astype(float)
        fitted = design_matrix @ np.linalg.lstsq(design_matrix, state_rows.mean_temp)[0]
        assert list(state_rows.level_temp + state_rows.offset) == pytest.approx(
            fitted, abs=1e-8
        )
        assert state_rows.groupby("station_id").offset.first().sum() == pytest.approx(
            0, abs=1e-8
        )


def test_offsets_sum_to_zero_per_connected_component(spark, tmp_path):
    means = [
        ("a", 1, 10),
        ("a", 2, 20),
        ("b", 2, 30),
        ("b", 3, 35),
        ("c", 6, 70),
        ("d", 6, 80),
    ]
    readings = [
        (station_id, "0", f"2007{month:02d}01", str(temp), "1")
        for station_id, month, temp in means
    ]
    stations = [make_station(station_id) for station_id in "abcd"]
    data_dir = write_tables(
        tmp_path, readings=add_row_numbers(readings), stations=stations
    )
    levels = queries.state_series_with_station_offsets(spark, data_dir)
    expected = [(1, 15.0), (2, 25.0), (3, 30.0), (6, 75.0)]
    assert_same_rows(
        collect_sorted_rows(levels.select("month", "level_temp")), expected
    )


def test_geography_model_beats_monthly_mean_on_held_out_sites(
    spark, sample_dir, tmp_path
):
    result = queries.temperature_from_geography(
        spark, sample_dir, str(tmp_path)
    ).toPandas()
    keys = ["station_id", "wban", "month"]
    means = compute_weighted_means(
        read_shared_view(sample_dir, "usable NATURAL JOIN site_positions"), keys
    )
    expected = to_tuples(means[means.rows >= 10], *keys, "mean_temp")
    assert_same_rows(to_tuples(result, *keys, "observed_temp"), expected)

    model_rmse = rmse(result.predicted_temp - result.observed_temp)
    baseline_rmse = rmse(
        result.observed_temp - result.groupby("month").observed_temp.transform("mean")
    )
    assert model_rmse <= 0.6 * baseline_rmse
    metrics = spark.read.parquet(str(tmp_path / "model" / "metrics")).first()
    assert (metrics.rmse, metrics.month_mean_rmse) == pytest.approx(
        (model_rmse, baseline_rmse)
    )

    features = spark.createDataFrame(
        [(45.0, 0.0, None, 1), (45.0, 0.0, 3000.0, 7), (45.0, 0.0, 0.0, 7)],
        "latitude double, longitude double, elevation double, month int",
    )
    model = PipelineModel.load(str(tmp_path / "model" / "pipeline"))
    winter_temp, mountain_temp, summer_temp = (
        row.prediction for row in model.transform(features).collect()
    )
    assert max(winter_temp, mountain_temp) < summer_temp - 10


def test_geography_model_has_no_leakage_from_target_site(spark, odd_dir, tmp_path):
    tables = make_edge_case_tables()
    tables["readings"] = [
        (*row[:4], "-100", row[5]) if row[1] == "000002" else row
        for row in tables["readings"]
    ]
    before, after = (
        queries.temperature_from_geography(spark, data_dir).toPandas()
        for data_dir in (odd_dir, write_tables(tmp_path, **tables))
    )
    assert np.isfinite(before.predicted_temp).all()
    site_predictions = [
        to_tuples(df[df.station_id == "000002"], "month", "predicted_temp")
        for df in (before, after)
    ]
    assert len(site_predictions[0]) == 12
    assert_same_rows(*site_predictions, tolerance=1e-6)


def test_predictions_are_independent_of_training_row_order(spark, odd_dir):
    examples = geography.site_months(
        *read_tables(spark, odd_dir, "readings", "stations")
    ).toArrow()
    polar_examples = spark.createDataFrame(examples).where("latitude < -88")
    single_partition_result, multi_partition_result = (
        geography.fit(
            polar_examples.repartition(num_partitions).sortWithinPartitions(
                rand(num_partitions)
            )
        )
        .transform(polar_examples)
        .select("station_id", "wban", "month", "prediction")
        for num_partitions in (1, 5)
    )
    assert_same_rows(
        collect_sorted_rows(single_partition_result),
        collect_sorted_rows(multi_partition_result),
        tolerance=1e-7,
    )


def test_forecast_beats_persistence_baseline(spark, sample_dir, tmp_path):
    result = queries.next_day_forecast(spark, sample_dir, str(tmp_path)).toPandas()
    daily = read_shared_view(sample_dir, "daily_temps")
    lagged = daily.assign(
        obs_day=daily.obs_day + pd.Timedelta(days=1), previous=daily.t
    )
    pairs = daily[daily.obs_day >= date(2009, 1, 1)].merge(lagged.drop(columns="t"))
    keys = ["station_id", "wban", "obs_day"]
    expected = to_tuples(pairs, *keys, "previous", "t")
    assert_same_rows(to_tuples(result, *keys, "previous_temp", "actual_temp"), expected)

    model_rmse = rmse(result.forecast_temp - result.actual_temp)
    baseline_rmse = rmse(result.previous_temp - result.actual_temp)
    assert (
        np.isfinite(result.forecast_temp).all() and model_rmse <= 0.97 * baseline_rmse
    )
    metrics = spark.read.parquet(str(tmp_path / "model" / "metrics")).first()
    assert (metrics.rmse, metrics.previous_day_rmse) == pytest.approx(
        (model_rmse, baseline_rmse)
    )
    assert PipelineModel.load(str(tmp_path / "model" / "pipeline")).stages


def test_forecast_has_no_leakage_from_target_or_future_days(spark, odd_dir, tmp_path):
    tables = make_edge_case_tables()
    tables["readings"] += [
        (10**6 + row[0], *row[1:4], "-100", "4")
        for row in tables["readings"]
        if row[3] >= "200903"
    ]
    before, after = (
        queries.next_day_forecast(spark, data_dir)
        .where("obs_day <= '2009-03-01'")
        .toPandas()
        for data_dir in (odd_dir, write_tables(tmp_path, **tables))
    )
    joined = before.merge(after, on=["station_id", "wban", "obs_day"])
    assert len(joined) == len(before) and (joined.actual_temp_y == -100).any()
    assert list(joined.forecast_temp_x) == pytest.approx(list(joined.forecast_temp_y))


def test_fault_classifier_meets_auc_threshold_on_held_out_data(
    spark, sample_dir, tmp_path
):
    result = queries.faulty_reading_classifier(
        spark, sample_dir, str(tmp_path)
    ).toPandas()
    reviews = (
        read_shared_view(sample_dir, "reading_reviews")
        .dropna()
        .sort_values("review_id")
    )
    labels = dict(zip(reviews.seq, reviews.faulty))
    usable_readings = to_tuples(read_shared_view(sample_dir, "usable"), "seq", "year")
    expected = [(seq, year >= 2009, labels.get(seq)) for seq, year in usable_readings]
    assert_same_rows(to_tuples(result, "seq", "held_out", "label"), expected)
    assert result.fault_score.between(0, 1).all()

    scores = result[result.held_out].groupby("label").fault_score
    margins = np.subtract.outer(
        *(scores.get_group(label).to_numpy() for label in (True, False))
    )
    auc = np.mean((np.sign(margins) + 1) / 2)
    assert auc >= 0.85
    metrics = spark.read.parquet(str(tmp_path / "model" / "metrics")).first()
    assert metrics.area_under_roc == pytest.approx(auc, abs=1e-3)


def test_celsius_stretches_agree_with_manual_reviews(spark, sample_dir):
    intervals = celsius_stretches(spark, sample_dir).toPandas()
    reviewed = read_shared_view(
        sample_dir, "usable JOIN reading_reviews USING (seq)"
    ).merge(intervals)
    labels = reviewed[
        reviewed.obs_day.between(reviewed.start_day, reviewed.end_day)
    ].faulty.dropna()
    assert len(labels) > 50 and labels.mean() > 0.9


def test_held_out_labels_do_not_affect_fault_scores(spark, odd_dir, tmp_path):
    tables = make_edge_case_tables()
    held_out_seqs = {row[0] for row in tables["readings"] if row[3] >= "2009"}
    tables["reading_reviews"] += [(10**6 + seq, seq, True) for seq in held_out_seqs]
    before, after = (
        collect_sorted_rows(
            queries.faulty_reading_classifier(spark, data_dir).select(
                "seq", "fault_score"
            )
        )
        for data_dir in (odd_dir, write_tables(tmp_path, **tables))
    )
    assert_same_rows(before, after)


def test_clusters_are_compact_ordered_and_converged(spark, data_dir, tmp_path):
    result = queries.climate_clusters(spark, data_dir, str(tmp_path)).toPandas()
    result = result.set_index("station_id").sort_index()
    means = compute_weighted_means(
        read_shared_view(data_dir, "usable"), ["station_id", "month"]
    )
    profiles = means.pivot(
        index="station_id", columns="month", values="mean_temp"
    ).dropna()
    assert list(result.index) == list(profiles.index)
    assert list(result.annual_temp) == pytest.approx(list(profiles.mean(axis=1)))

    centroids = profiles.groupby(result.cluster_id).mean()
    assert list(centroids.index) == [1, 2, 3, 4, 5, 6]
    assert centroids.mean(axis=1).is_monotonic_increasing
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(result.cluster_id) == list(distances.argmin(axis=1) + 1)
    assert list(result.distance) == pytest.approx(distances.min(axis=1), abs=1e-9)
    assert (result.distance**2).sum() <= (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum() / 4
    saved_centroids = sorted(spark.read.parquet(str(tmp_path / "centres")).collect())
    assert np.allclose([row.centre for row in saved_centroids], centroids)


def test_cluster_count_does_not_exceed_distinct_profiles(spark):
    stations = spark.range(9).withColumn(
        "profile", array_repeat(col("id") % 3 * 0.1, 12)
    )
    clustered = clusters.cluster(stations).select("id", "cluster_id")
    assert collect_sorted_rows(clustered) == [(i, i % 3 + 1) for i in range(9)]


def test_empty_cluster_is_reseeded(spark):
    stations = spark.range(9).withColumn(
        "profile", array_repeat(col("id") % 3 * 10.0, 12)
    )
    _, centroids = clusters.refine_centres(
        stations, [[1.0] * 12, [500.0] * 12, [900.0] * 12], 3
    )
    assert sorted(centroid[0] for centroid in centroids) == [0, 10, 20]
