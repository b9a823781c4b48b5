"""Model fitting entry points that read their input tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from isotherm.plans.models import (
    clusters,
    fault_scores,
    forecast,
    geography,
    regressions,
    station_offsets,
)
from isotherm.plans.models.training import save_model
from isotherm.sources.tables import read_table, read_tables
from isotherm.sources.workspace import materialize, make_scratch_path, save_table


def station_seasonal_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a seasonal curve for every station with readings in all twelve months."""
    return regressions.fit_seasonal_curves(read_table(spark, data_dir, "readings"))


def state_temperature_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each state's annual temperature trend from within-station changes."""
    return regressions.fit_state_trends(
        *read_tables(spark, data_dir, "readings", "stations")
    )


def state_series_with_station_offsets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate monthly state temperatures, corrected for bias from stations opening and closing."""
    output = output or make_scratch_path(spark, "station-offsets")
    series = station_offsets.station_series(
        *read_tables(spark, data_dir, "readings", "stations")
    )
    series = materialize(series, "station-series")
    levels = save_table(station_offsets.fit_state_levels(series), f"{output}/levels")
    save_table(station_offsets.offsets(series, levels), f"{output}/offsets")
    return levels


def temperature_from_geography(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return out-of-fold predictions of each site's monthly temperature from its geography."""
    output = output or make_scratch_path(spark, "geography")
    examples = geography.site_months(
        *read_tables(spark, data_dir, "readings", "stations")
    )
    examples = materialize(examples, "site-months")
    predictions = geography.predict_out_of_fold(examples)
    save_model(
        geography.fit(examples), geography.errors(predictions), f"{output}/model"
    )
    return predictions


def next_day_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a next-day forecast on the years before 2009 and backtest it from 2009 onwards."""
    output = output or make_scratch_path(spark, "forecast")
    examples = materialize(
        forecast.examples(read_table(spark, data_dir, "readings")), "site-days"
    )
    model = forecast.fit(examples)
    forecasts = forecast.backtest(model, examples)
    save_model(model, forecast.errors(forecasts), f"{output}/model")
    return forecasts


def faulty_reading_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a fault model on reviewed readings from before 2009 and score every valid reading."""
    output = output or make_scratch_path(spark, "fault-scores")
    examples = fault_scores.examples(
        *read_tables(spark, data_dir, "readings", "reading_reviews")
    )
    examples = materialize(examples, "readings-in-context")
    model = fault_scores.fit(examples)
    scores = fault_scores.score(model, examples)
    save_model(model, fault_scores.quality(scores), f"{output}/model")
    return scores


def climate_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster stations into six climate types by their twelve monthly means."""
    output = output or make_scratch_path(spark, "clusters")
    profiles = materialize(
        clusters.profiles(read_table(spark, data_dir, "readings")), "profiles"
    )
    clustered = clusters.cluster(profiles)
    save_table(clusters.compute_cluster_centres(clustered), f"{output}/centres")
    return clustered.select("station_id", "annual_temp", "cluster_id", "distance")
