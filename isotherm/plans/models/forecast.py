"""Forecast each site's next-day temperature from its recent history."""

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, year

from isotherm.operators.records import (
    nearby_median,
    nearby_temp,
    record_days,
    build_site_series,
)
from isotherm.plans.models.training import FIRST_TEST_YEAR, fit_pipeline
from isotherm.schema import SITE_DAY_KEY

# Every feature is relative to the previous day, so one model generalises to unseen sites.
# Real weather reverts to the mean gradually, whereas a spike reverts immediately.
_FEATURES = {
    "anomaly": "previous_temp - month_median",
    "jump": "previous_temp - recent_median",
    "mild_jump": "least(greatest(previous_temp - recent_median, -12), 12)",
}


def examples(readings: DataFrame) -> DataFrame:
    """Build lag features for each site-day that has a reading on the previous day."""
    return (
        record_days(build_site_series(readings))
        .select(
            *SITE_DAY_KEY,
            nearby_temp(-1, max_days=1).alias("previous_temp"),
            col("temp").alias("actual_temp"),
            nearby_median(range(-5, 0), max_days=7).alias("recent_median"),
            nearby_median(range(-25, 0, 3), max_days=35).alias("month_median"),
        )
        .where(col("previous_temp").isNotNull())
    )


def fit(site_days: DataFrame, first_test_year: int = FIRST_TEST_YEAR) -> PipelineModel:
    """Fit a model of day-over-day temperature change on the years before ``first_test_year``."""
    training = site_days.where(year("obs_day") < first_test_year)
    training = training.withColumn("change", col("actual_temp") - col("previous_temp"))
    estimator = LinearRegression(labelCol="change", regParam=0.001, solver="normal")
    return fit_pipeline(training, _FEATURES, estimator, default=0.0)


def backtest(
    model: PipelineModel, site_days: DataFrame, first_test_year: int = FIRST_TEST_YEAR
) -> DataFrame:
    """Return ``forecast_temp`` and the actual temperature from ``first_test_year`` onwards."""
    return model.transform(
        site_days.where(year("obs_day") >= first_test_year)
    ).selectExpr(
        *SITE_DAY_KEY,
        "previous_temp",
        "actual_temp",
        "previous_temp + prediction AS forecast_temp",
    )


def errors(forecasts: DataFrame) -> DataFrame:
    """Return the RMSE of the forecast and of a persistence (previous-day) baseline."""
    return forecasts.selectExpr(
        "count(*) AS site_days",
        "sqrt(avg(pow(forecast_temp - actual_temp, 2))) AS rmse",
        "sqrt(avg(pow(previous_temp - actual_temp, 2))) AS previous_day_rmse",
    )
