"""Estimate monthly temperature from position and elevation for locations without a station."""

from functools import partial, reduce

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, pmod, xxhash64

from isotherm.concurrency import run_concurrently
from isotherm.operators.aggregates import aggregate_totals, weighted_mean
from isotherm.operators.cleaning import filter_valid_readings, with_year_month
from isotherm.operators.nearest import POSITION
from isotherm.plans.models.training import fit_pipeline
from isotherm.plans.spatial.sites import get_geolocated_sites
from isotherm.schema import SITE_KEY

# Station lists encode missing elevation as null or the sentinel value -999.9.
_KNOWN_ELEVATION = "if(elevation <> -999.9 AND abs(elevation) < 10000, elevation, NULL)"

# Earth's mean surface temperature in degrees Fahrenheit, predicted when there is no training data.
_GLOBAL_MEAN_TEMP = 59.0

# Temperature falls with latitude and elevation. Seasonal amplitude grows away from the equator,
# with opposite sign in each hemisphere. A small set of such features generalises to new regions.
_FEATURES = {
    "poleward": "abs(latitude)",
    "polar": "pow(sin(radians(latitude)), 2)",
    "height": f"coalesce({_KNOWN_ELEVATION}, 0)",
    "height_unknown": f"double({_KNOWN_ELEVATION} IS NULL)",
    "season_cos": "sin(radians(latitude)) * cos(month * pi() / 6)",
    "season_sin": "sin(radians(latitude)) * sin(month * pi() / 6)",
}


def site_months(
    readings: DataFrame, stations: DataFrame, min_readings: int = 10
) -> DataFrame:
    """Return ``observed_temp``, position and elevation per geolocated site and calendar month."""
    totals = aggregate_totals(
        with_year_month(filter_valid_readings(readings)), [*SITE_KEY, "month"]
    )
    return (
        weighted_mean(
            totals.where(col("reading_rows") >= min_readings), "observed_temp"
        )
        .join(
            get_geolocated_sites(stations, elevation=F.min(expr(_KNOWN_ELEVATION))),
            SITE_KEY,
        )
        .select(*SITE_KEY, *POSITION, "elevation", "month", "observed_temp")
    )


def fit(examples: DataFrame) -> PipelineModel:
    """Fit a ridge regression on ``latitude``, ``elevation`` (may be missing) and ``month``."""
    # Latitude features have low variance in a small region, so standardising them would leave
    # them effectively unregularised.
    estimator = LinearRegression(
        labelCol="observed_temp", regParam=0.01, solver="normal", standardization=False
    )
    return fit_pipeline(examples, _FEATURES, estimator, _GLOBAL_MEAN_TEMP)


def predict_out_of_fold(examples: DataFrame, num_folds: int = 3) -> DataFrame:
    """Return ``predicted_temp`` for every site from a model fitted without that site."""
    fold = pmod(xxhash64(*SITE_KEY), lit(num_folds))

    def predict(test_fold: int) -> DataFrame:
        return fit(examples.where(fold != test_fold)).transform(
            examples.where(fold == test_fold)
        )

    predictions = run_concurrently(
        examples.sparkSession, *(partial(predict, n) for n in range(num_folds))
    )
    return reduce(DataFrame.unionByName, predictions).selectExpr(
        *SITE_KEY, "month", "observed_temp", "prediction AS predicted_temp"
    )


def errors(predictions: DataFrame) -> DataFrame:
    """Return the RMSE of the model and of a baseline that predicts each month's overall mean."""
    monthly_errors = predictions.groupBy("month").agg(
        count("*").alias("rows"),
        expr("sum(pow(predicted_temp - observed_temp, 2)) AS model_squares"),
        expr("count(*) * var_pop(observed_temp) AS baseline_squares"),
    )
    return monthly_errors.selectExpr(
        "sum(rows) AS site_months",
        "sqrt(sum(model_squares) / sum(rows)) AS rmse",
        "sqrt(sum(baseline_squares) / sum(rows)) AS month_mean_rmse",
    )
