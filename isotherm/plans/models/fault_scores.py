"""Score readings for instrument faults with a model trained on manual review labels."""

from pyspark.ml import PipelineModel
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, max_by, year

from isotherm.operators.cleaning import filter_valid_readings
from isotherm.operators.partitioning import spread
from isotherm.operators.records import (
    nearby_median,
    nearby_temp,
    season_median,
    build_site_series,
    with_site_series,
)
from isotherm.plans.models.training import FIRST_TEST_YEAR, fit_pipeline

_ADJACENT_DAY_OFFSETS = {"before_2": -2, "before_1": -1, "after_1": 1, "after_2": 2}

# Features that detect spikes, stuck sensors and periods reported in Celsius. Each defaults to
# zero when there are no other readings to compare against.
_FEATURES = {
    "spike": "coalesce(least(abs(temp - before_1), abs(temp - after_1)), 0)",
    "off_week": "coalesce(abs(temp - week_median), 0)",
    "off_season": "coalesce(temp - season_median, 0)",
    "equal_days": " + ".join(f"int(temp <=> {name})" for name in _ADJACENT_DAY_OFFSETS),
    "fits_celsius": "coalesce(abs(temp - season_median) - abs(temp * 1.8 + 32 - season_median), 0)",
}

# Number of score bins used to compute ROC AUC. Scores in the same bin count as ties.
_SCORE_BINS = 10_000


def examples(
    readings: DataFrame, reviews: DataFrame, first_test_year: int = FIRST_TEST_YEAR
) -> DataFrame:
    """Return valid readings with adjacent-day context and the latest review result as ``label``."""
    labels = (
        reviews.where(col("faulty").isNotNull())
        .groupBy("seq")
        .agg(max_by("faulty", "review_id").alias("label"))
    )
    labelled = filter_valid_readings(readings).join(labels, "seq", "left")
    return with_site_series(labelled, build_site_series(readings)).select(
        "seq",
        "temp",
        "label",
        *(
            nearby_temp(offset, max_days=7).alias(name)
            for name, offset in _ADJACENT_DAY_OFFSETS.items()
        ),
        nearby_median((-3, -2, -1, 1, 2, 3), max_days=7).alias("week_median"),
        season_median().alias("season_median"),
        (year("obs_day") >= first_test_year).alias("held_out"),
    )


def fit(readings: DataFrame, seed: int = 0) -> PipelineModel:
    """Fit a random forest that estimates fault probability from the labelled training set."""
    labelled = readings.where(col("label").isNotNull() & ~col("held_out"))
    # Random forest sampling depends on row position, so partition and sort for reproducibility.
    training = spread(labelled, "seq").sortWithinPartitions("seq")
    training = training.withColumn("target", col("label").cast("double"))
    estimator = RandomForestRegressor(
        labelCol="target",
        numTrees=20,
        minInstancesPerNode=5,
        featureSubsetStrategy="3",
        seed=seed,
    )
    return fit_pipeline(training, _FEATURES, estimator, default=0.5)


def score(model: PipelineModel, readings: DataFrame) -> DataFrame:
    """Return each reading's ``fault_score``, from 0 (normal) to 1 (faulty)."""
    return model.transform(readings).selectExpr(
        "seq", "held_out", "label", "prediction AS fault_score"
    )


def quality(scores: DataFrame) -> DataFrame:
    """Return label counts and ROC AUC on the held-out set. AUC is null if a class is missing."""
    bins = (
        scores.where(col("held_out") & col("label").isNotNull())
        .groupBy(floor(col("fault_score") * _SCORE_BINS).alias("bin"))
        .agg(count_if("label").alias("faulty"), count_if(~col("label")).alias("sound"))
    )
    negatives_below = F.sum("sound").over(Window.orderBy("bin")) - col("sound") / 2
    return bins.withColumn("outranked", negatives_below).selectExpr(
        "sum(faulty) AS faulty_labels",
        "sum(sound) AS sound_labels",
        "try_divide(sum(faulty * outranked), double(sum(faulty)) * sum(sound)) AS area_under_roc",
    )
