"""Fit and save Spark ML pipelines."""

from collections.abc import Mapping

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame

from isotherm.concurrency import run_concurrently
from isotherm.sources.files import new_output

# Cutoff for time-based train/test splits. Only earlier years are used for training.
FIRST_TEST_YEAR = 2009


def fit_pipeline(
    examples: DataFrame,
    features: Mapping[str, str],
    estimator: Estimator,
    default: float,
) -> PipelineModel:
    """Fit a pipeline that computes ``features`` (named SQL expressions) and adds ``prediction``.

    The expressions are part of the model, so a saved model can be applied to raw input columns.
    If ``examples`` is empty, the pipeline predicts ``default``.
    """
    if examples.isEmpty():
        return PipelineModel(
            [_build_column_transformer({"prediction": f"double({default})"})]
        )
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    return Pipeline(
        stages=[_build_column_transformer(features), assembler, estimator]
    ).fit(examples)


def save_model(model: PipelineModel, metrics: DataFrame, path: str) -> None:
    """Atomically write the ``pipeline`` and its ``metrics`` table to a new directory."""
    with new_output(metrics.sparkSession, path) as staging_path:
        run_concurrently(
            metrics.sparkSession,
            lambda: model.save(f"{staging_path}/pipeline"),
            lambda: metrics.write.parquet(f"{staging_path}/metrics"),
        )


def _build_column_transformer(columns: Mapping[str, str]) -> SQLTransformer:
    select_list = ", ".join(
        f"{expression} AS {name}" for name, expression in columns.items()
    )
    return SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__")
