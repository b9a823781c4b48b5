"""Document quality filtering with heuristic rules and boosted trees over text statistics."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from isotherm.llm.batches import batch_column, to_struct_array
from isotherm.llm.boosted_trees import BoostedTrees, fit_boosted_trees
from isotherm.llm.frames import sample_labelled_docs, whole_text, with_struct_fields
from isotherm.llm.text_statistics import STATISTICS, compute_statistics, text_statistics

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
MAX_EXAMPLES = 50_000

# Each feature is (numerator, optional denominator, monotonic constraint). Increasing a feature
# marked -1 can never raise the score, and increasing one marked 1 can never lower it.
FEATURES = [
    ("n_words", None, 1),
    ("word_chars", "n_words", 0),
    ("n_symbols", "n_words", -1),
    ("n_punctuation", "word_chars", -1),
    ("n_capitals", "word_chars", -1),
    ("n_digits", "word_chars", -1),
    ("n_dup_lines", "n_lines", -1),
    ("n_repeat_words", "n_words", -1),
    ("n_short_words", "n_words", 0),
    ("n_words", "n_lines", 0),
]


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = MAX_EXAMPLES,
) -> BoostedTrees:
    """Train a quality classifier on ``labels``, where 1 marks a good document and 0 a bad one.

    The trees are fitted to the statistics of a deterministic sample of at most ``max_examples``
    labelled documents; null and conflicting labels are ignored. With no usable labels, every
    text scores 0.5, so only the heuristic rules reject documents.
    """
    sample = sample_labelled_docs(docs, labels, label_col, max_examples)
    sample = with_struct_fields(sample, text_statistics(whole_text())).drop("text")
    table = sample.toArrow().sort_by("doc_id")
    columns = {name: table[name].to_numpy() for name in [*STATISTICS, "label"]}
    constraints = [constraint for _, _, constraint in FEATURES]
    return fit_boosted_trees(
        build_feature_matrix(columns), columns["label"], constraints
    )


def score_quality(
    docs: DataFrame, model: BoostedTrees, min_score: float = 0.5
) -> DataFrame:
    """Add the ``text_statistics`` and ``base_failed, quality_score, kept`` to every row.

    ``base_failed`` flags texts with fewer than ten words, including empty ones, and texts with
    over 20% of their words in repeated runs. The rest are ``kept`` if the model scores them at
    least ``min_score``. Each row is scored on its text alone, without a shuffle, so ids may be
    null or duplicated.

    Long texts are not truncated. Empty input returns no rows. Existing columns are preserved
    unless an added column has the same name.
    """
    return with_struct_fields(docs, _quality_result_column(model, min_score))


def drop_low_quality(
    docs: DataFrame, model: BoostedTrees, min_score: float = 0.5
) -> DataFrame:
    """Filter to the rows that ``score_quality`` marks as ``kept``, leaving them unchanged."""
    return docs.where(_quality_result_column(model, min_score)["kept"])


def build_feature_matrix(statistics: Mapping[str, np.ndarray]) -> np.ndarray:
    """Return one row of ``FEATURES`` per text."""
    return np.column_stack(
        [
            statistics[numerator]
            / (np.maximum(statistics[denominator], 1) if denominator else 1)
            for numerator, denominator, _ in FEATURES
        ]
    )


def _quality_result_column(model: BoostedTrees, min_score: float) -> Column:
    def score_batch(texts: pa.Array) -> pa.Array:
        stats = compute_statistics(texts)
        n_words = stats["n_words"]
        n_repeat_words = stats["n_repeat_words"]
        base_failed = (n_words < MIN_WORDS) | (
            100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
        )
        score = model.probability(build_feature_matrix(stats))
        passed = ~base_failed & (score >= min_score)
        return to_struct_array(
            **stats, base_failed=base_failed, quality_score=score, kept=passed
        )

    stats_schema = ", ".join(f"{name} long" for name in STATISTICS)
    schema = f"{stats_schema}, base_failed boolean, quality_score double, kept boolean"
    return batch_column(score_batch, schema, whole_text())
