"""Tests for quality statistics against reference SQL, and for boosted trees on held-out labels."""

import numpy as np
import pytest

from isotherm.llm import queries
from isotherm.llm.boosted_trees import fit_boosted_trees, sigmoid
from isotherm.llm.quality import score_quality, train_quality_model
from isotherm.llm.tables import read_corpus_table
from tests.llm.corpus import assert_matches_sql, documents, make_df, generate_text


@pytest.fixture(scope="module")
def examples():
    """Generate data with an interaction term, non-monotonic in both constrained features."""
    features = np.random.default_rng(0).uniform(-1, 1, (4000, 4))
    margin = (
        features[:, 0]
        - features[:, 1]
        + np.sin(6 * features[:, :2]).sum(1) / 2
        + features[:, 2] * features[:, 3]
    )
    return features, (margin > 0).astype(int)


def test_unconstrained_trees_learn_nonlinearities_and_interactions(examples):
    features, labels = examples
    trees = fit_boosted_trees(features[:3000], labels[:3000], [0, 0, 0, 0])
    assert np.mean((trees.probability(features[3000:]) > 0.5) == labels[3000:]) > 0.92


def test_predictions_respect_monotonic_constraints(examples):
    features, labels = examples
    trees = fit_boosted_trees(features, labels, [1, -1, 0, 0])
    assert np.mean((trees.probability(features) > 0.5) == labels) > 0.85
    for row in features[:50]:
        for feature_index, direction in ((0, 1), (1, -1)):
            grid = np.tile(row, (100, 1))
            grid[:, feature_index] = np.linspace(-1.1, 1.1, 100)
            assert (direction * np.diff(trees.probability(grid)) >= -1e-12).all()


def test_vectorized_scoring_matches_recursive_traversal(examples):
    features, labels = examples
    trees = fit_boosted_trees(features[:60], labels[:60], [1, -1, 0, 0], n_trees=10)

    def get_leaf_value(node, row):
        child = trees.children[
            node, int(row[trees.feature[node]] > trees.threshold[node])
        ]
        return trees.value[node] if child == node else get_leaf_value(child, row)

    margins = [
        trees.bias + sum(get_leaf_value(root, row) for root in trees.roots)
        for row in features[:99]
    ]
    assert trees.probability(features[:99]) == pytest.approx(sigmoid(np.array(margins)))


def test_quality_statistics_match_sql(spark, corpus_dir):
    result = queries.quality_verdicts(spark, corpus_dir).toArrow()
    assert_matches_sql(result, "quality_statistics", corpus_dir)
    scored = result.to_pandas()
    assert (scored.kept == (~scored.base_failed & (scored.quality_score >= 0.5))).all()


def test_model_rejects_held_out_low_quality_docs_that_pass_heuristics(
    spark, sample_dir
):
    docs, labels = (
        read_corpus_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    model = train_quality_model(docs, labels.where("doc_id % 2 = 0"))
    scored = score_quality(docs, model).join(labels.where("doc_id % 2 = 1"), "doc_id")
    passed = scored.where("NOT base_failed").select("kept", "quality").toPandas()
    assert passed[passed.quality == 1].kept.mean() > 0.98
    assert passed[passed.quality == 0].kept.mean() < 0.15


def test_applies_only_heuristics_without_labels(spark):
    ngram = "v w x y z"
    texts = [
        generate_text(1, 9),
        generate_text(1, 10),
        *(f"{ngram} {generate_text(2, num_words)} {ngram}" for num_words in (39, 40)),
    ]
    docs = documents(spark, texts)
    scored = score_quality(
        docs, train_quality_model(docs, make_df(spark, "labels", []))
    )
    assert [row.kept for row in scored.orderBy("doc_id").collect()] == [
        False,
        True,
        False,
        True,
    ]
