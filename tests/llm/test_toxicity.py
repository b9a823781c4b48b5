"""Test the index against brute force and scores against held-out labels. Toxic terms are synthetic."""

import numpy as np
import pandas as pd
import pytest

from isotherm.llm import queries
from isotherm.llm.batches import lengths_to_offsets
from isotherm.llm.block_max import BlockMaxIndex, Vectors
from isotherm.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.corpus import documents, replace_words, make_df, generate_text


def to_sparse(dense):
    return Vectors(
        lengths_to_offsets((dense > 0).sum(axis=1)),
        np.nonzero(dense)[1],
        dense[dense > 0],
    )


def make_random_rows(seed, count, density):
    rng = np.random.default_rng(seed)
    rows = rng.integers(1, 3, (count, 30)) * (rng.random((count, 30)) < density)
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1)


@pytest.mark.parametrize(
    ("examples", "density"), [(0, 0.1), (3, 0.1), (900, 0.04), (500, 0.5)]
)
def test_index_returns_exact_nearest_neighbours(examples, density):
    rows = make_random_rows(0, examples, density)
    query_vectors = make_random_rows(1, 600, density)
    indices, scores = BlockMaxIndex(to_sparse(rows), 30, block_size=16).nearest(
        to_sparse(query_vectors), 5
    )
    for products, neighbours, similarities in zip(
        (query_vectors @ rows.T).round(10), indices, scores
    ):
        top_k = [
            row for row in np.argsort(-products, kind="stable")[:5] if products[row] > 0
        ]
        assert list(neighbours) == top_k + [-1] * (5 - len(top_k))
        assert similarities[: len(top_k)] == pytest.approx(products[top_k])


def test_index_prunes_most_blocks(monkeypatch):
    index = BlockMaxIndex(to_sparse(make_random_rows(0, 8000, 0.04)), 30)
    scored_blocks = []
    original_score = index._score_blocks
    monkeypatch.setattr(
        index,
        "_score_blocks",
        lambda *args: scored_blocks.extend(args[1]) or original_score(*args),
    )
    index.nearest(to_sparse(make_random_rows(1, 100, 0.04)), 5)
    assert 0 < len(scored_blocks) < 100 * (8000 / 64) / 5


def test_held_out_accuracy_and_calibration(spark, sample_dir):
    scores = queries.toxicity_scores(spark, sample_dir).toPandas()
    assert len(scores) == 1000 and scores.score.between(0, 1).all()
    assert (scores.predicted == (scores.score >= 0.5)).all()
    held_out = scores[scores.held_out].merge(
        pd.read_parquet(f"{sample_dir}/labels.parquet")
    )
    assert (held_out.predicted == held_out.toxic).mean() > 0.93
    assert np.mean((held_out.score - held_out.toxic) ** 2) < held_out.toxic.var() / 2
    neighbour_ids = {
        example["example_id"] for examples in scores.neighbours for example in examples
    }
    assert neighbour_ids and not neighbour_ids & set(held_out.doc_id)


def test_detects_unseen_inflections_without_bias_from_near_duplicates(spark):
    clean = [generate_text(seed, 80) for seed in range(240)]
    toxic = [
        f"{generate_text(-seed, 80)} snarg{seed} Blorf!" for seed in range(300, 340)
    ]
    near_duplicates = [
        replace_words(f"{generate_text('crowd', 200)} teapot blorf", pos)
        for pos in range(150)
    ]
    labels = [(n, None, int(n >= len(clean))) for n in range(430)]
    docs = documents(spark, clean + toxic + near_duplicates)
    model = train_toxicity_model(docs, make_df(spark, "labels", labels))

    texts = [
        f"{generate_text(999, 70)} SNARGLES",
        f"{generate_text('crowd', 200)} teapot",
        None,
    ]
    scored = score_toxicity(documents(spark, texts), model).orderBy("doc_id").collect()
    assert [row.predicted for row in scored] == [1, 0, 0]
    assert "snarg-" in scored[0].terms and {
        neighbour.label for neighbour in scored[0].neighbours
    } == {1}


def test_training_drops_only_exact_and_near_duplicate_examples(spark):
    overlapping = [
        f"{generate_text('quoted', 100)} {generate_text(seed, 40)}"
        for seed in range(30)
    ]
    distinct = [*overlapping, "", "two words"]
    duplicates = [*(replace_words(text, 120) for text in overlapping), "", "two words"]
    labels = make_df(spark, "labels", [(n, None, 0) for n in range(64)])
    model = train_toxicity_model(documents(spark, distinct + duplicates), labels)
    assert list(model.example_ids) == list(range(32))


def test_retains_rare_predictive_terms_among_many_common_terms(spark):
    clean = [generate_text(seed, 80) for seed in range(200)]
    common_terms = [f"z{number}" for number in range(2100)]
    toxic = [
        " ".join(np.random.default_rng(seed).permutation(common_terms))
        for seed in range(40)
    ]
    toxic += [f"{generate_text(seed, 80)} blorf" for seed in range(240, 260)]
    labels = make_df(
        spark, "labels", [(n, None, int(n >= len(clean))) for n in range(260)]
    )
    model = train_toxicity_model(documents(spark, clean + toxic), labels)

    texts = [f"{generate_text(999, 80)} blorf", generate_text(999, 80), toxic[0]]
    scored = score_toxicity(documents(spark, texts), model).orderBy("doc_id").collect()
    assert "blorf" in scored[0].terms and [row.predicted for row in scored] == [1, 0, 1]
    assert tuple(scored[2].neighbours[0]) == pytest.approx((200, 1, 1))
