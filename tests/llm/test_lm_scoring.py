"""Tests for the attention model's numerical correctness and its scores on held-out documents."""

import math

import numpy as np
import pytest

from isotherm.llm import attention, queries
from isotherm.llm.attention import AttentionNetwork, Windows
from isotherm.llm.batches import lengths_to_offsets
from isotherm.llm.lm_scoring import encode_corpus, score_corpus, train_language_model
from isotherm.llm.unigrams import count_words, score_with_unigrams
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import assert_matches_sql, documents, generate_text, read_texts

CONTEXT_LENGTH = 6


@pytest.fixture
def network():
    return AttentionNetwork(
        np.array([90, 0, 40, 9, 0, 7, 5, 3, 2, 2, 1, 1]),
        width=4,
        context=CONTEXT_LENGTH,
    )


@pytest.fixture
def parameters(network):
    return np.random.default_rng(0).normal(0, 0.8, network.size)


def make_single_window(inputs, targets):
    score_mask = np.ones((1, CONTEXT_LENGTH), bool)
    return Windows(np.array([inputs]), np.array([targets]), score_mask, np.zeros(1))


@pytest.mark.parametrize("overlap", [0, 2, 5])
def test_windows_score_each_token_once_with_context(overlap):
    offsets = lengths_to_offsets(np.arange(1, 21))
    windows = Windows.over(np.arange(offsets[-1]), offsets, CONTEXT_LENGTH, overlap)
    assert list(windows.targets[windows.scored]) == list(range(offsets[-1]))
    assert ((windows.inputs + 1) % offsets[-1] == windows.targets)[windows.scored].all()
    window_indices, positions = np.nonzero(windows.scored)
    prefix_lengths = (
        windows.targets[windows.scored] - offsets[windows.texts[window_indices]]
    )
    assert (positions >= np.minimum(overlap, prefix_lengths)).all() and (
        positions <= prefix_lengths
    ).all()


def test_token_probabilities_sum_to_one(network, parameters):
    log_probs = [
        network.log2_probabilities(
            parameters,
            make_single_window([0, 3, 5, 1, 10, 2], [symbol] * CONTEXT_LENGTH),
        )
        for symbol in network.symbol_of
    ]
    assert np.exp2(log_probs).sum(axis=0) == pytest.approx(1)


def test_attention_is_causal(network, parameters):
    windows = (
        make_single_window([0, 1, 2, fourth_token, 4, 5], [3] * CONTEXT_LENGTH)
        for fourth_token in (3, 8)
    )
    original, perturbed = (
        network.log2_probabilities(parameters, window)[0] for window in windows
    )
    assert list(original != perturbed) == [False, False, False, True, True, True]


def test_gradient_matches_finite_differences(network, parameters):
    symbols = np.random.default_rng(1).integers(0, 11, 40)
    windows = Windows.over(
        symbols, np.array([0, 17, 18, 40]), CONTEXT_LENGTH, overlap=2
    )

    def compute_loss(params):
        return -network.log2_probabilities(params, windows).sum()

    steps = 1e-6 * np.eye(network.size)
    numerical_gradient = [
        (compute_loss(parameters + step) - compute_loss(parameters - step)) / 2e-6
        for step in steps
    ]
    assert network.gradient(parameters, windows) == pytest.approx(
        numerical_gradient, abs=1e-5
    )


def test_exp_and_exp2_give_same_log_probs_and_gradient(
    network, parameters, monkeypatch
):
    def evaluate_with(*exponential):
        monkeypatch.setattr(attention, "_exponential", lambda: exponential)
        window = make_single_window(range(6), range(5, 11))
        log_probs = network.log2_probabilities(parameters, window)
        return np.append(log_probs, network.gradient(parameters, window))

    assert evaluate_with(np.exp, math.log(2)) == pytest.approx(
        evaluate_with(np.exp2, 1.0)
    )


def test_constraining_large_parameters_keeps_scores_finite(network, parameters):
    large_params = (1e4 * parameters).astype(np.float32)
    network.restrain(large_params)
    assert np.isfinite(
        network.log2_probabilities(
            large_params, make_single_window(range(6), range(5, 11))
        )
    ).all()


def test_query_scores_every_document(spark, corpus_dir):
    result = queries.language_model_scores(spark, corpus_dir).toArrow()
    assert_matches_sql(result, "unigram_scores", corpus_dir)
    scores = result["score"].to_numpy()
    assert np.isfinite(scores).all() and (scores < 0).all()


def test_trained_model_beats_subword_frequency_baseline_on_held_out_text(
    spark, sample_dir, subwords
):
    texts = list(read_texts(sample_dir).values())
    model = train_language_model(
        encode_corpus(documents(spark, texts[:850]).coalesce(2), subwords)
    )
    untrained_model = model._replace(parameters=model.network.initial_parameters(0))
    held_out_texts = [text for text in texts[850:] if text not in texts[:850]]

    def compute_perplexity(model, texts):
        scores = score_corpus(
            encode_corpus(documents(spark, texts), subwords), model
        ).toPandas()
        return 10 ** -(scores.score.sum() / scores.n_subwords.sum())

    trained_perplexity = compute_perplexity(model, held_out_texts)
    assert trained_perplexity < compute_perplexity(untrained_model, held_out_texts) / 2
    # Reverse the texts to produce deliberately corrupted input.
    assert (
        trained_perplexity
        < compute_perplexity(model, [text[::-1] for text in held_out_texts]) / 10
    )


def test_unigram_scores_are_independent_of_common_word_limit(spark):
    counts = count_words(documents(spark, [generate_text(n, 200) for n in range(9)]))
    docs = documents(spark, [generate_text(n, 60) for n in range(5, 15)])
    join_scores, lookup_scores = (
        score_with_unigrams(docs, counts, limit) for limit in (90, 10**6)
    )
    assert_same_rows(
        collect_sorted_rows(join_scores), collect_sorted_rows(lookup_scores)
    )
