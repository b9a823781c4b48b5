"""Toxicity scoring with a k-nearest-neighbours classifier.

Texts are represented as TF-IDF vectors over discriminative terms (Yang and Pedersen, 1997);
without feature selection, the nearest examples would simply share a topic. The example index is
broadcast, so the exact cosine similarity search runs locally in each partition.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    col,
    count,
    explode,
    lit,
    pmod,
    xxhash64,
)

from isotherm.llm.batches import (
    batch_column,
    to_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    to_struct_array,
)
from isotherm.llm.block_max import BlockMaxIndex, Vectors
from isotherm.llm.boosted_trees import sigmoid
from isotherm.llm.frames import sample_labelled_docs, whole_text, with_struct_fields
from isotherm.llm.terms import (
    count_terms,
    inverse_document_frequencies,
    select_discriminative_terms,
    normalised_tf_idf,
)
from isotherm.llm.words import LOWER_CASE, Words, rehash, hash_ngrams
from isotherm.sources.workspace import materialize

MAX_EXAMPLES = 20_000
NEIGHBOURS = 10

_FOLDS = 5
_SKETCH_HASHES = 4
_SKETCH_WORDS = 5
_NEAR_DUPLICATE_THRESHOLD = 0.8
_SCORE_SCHEMA = (
    "score double, predicted int, terms array<string>,"
    " neighbours array<struct<example_id: long, label: int, similarity: double>>"
)


class ToxicityModel(NamedTuple):
    """Indexed training examples, plus the slope and intercept that map their votes to log odds."""

    vocabulary: pa.Array
    idf: np.ndarray
    index: BlockMaxIndex
    example_ids: np.ndarray
    labels: np.ndarray
    neighbours: int
    calibration: np.ndarray

    def score(self, texts: pa.Array) -> pa.Array:
        """Score a batch of texts, returning the columns added by ``score_toxicity``."""
        vectors = normalised_tf_idf(count_terms(texts, self.vocabulary)[0], self.idf)
        indices, similarities = self.index.nearest(vectors, self.neighbours)
        slope, intercept = self.calibration
        score = sigmoid(
            slope * _weighted_votes(self.labels, indices, similarities) + intercept
        )
        found = indices >= 0
        neighbours = to_struct_array(
            example_id=self.example_ids[indices[found]],
            label=self.labels[indices[found]],
            similarity=similarities[found],
        )
        is_discriminative = vectors.terms > 0
        terms = self.vocabulary.take(vectors.terms[is_discriminative])
        return to_struct_array(
            score=score,
            predicted=(score >= 0.5).astype(np.int32),
            terms=to_list_array(
                terms,
                offsets_to_parent_indices(vectors.bounds)[is_discriminative],
                len(texts),
            ),
            neighbours=to_list_array(neighbours, np.nonzero(found)[0], len(texts)),
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    n_neighbours: int = NEIGHBOURS,
    max_examples: int = MAX_EXAMPLES,
) -> ToxicityModel:
    """Train a model from ``labels``, where 1 is toxic and 0 is non-toxic.

    Uses a deterministic sample of at most ``max_examples`` labelled documents, with all of their
    discriminative terms as features. Null and conflicting labels are ignored. Near-duplicates
    count once, so a large cluster of them cannot make its own words look toxic. Document
    frequencies come from all of ``docs``. Votes are calibrated by cross-validation: each fold is
    scored using the examples and selected terms of the other folds.
    """
    examples = _deduplicate_examples(
        sample_labelled_docs(docs, labels, label_col, max_examples)
    )
    examples = examples.withColumn("fold", pmod(F.hash("doc_id"), lit(_FOLDS)))
    examples = materialize(examples, "examples")
    vocabulary, term_masks = select_discriminative_terms(examples, _FOLDS)
    idf = inverse_document_frequencies(docs, vocabulary)
    ids, targets, folds, counts = _collect_examples(examples, vocabulary)

    votes = np.zeros(len(ids))
    for fold in range(_FOLDS):
        vectors = normalised_tf_idf(counts, idf * term_masks[fold])
        test_idx = np.flatnonzero(folds == fold)
        train_idx = np.flatnonzero(folds != fold)
        index = BlockMaxIndex(vectors.take(train_idx), len(vocabulary))
        votes[test_idx] = _weighted_votes(
            targets[train_idx], *index.nearest(vectors.take(test_idx), n_neighbours)
        )

    idf = idf * term_masks[-1]
    index = BlockMaxIndex(normalised_tf_idf(counts, idf), len(vocabulary))
    return ToxicityModel(
        vocabulary, idf, index, ids, targets, n_neighbours, _calibrate(votes, targets)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score, predicted`` to every row, with the supporting ``terms`` and ``neighbours``.

    ``score`` is the calibrated probability of label 1; ``predicted`` is 1 when ``score >= 0.5``.
    Similarity ties are broken by example id. A null or empty text scores like any text without
    discriminative terms, and a model with no examples predicts 0. Only the text is read, so ids
    may be null or duplicated, and identical texts get identical scores.

    Texts are never truncated. Empty input produces no rows. Existing columns are preserved unless
    an added column has the same name.
    """
    bc_model = docs.sparkSession.sparkContext.broadcast(model)
    score = batch_column(
        lambda texts: bc_model.value.score(texts), _SCORE_SCHEMA, whole_text()
    )
    return with_struct_fields(docs, score)


def _weighted_votes(
    labels: np.ndarray, indices: np.ndarray, similarities: np.ndarray
) -> np.ndarray:
    """Return the mean of the similarity-weighted neighbour votes, in the range [-1, 1]."""
    signs = np.append(2 * labels - 1, 0)
    return (signs[indices] * similarities).mean(axis=1)


def _calibrate(votes: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the slope and intercept for Platt scaling.

    The fit is regularised by a weak prior that votes are predictive and toxic texts are rare.
    """
    prior, l2_reg = np.array([8.0, -2.0]), 0.01
    design = np.column_stack([votes, np.ones(len(votes))])

    def loss(weights: np.ndarray) -> float:
        logits = design @ weights
        penalty = l2_reg / 2 * np.sum((weights - prior) ** 2)
        return np.sum(np.logaddexp(0, logits) - labels * logits) + penalty

    weights = prior
    for _ in range(50):
        predicted = sigmoid(design @ weights)
        gradient = design.T @ (predicted - labels) + l2_reg * (weights - prior)
        hessian = (design.T * predicted * (1 - predicted)) @ design + l2_reg * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        weights = min(
            (weights - step / 4**backtrack for backtrack in range(6)), key=loss
        )
    return weights


def _hash_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and text index of every word shingle."""
    words = Words(texts, LOWER_CASE)
    is_complete = words.starts_run(_SKETCH_WORDS)
    return (
        hash_ngrams(words.hashes(), _SKETCH_WORDS)[is_complete],
        words.owners[is_complete],
    )


def _deduplicate_examples(sample: DataFrame) -> DataFrame:
    """Drop near-duplicates of earlier same-label examples, using MinHash to find candidates."""

    def compute_minhashes(texts: pa.Array) -> pa.Array:
        shingles, text_idx = _hash_shingles(texts)
        nonempty_idx, starts = np.unique(text_idx, return_index=True)
        minhashes = [
            np.minimum.reduceat(rehash(shingles, seed), starts)
            for seed in range(_SKETCH_HASHES)
        ]
        minhashes = np.column_stack(minhashes).ravel().view(np.int64)
        return to_list_array(
            minhashes, np.repeat(nonempty_idx, _SKETCH_HASHES), len(texts)
        )

    bucket_keys = array_append(
        batch_column(compute_minhashes, "array<long>", col("text")), xxhash64("text")
    )
    sample = materialize(sample.withColumn("marks", bucket_keys), "sample")
    bucket_size = count("*").over(Window.partitionBy("label", "mark"))
    candidates = sample.select(
        "doc_id", "label", explode(array_distinct("marks")).alias("mark")
    )
    duplicate_ids = (
        candidates.withColumn("holders", bucket_size)
        .where(col("holders") > 1)
        .join(sample.select("doc_id", "text"), "doc_id")
        .groupBy("label", "mark")
        .applyInArrow(_find_near_duplicate_ids, sample.select("doc_id").schema)
    )
    return sample.join(duplicate_ids, "doc_id", "left_anti").drop("marks")


def _find_near_duplicate_ids(suspects: pa.Table) -> pa.Table:
    """Return the ids of exact or near-duplicates (shingle Jaccard similarity) of earlier texts."""
    suspects = suspects.sort_by("doc_id")
    texts = suspects["text"].combine_chunks().dictionary_encode()
    shingles, text_idx = _hash_shingles(texts.dictionary)
    n_texts = len(texts.dictionary)
    postings = np.unique(
        np.unique(shingles, return_inverse=True)[1] * n_texts + text_idx
    )
    shingle_ids, posting_text_idx = np.divmod(postings, n_texts)
    list_starts = np.searchsorted(shingle_ids, shingle_ids)
    offsets = lengths_to_offsets(np.bincount(posting_text_idx, minlength=n_texts))
    text_entries = np.split(np.argsort(posting_text_idx, kind="stable"), offsets[1:-1])

    def is_similar(left: np.ndarray, right: np.ndarray) -> bool:
        overlap = len(
            np.intersect1d(shingle_ids[left], shingle_ids[right], assume_unique=True)
        )
        return overlap / (len(left) + len(right) - overlap) >= _NEAR_DUPLICATE_THRESHOLD

    def is_near_duplicate(entries: np.ndarray) -> bool:
        # Prefix filtering: a similar text lacks few of these shingles, so it must contain at
        # least one of the rarest.
        prefix_length = len(entries) - int(_NEAR_DUPLICATE_THRESHOLD * len(entries)) + 1
        seen = np.zeros(n_texts, bool)
        for entry in entries[
            np.argsort(entries - list_starts[entries])[:prefix_length]
        ]:
            earlier = posting_text_idx[list_starts[entry] : entry]
            if any(
                is_similar(entries, text_entries[other])
                for other in earlier[~seen[earlier]]
            ):
                return True
            seen[earlier] = True
        return False

    is_duplicate = np.ones(len(suspects), bool)
    is_duplicate[np.unique(texts.indices.to_numpy(), return_index=True)[1]] = list(
        map(is_near_duplicate, text_entries)
    )
    return suspects.select(["doc_id"]).filter(is_duplicate)


def _collect_examples(examples: DataFrame, vocabulary: pa.Array) -> tuple:
    """Collect the examples' ids, labels, folds and term counts to the driver, sorted by id."""

    def count_batch_terms(texts: pa.Array) -> pa.Array:
        counts, _ = count_terms(texts, vocabulary)
        pairs = to_struct_array(
            term=counts.terms.astype(np.int32), count=counts.weights.astype(np.int32)
        )
        return to_list_array(
            pairs, offsets_to_parent_indices(counts.bounds), len(texts)
        )

    term_counts = batch_column(
        count_batch_terms, "array<struct<term: int, count: int>>", col("text")
    )
    table = examples.select(
        col("doc_id").cast("long"), "label", "fold", term_counts
    ).toArrow()
    *columns, term_lists = (
        column.combine_chunks() for column in table.sort_by("doc_id").columns
    )
    terms, counts = (field.to_numpy() for field in term_lists.flatten().flatten())
    vectors = Vectors(
        lengths_to_offsets(term_lists.value_lengths().to_numpy()), terms, counts
    )
    return *(column.to_numpy() for column in columns), vectors
