"""Term counting, discriminative feature selection and TF-IDF weighting.

A term is either an alphanumeric word (ASCII-lowercased) or one of its stems: a fixed-length prefix
followed by a hyphen. Stems let rare inflections of a word match each other in any language. The
empty stem matches every word and is always term 0, so a vector also captures the density of its
other terms.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, col, greatest, lit, log

from isotherm.llm.batches import (
    map_batches,
    lengths_to_offsets,
    offsets_to_parent_indices,
)
from isotherm.llm.block_max import Vectors
from isotherm.llm.frames import whole_text
from isotherm.llm.words import STRIP_PUNCTUATION, Words

STEM_LENGTHS = (4, 5, 6, 8)

_EMPTY_STEM = pa.array(["-"])


def count_terms(
    texts: pa.Array, vocabulary: pa.Array | None = None
) -> tuple[Vectors, pa.Array]:
    """Return per-text term counts and the vocabulary, which is built from ``texts`` if omitted."""
    words = Words(texts, STRIP_PUNCTUATION)
    word_ids, distinct = words.encoded()
    forms = pa.concat_arrays(
        [distinct, *(_stems(distinct, length) for length in STEM_LENGTHS)]
    )
    if vocabulary is None:
        vocabulary = pa.concat_arrays([_EMPTY_STEM, pc.unique(forms).drop_null()])
    term_lookup = pc.index_in(forms, vocabulary).fill_null(-1).to_numpy()
    term_lookup = term_lookup.reshape(1 + len(STEM_LENGTHS), -1)
    in_vocabulary = (term_lookup >= 0).any(axis=0)[word_ids]
    terms = term_lookup[:, word_ids[in_vocabulary]]
    keys = (words.owners[in_vocabulary] * len(vocabulary) + terms)[terms >= 0]
    empty_stem_keys = np.arange(len(texts)) * len(vocabulary)
    keys, counts = np.unique(np.append(empty_stem_keys, keys), return_counts=True)
    text_idx, terms = np.divmod(keys, len(vocabulary))
    counts[terms == 0] = np.maximum(words.counts, 1)
    return (
        Vectors(np.searchsorted(text_idx, np.arange(len(texts) + 1)), terms, counts),
        vocabulary,
    )


def normalised_tf_idf(counts: Vectors, idf: np.ndarray) -> Vectors:
    """Return L2-normalised ``sqrt(count) * idf`` vectors, dropping terms whose IDF is 0."""
    mask = idf[counts.terms] > 0
    row_idx = offsets_to_parent_indices(counts.bounds)[mask]
    terms = counts.terms[mask]
    weights = np.sqrt(counts.weights[mask]) * idf[terms]
    norms = np.sqrt(np.bincount(row_idx, weights**2))
    offsets = lengths_to_offsets(np.bincount(row_idx, minlength=counts.n_rows))
    return Vectors(offsets, terms, weights / norms[row_idx])


def inverse_document_frequencies(docs: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """Return ``1 + ln((1 + rows) / (1 + rows with the term))`` over all rows of ``docs``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The extra slot after the last term holds the total row count.
        n_docs = np.zeros(len(vocabulary) + 1, np.int64)
        for batch in batches:
            counts, _ = count_terms(batch["text"], vocabulary)
            n_docs += np.bincount(counts.terms, minlength=len(n_docs))
            n_docs[-1] += len(batch)
        yield pa.record_batch({"term": np.arange(len(n_docs)), "rows": n_docs})

    partial = map_batches(
        docs.select(whole_text().alias("text")), count_partition, "term long, rows long"
    )
    totals = partial.groupBy("term").agg(F.sum("rows").alias("rows")).toArrow()
    n_docs = np.bincount(
        totals["term"].to_numpy(), totals["rows"].to_numpy(), len(vocabulary) + 1
    )
    return 1 + np.log((1 + n_docs[-1]) / (1 + n_docs[:-1]))


def select_discriminative_terms(
    examples: DataFrame, n_folds: int
) -> tuple[pa.Array, np.ndarray]:
    """Select all terms whose presence depends on the label, given ``text, label, fold`` rows.

    Terms are scored with the G statistic (Dunning, 1993). Larger samples contain more terms that
    look significant by chance, so the threshold is twice the log of the sample size. Returns the
    vocabulary and a boolean matrix: one row per fold marking the terms selected with that fold
    held out, then a final row marking those selected using all folds.
    """
    strata = [(fold, label) for fold in range(n_folds) for label in (0, 1)]
    count_cols = {stratum: "n_{}_{}".format(*stratum) for stratum in strata}

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, vocabulary = count_terms(batch["text"])
            stratum = (
                2 * batch["fold"].to_numpy().astype(np.int64)
                + batch["label"].to_numpy()
            )
            keys = (
                stratum[offsets_to_parent_indices(counts.bounds)] * len(vocabulary)
                + counts.terms
            )
            doc_freqs = np.bincount(keys, minlength=len(strata) * len(vocabulary))
            columns = dict(zip(count_cols.values(), np.split(doc_freqs, len(strata))))
            yield pa.record_batch({"term": vocabulary, **columns})

    sizes = {
        row[:2]: row["count"]
        for row in examples.groupBy("fold", "label").count().collect()
    }

    def term_score(held_out_fold: int) -> Column:
        train_folds = [fold for fold in range(n_folds) if fold != held_out_fold]
        present = [
            sum(col(count_cols[fold, label]) for fold in train_folds)
            for label in (0, 1)
        ]
        class_sizes = [
            sum(sizes.get((fold, label), 0) for fold in train_folds) for label in (0, 1)
        ]
        return _g_statistic(present, class_sizes)

    schema = ", ".join(
        ["term string", *(f"{name} long" for name in count_cols.values())]
    )
    threshold = 2 * np.log(2 + sum(sizes.values()))
    selected = (
        map_batches(examples.select("text", "label", "fold"), count_partition, schema)
        .groupBy("term")
        .agg(*(F.sum(name).alias(name) for name in count_cols.values()))
        .select("term", array(*map(term_score, range(n_folds + 1))).alias("evidence"))
        .withColumn("strongest", array_max("evidence"))
        .where(col("strongest") >= threshold)
        .toArrow()
        .sort_by([("strongest", "descending"), ("term", "ascending")])
    )
    scores = (
        selected["evidence"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, n_folds + 1)
    )
    terms = selected["term"].cast(pa.string()).combine_chunks()
    term_masks = np.insert(scores.T >= threshold, 0, True, axis=1)
    return pa.concat_arrays([_EMPTY_STEM, terms]), term_masks


def _stems(words: pa.Array, length: int) -> pa.Array:
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(words, 0, length), "", "-"
    )
    return pc.if_else(pc.greater_equal(pc.utf8_length(words), length), stems, None)


def _g_statistic(present: list[Column], class_sizes: list[int]) -> Column:
    def sum_xlogx(*counts: Column) -> Column:
        return sum(n * log(greatest(n, lit(1))) for n in counts)

    absent = [total - n for total, n in zip(class_sizes, present)]
    marginals = sum_xlogx(sum(present), sum(absent)) + sum_xlogx(*map(lit, class_sizes))
    return 2 * (
        sum_xlogx(*present, *absent) + sum_xlogx(lit(sum(class_sizes))) - marginals
    )
