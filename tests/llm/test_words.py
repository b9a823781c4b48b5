"""Test the array helpers against pure-Python reference implementations."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from isotherm.llm.batches import BATCH_BYTES, slice_by_size, merge_ranges
from isotherm.llm.frames import sample_labelled_docs, with_running_totals
from isotherm.llm.words import WORD_PATTERN, Words, hash_ngrams
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import make_df


@settings(deadline=None)
@given(
    st.lists(st.text("aB é😀\n\t\x0b\x1f\u00a0", max_size=12), min_size=1, max_size=5)
)
def test_words_and_offsets_match_regex(texts):
    words = Words(pa.array(["left off", *texts])[1:])
    matches = [
        (n, m) for n, text in enumerate(texts) for m in re.finditer(WORD_PATTERN, text)
    ]
    indices, vocabulary = words.encoded()
    assert vocabulary.take(indices).to_pylist() == [match[0] for _, match in matches]
    spans = words.spans(np.arange(len(words)), np.arange(len(words)) + 1)
    assert list(zip(*spans)) == [(n, *match.span()) for n, match in matches]


@settings(deadline=None)
@given(st.text("ab", min_size=12, max_size=60), st.integers(1, 12))
def test_hashes_are_equal_iff_ngrams_are_equal(letters, length):
    hashes = hash_ngrams(Words(pa.array([" ".join(letters)])).hashes(), length)
    ngrams = [
        letters[start : start + length] for start in range(len(letters) - length + 1)
    ]
    assert (
        len(set(zip(ngrams, hashes)))
        == len(set(ngrams))
        == len(set(hashes[: len(ngrams)]))
    )


def test_merges_nested_overlapping_and_adjacent_ranges():
    starts, ends = merge_ranges(np.array([9, 0, 1, 5, 20]), np.array([12, 5, 2, 7, 21]))
    assert list(zip(starts, ends)) == [(0, 7), (9, 12), (20, 21)]


def test_oversized_row_gets_its_own_batch():
    sizes = np.array([0, BATCH_BYTES - 1, 1, 1, 3 * BATCH_BYTES, 5])
    assert list(slice_by_size(sizes)) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 5),
        slice(5, 6),
    ]


def test_running_totals_for_group_spanning_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(900).withColumn("group", when(col("id") % 3 == 0, col("id") % 2))
    totals, expected = {}, []
    for row_id, group in df.orderBy("id").collect():
        totals[group] = totals.get(group, 0) + row_id
        expected.append((row_id, group, totals[group]))
    assert (
        sorted(with_running_totals(df, ["id"], ["group"], total=col("id")).collect())
        == expected
    )


def test_sample_respects_limit_and_skips_null_or_conflicting_labels(spark):
    doc_rows = [(1, "a"), (1, "a"), (2, None), (3, "c"), (4, "d"), (None, "e")]
    label_rows = [(1, 1), (1, 1), (2, 0), (3, 0), (3, 1), (4,), (9, 1), (None, 1)]
    docs = make_df(spark, "documents", doc_rows)
    labels = make_df(spark, "labels", label_rows)
    assert collect_sorted_rows(sample_labelled_docs(docs, labels, "quality", 10)) == [
        (1, 1, "a"),
        (2, 0, ""),
    ]
    assert sample_labelled_docs(docs, labels, "quality", 1).count() == 1
