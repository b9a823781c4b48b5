"""Test compact windows and passage deduplication against brute-force references."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from isotherm.llm import queries, substring_dedup
from isotherm.llm.compact_windows import (
    PassageMatchConfig,
    compute_band_spans,
    verify_pairs,
    find_compact_windows,
)
from isotherm.llm.other_holders import ExcerptMatcher
from isotherm.llm.substring_dedup import remove_repeated_passages
from isotherm.llm.words import Words, rehash, hash_ngrams
from tests.llm.corpus import (
    documents,
    replace_words,
    make_df,
    generate_text,
    read_texts,
)


def split_words(text):
    return tuple(text.encode().lower().split())


def make_ngrams(words, length):
    return [words[start : start + length] for start in range(len(words) - length + 1)]


def run_passage_dedup(spark, texts):
    return remove_repeated_passages(documents(spark, texts)).orderBy("doc_id").collect()


@settings(deadline=None)
@given(st.lists(st.integers(0, 9), max_size=60), st.integers(1, 8))
def test_each_long_range_maps_to_one_window_with_same_minimum(values, length):
    hashes = np.array(values, np.uint64) << np.uint64(32)
    windows = find_compact_windows(
        hashes, np.array([0]), np.array([len(values)]), length
    ).T.tolist()
    for start in range(len(values)):
        for stop in range(start + length, len(values) + 1):
            [centre] = [
                c for low, c, high in windows if low <= start <= c < stop <= high
            ]
            assert values[centre] == min(values[start:stop])


def test_band_spans_group_passages_with_identical_minhashes():
    words = Words(pa.array([generate_text(1, 400), "short", generate_text(1, 90)]))
    config = PassageMatchConfig()
    shingles = hash_ngrams(words.hashes(), 5)
    band_spans = compute_band_spans(words, config)[0]
    passages = [
        (pos, signature)
        for signature, start, stop in zip(*band_spans)
        for pos in range(start, stop - 49)
    ]
    assert [pos for pos, _ in passages] == list(np.flatnonzero(words.starts_run(50)))
    minhashes = [
        tuple(rehash(shingles[pos : pos + 46], n).min() for n in range(3))
        for pos, _ in passages
    ]
    signatures = [signature for _, signature in passages]
    assert (
        len(set(zip(signatures, minhashes)))
        == len(set(signatures))
        == len(set(minhashes))
        < len(passages) / 4
    )


def test_removes_all_exact_duplicate_passages_and_records_sources(spark, corpus_dir):
    texts = read_texts(corpus_dir)
    rows = queries.documents_without_repeats(spark, corpus_dir).collect()
    result = {row.doc_id: row for row in rows}
    assert result.keys() == texts.keys() and any(row.spans for row in result.values())
    seen_hashes = set()
    for doc_id, text in texts.items():
        removed_positions, keep_mask = set(), np.ones(len(text), bool)
        for start, end, source_id in result[doc_id].spans:
            first_word, passage = len(split_words(text[:start])), split_words(
                text[start:end]
            )
            removed_positions.update(range(first_word, first_word + len(passage)))
            keep_mask[start:end] = False
            source_shingles = set(make_ngrams(split_words(texts[source_id]), 5))
            assert (
                source_id < doc_id
                and result[source_id].shares_passage
                and len(passage) >= 50
            )
            assert (
                np.mean(
                    [shingle in source_shingles for shingle in make_ngrams(passage, 5)]
                )
                >= 0.8
            )
        assert result[doc_id].text == "".join(
            c for c, keep in zip(text, keep_mask) if keep
        )
        passage_hashes = list(map(hash, make_ngrams(split_words(text), 50)))
        for first_word in np.flatnonzero(
            [passage_hash in seen_hashes for passage_hash in passage_hashes]
        ):
            assert removed_positions.issuperset(range(first_word, first_word + 50))
        seen_hashes.update(passage_hashes)


def test_detects_near_duplicates_and_keeps_dissimilar_or_short_passages(spark):
    def add_context(passage, seed):
        return f"{generate_text(f'<{seed}', 40)}\n{passage}\t{generate_text(f'>{seed}', 40)}"

    originals = [generate_text(seed, 90) for seed in range(120)]
    near_duplicates = [
        replace_words(text, 45).replace("ba", "BA") for text in originals[:100]
    ]
    dissimilar = [replace_words(text, *range(5, 90, 20)) for text in originals[100:110]]
    too_short = [" ".join(text.split()[:47]) for text in originals[110:]]
    texts = [
        add_context(text, seed)
        for seed, text in enumerate(
            originals + near_duplicates + dissimilar + too_short
        )
    ]
    result = run_passage_dedup(spark, texts)
    assert (
        np.mean([row.source_ids == [n] for n, row in enumerate(result[120:220])])
        >= 0.97
    )
    assert all(row.text == texts[row.doc_id] for row in result[:120] + result[220:])


def test_earlier_fragments_do_not_mask_exact_duplicates(spark):
    passages = [generate_text(seed, 50) for seed in range(10)]
    fragments = [replace_words(passage, 0, 1, 48, 49) for passage in passages]
    result = run_passage_dedup(spark, fragments + passages + passages)
    assert [row.source_ids for row in result[20:]] == [
        [source] for source in range(10, 20)
    ]
    assert not any(row.text for row in result[20:])


@pytest.mark.parametrize("block_bytes", [2**20, 2**11])
def test_earlier_variants_do_not_mask_near_duplicates(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(substring_dedup, "BATCH_BYTES", block_bytes, raising=False)
    passages = [generate_text(seed, 60) for seed in range(30)]
    variants = [
        replace_words(text, n % 10, 50 + n // 2) for text in passages for n in range(20)
    ]
    pairs = passages + [replace_words(text, 30) for text in passages]
    baseline = run_passage_dedup(spark, [""] * len(variants) + pairs)[-30:]
    with_variants = run_passage_dedup(spark, variants + pairs)[-30:]
    detected = [n for n, row in enumerate(baseline) if not row.text]
    assert len(detected) >= 25
    assert [
        n
        for n in detected
        if with_variants[n].text or 600 + n not in with_variants[n].source_ids
    ] == []


@pytest.mark.parametrize("refrains", [1, 3])
def test_excerpt_matcher_agrees_with_all_pairs_verification(refrains):
    rng = np.random.default_rng(0)
    base = " ".join([generate_text("base", 120 // refrains)] * refrains)
    texts = pa.array([replace_words(base, *rng.integers(0, 110, 3)) for _ in range(80)])
    later, earlier = np.tril_indices(len(texts), -1)
    words = Words(texts.take(np.append(later, earlier)))
    pairs, start, end = words.spans(*verify_pairs(words, PassageMatchConfig())[:2])

    def get_covered_positions(*spans):
        return {
            (row, pos) for row, start, end in zip(*spans) for pos in range(start, end)
        }

    ids, source_flags = np.divmod(np.arange(2 * len(texts)), 2)
    matcher = ExcerptMatcher(
        texts.take(ids), 0 * ids, source_flags == 1, PassageMatchConfig()
    )
    rows, *bounds, sources = np.hstack(list(matcher.repeats()))
    assert len(rows) and (ids[sources] < ids[rows]).all()
    assert get_covered_positions(ids[rows], *bounds) == get_covered_positions(
        later[pairs], start, end
    )


def test_widely_shared_passage_yields_one_span_per_duplicate(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    shared = generate_text("shared", 60)
    rows = [(n, f"😀{n} {shared} end{n}") for n in range(1500)]
    rows += [rows[0], rows[7], (7, "another text"), (None, shared)]
    result = remove_repeated_passages(make_df(spark, "documents", rows)).collect()
    assert sum(len(row.spans) for row in result) == 1500
    same_id_texts = sorted(row.text for row in result if row.doc_id == 7)
    assert same_id_texts == ["another text", "😀7  end7", "😀7  end7"]
    assert not any(row.n_removed for row in result if not row.doc_id)


def test_excerpt_matcher_hashes_texts_once_for_all_pairs(monkeypatch):
    base = generate_text("base", 120)
    hashed_counts = []
    original_hashes = Words.hashes
    texts = pa.array([replace_words(base, pos) for pos in (20, 40, 60, 80)])
    monkeypatch.setattr(
        Words,
        "hashes",
        lambda words: hashed_counts.append(len(words)) or original_hashes(words),
    )
    matcher = ExcerptMatcher(
        texts, np.zeros(4, int), np.arange(4) < 2, PassageMatchConfig()
    )
    assert set(np.hstack(list(matcher.repeats()))[0]) == {2, 3}
    assert hashed_counts == [len(Words(texts))]


@pytest.mark.parametrize(("bits", "most"), [(2**24, 100), (128, 700)])
def test_prefilter_keeps_referenced_texts_with_bounded_false_positives(
    spark, monkeypatch, bits, most
):
    monkeypatch.setattr(substring_dedup, "_SCREEN_BITS", bits)
    texts = spark.range(-500, 500).toDF("doc_id")
    ids = spark.range(-500, 500, 10)
    retained_ids = [
        row.doc_id
        for row in substring_dedup._prefilter_texts(texts, ids.union(ids)).collect()
    ]
    assert set(retained_ids) >= set(range(-500, 500, 10)) and len(retained_ids) <= most
