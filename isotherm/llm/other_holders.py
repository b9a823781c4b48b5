"""Match excerpts against all earlier excerpts in their group, pruning most candidate pairs.

An excerpt is compared with the first earlier excerpt in each of its shingles' posting lists, then
the second, and so on. Once a posting list is exhausted, no unchecked source has that shingle. The
search ends when the remaining shingles cannot form a duplicate span over text not yet removed.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from isotherm.llm.batches import (
    slice_by_size,
    merge_ranges,
    lengths_to_offsets,
    expand_ranges,
)
from isotherm.llm.compact_windows import (
    PassageMatchConfig,
    verify_pairs,
    hash_passages_and_shingles,
)
from isotherm.llm.words import LOWER_CASE, Words, rehash


class ExcerptMatcher:
    """Match each non-source excerpt in a batch against the earlier sources in its group."""

    def __init__(
        self,
        texts: pa.Array,
        group_ids: np.ndarray,
        is_source: np.ndarray,
        config: PassageMatchConfig,
    ) -> None:
        self._texts = texts
        self._offered = is_source
        self._rules = config
        self._words = words = Words(texts, LOWER_CASE)
        self._whole = words.starts_run(config.shingle_words)
        self._starts_passage = words.starts_run(config.passage_words)
        salts = rehash(group_ids.astype(np.uint64))[words.owners]
        self._hashed = _, shingles = hash_passages_and_shingles(words, config)
        shingle_ids, _ = pd.factorize(shingles + salts)
        self._entries = shingle_ids * len(texts) + words.owners
        self._recurs = pd.Index(self._entries).duplicated() & self._whole
        word_indices = np.arange(len(words))
        self._offsets = (words.owners << 32) + words.spans(
            word_indices, word_indices + 1
        )[1]
        # One flag for each word, and one for the whitespace after it.
        self._uncut = np.ones(2 * len(words), bool)

    def cut(self, rows: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Mark code point spans as removed and return a mask of those that removed new text."""
        if not len(rows):
            return np.zeros(0, bool)
        row_offsets = rows.astype(np.int64) << 32
        first, stop = (
            self._offsets.searchsorted(row_offsets + pos.clip(0))
            for pos in (start, end)
        )
        first, stop = 2 * first, np.maximum(2 * stop - 1, 2 * first)
        retained_cumsum = lengths_to_offsets(self._uncut)
        low, high = merge_ranges(first, stop)
        self._uncut[expand_ranges(low, high - low)] = False
        return retained_cumsum[stop] > retained_cumsum[first]

    def repeats(self) -> Iterator[np.ndarray]:
        """Yield the rows, starts, ends and source rows of duplicate spans that remove new text."""
        length = self._rules.passage_shingles
        min_similarity = self._rules.min_similarity
        has_repeated_shingles = np.zeros(len(self._texts), bool)
        has_repeated_shingles[self._words.owners[self._recurs]] = True
        # A similar passage with no repeated shingles lacks at most this many of the other's shingles.
        max_missing = int(length * (1 - min_similarity) / (1 + min_similarity) + 1e-9)
        yield from self._search(self._offered & ~has_repeated_shingles, max_missing)
        yield from self._search(self._offered & has_repeated_shingles, length)

    def _search(self, is_source: np.ndarray, max_missing: int) -> Iterator[np.ndarray]:
        n_texts = len(self._texts)
        text_indices = self._words.owners
        postings = np.sort(
            self._entries[self._whole & ~self._recurs & is_source[text_indices]]
        )
        positions = np.flatnonzero(self._whole & ~self._offered[text_indices])
        cursors = postings.searchsorted(
            self._entries[positions] - text_indices[positions]
        )
        stops = postings.searchsorted(self._entries[positions])
        probes = np.stack([positions, cursors, stops])[:, cursors < stops]
        checked_pairs, stride = np.zeros(0, np.int64), 1
        while (
            probes.size
            and (probes := probes[:, self._promising(probes[0], max_missing)]).size
        ):
            pairs = []
            for _ in range(stride):
                pairs.append(
                    pd.unique(
                        text_indices[probes[0]] * n_texts
                        + postings[probes[1]] % n_texts
                    )
                )
                probes[1] += 1
                probes = probes[:, probes[1] < probes[2]]
            pairs = np.setdiff1d(np.concatenate(pairs), checked_pairs)
            matches = self._verified(*np.divmod(pairs, n_texts))
            yield matches[:, self.cut(*matches[:3])]
            checked_pairs = np.append(checked_pairs, pairs)
            stride = 2 * stride

    def _promising(self, positions: np.ndarray, max_missing: int) -> np.ndarray:
        """Flag shingles that would be in a match covering retained text if one source had them all."""
        config = self._rules
        length = self._rules.passage_shingles
        # Only consider excerpts that are still being searched.
        rows = np.flatnonzero(np.diff(positions.searchsorted(self._words.bounds)))
        active = expand_ranges(self._words.bounds[rows], self._words.counts[rows])
        is_shared = np.zeros(len(self._words), bool)
        is_shared[positions] = True
        is_shared = is_shared[active]
        shared_cumsum = lengths_to_offsets(is_shared)
        missing_cumsum = lengths_to_offsets(~is_shared & ~self._recurs[active])
        starts = np.flatnonzero(self._starts_passage[active])
        starts = starts[
            (
                shared_cumsum[starts + length] - shared_cumsum[starts]
                >= config.min_similarity * length
            )
            & (missing_cumsum[starts + length] - missing_cumsum[starts] <= max_missing)
        ]
        last_words = (
            positions[shared_cumsum[starts + length] - 1] + config.shingle_words - 1
        )
        first, last = merge_ranges(positions[shared_cumsum[starts]], last_words)
        sizes = last + 1 - first
        edges = np.column_stack([2 * first, 2 * last + 1])
        has_retained_text = np.logical_or.reduceat(self._uncut, edges.ravel())[::2]
        is_candidate = (sizes >= config.passage_words) & has_retained_text
        return np.isin(
            positions, expand_ranges(first[is_candidate], sizes[is_candidate])
        )

    def _verified(self, rows: np.ndarray, source_rows: np.ndarray) -> np.ndarray:
        sizes = pc.binary_length(self._texts).to_numpy()
        matches = [np.zeros((4, 0), np.int64)]
        for batch in slice_by_size(sizes[rows] + sizes[source_rows]):
            pair_rows = np.append(rows[batch], source_rows[batch])
            words = Words(self._texts.take(pair_rows), LOWER_CASE)
            positions = expand_ranges(self._words.bounds[pair_rows], words.counts)
            ngram_hashes = [hashes[positions] for hashes in self._hashed]
            pairs, start, end = words.spans(
                *verify_pairs(words, self._rules, ngram_hashes)[:2]
            )
            matches.append([rows[batch][pairs], start, end, source_rows[batch][pairs]])
        return np.concatenate(matches, axis=1)
