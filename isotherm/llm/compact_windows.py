"""MinHash signatures for every passage of a text via compact windows, and match verification.

Compact windows follow Peng, Wang and Deng, "Near-duplicate sequence search at scale" (2023), with
word shingles as tokens. In the Cartesian tree over the token hashes, each node spans the
surrounding positions whose hash is at least its own, so all passages inside the span that contain
the token have the same min-hash. Only about two nodes per passage length can fit a passage.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view

from isotherm.llm.batches import merge_ranges, lengths_to_offsets
from isotherm.llm.words import Words, rehash, hash_ngrams

_GOLDEN_SECTION = (5**0.5 - 1) / 2
_PASSAGES_PER_BATCH = 8192


@dataclass(frozen=True)
class PassageMatchConfig:
    """Duplicate passage thresholds and MinHash LSH parameters.

    Two passages become candidates if all hashes of any band match. For a single pair with
    similarity ``s``, the probability is ``1 - (1 - s ** band_hashes) ** bands``: with the defaults,
    0.94 at 0.8 and 0.995 at 0.9. Neighbouring passages further increase the chance of detection.
    """

    passage_words: int = 50
    shingle_words: int = 5
    min_similarity: float = 0.8
    bands: int = 4
    band_hashes: int = 3

    def __post_init__(self) -> None:
        if (
            not 1 <= self.shingle_words <= self.passage_words
            or not 0 < self.min_similarity <= 1
        ):
            raise ValueError(
                "a passage must hold a shingle, and min_similarity lie in (0, 1]"
            )

    @property
    def passage_shingles(self) -> int:
        """The number of shingles in a passage."""
        return self.passage_words - self.shingle_words + 1


class SignatureSpans(NamedTuple):
    """Word ranges within a batch, each with a signature."""

    signatures: np.ndarray
    first: np.ndarray
    stop: np.ndarray


def find_compact_windows(
    hashes: np.ndarray, lows: np.ndarray, highs: np.ndarray, min_length: int
) -> np.ndarray:
    """Return ``low, centre, high`` for nodes spanning at least ``min_length``, left to right.

    Builds one Cartesian tree per input range. Ranges must be half-open and in ascending order.
    All trees are built together, breadth-first.
    """
    # Encode the position in the low bits, permuted so that runs of equal hashes give shallow trees.
    modulus = 2 ** len(hashes).bit_length()
    multiplier = int(modulus * _GOLDEN_SECTION) | 1
    position_mask = np.uint64(modulus - 1)
    keys = (
        np.arange(len(hashes) + 1, dtype=np.uint64) * np.uint64(multiplier)
        & position_mask
    )
    keys[:-1] |= hashes & ~position_mask

    nodes = [np.zeros((3, 0), np.int64)]
    spans = np.column_stack([lows, highs])
    while len(spans := spans[spans[:, 1] - spans[:, 0] >= min_length]):
        min_keys = np.minimum.reduceat(keys[: spans[-1, 1] + 1], spans.ravel())[::2]
        centres = (
            min_keys * np.uint64(pow(multiplier, -1, modulus)) & position_mask
        ).astype(np.int64)
        nodes.append([spans[:, 0], centres, spans[:, 1]])
        spans = np.column_stack(
            [spans[:, 0], centres, centres + 1, spans[:, 1]]
        ).reshape(-1, 2)
    nodes = np.concatenate(nodes, axis=1)
    return nodes[:, np.argsort(nodes[1])]


def compute_band_spans(
    words: Words, config: PassageMatchConfig
) -> list[SignatureSpans]:
    """Return, for each LSH band, the spans in which all passages have the same band signature.

    Each window covers an interval of passage starts, and the windows of one hash function
    partition all starts, so a band's intervals can be intersected in a single merge. This is done
    before texts are compared; otherwise one common phrase would make any two texts candidates.
    """
    shingles = hash_ngrams(words.hashes(), config.shingle_words)
    length = config.passage_shingles
    lows = words.bounds[:-1]
    highs = words.bounds[1:] - config.shingle_words + 1
    bands = []
    for band in range(config.bands):
        intervals = []
        for seed in range(band * config.band_hashes, (band + 1) * config.band_hashes):
            low, centre, high = find_compact_windows(
                rehash(shingles, seed), lows, highs, length
            )
            first, last = np.maximum(low, centre - length + 1), np.minimum(
                centre, high - length
            )
            intervals.append((first, last, shingles[centre]))
        starts = np.flatnonzero(
            np.bincount(np.concatenate([first for first, _, _ in intervals]))
        )
        signatures = np.zeros(len(starts), np.uint64)
        ends = np.full(len(starts), len(words))
        for first, last, min_shingles in intervals:
            window = np.searchsorted(first, starts, side="right") - 1
            signatures = rehash(signatures ^ min_shingles[window], band)
            ends = np.minimum(ends, last[window])
        bands.append(SignatureSpans(signatures, starts, ends + config.passage_words))
    return bands


def hash_passages_and_shingles(
    words: Words, config: PassageMatchConfig
) -> list[np.ndarray]:
    """Return the hashes of the passage and the shingle starting at each word."""
    hashes = words.hashes()
    return [
        hash_ngrams(hashes, length)
        for length in (config.passage_words, config.shingle_words)
    ]


def verify_pairs(
    words: Words,
    config: PassageMatchConfig,
    ngram_hashes: list[np.ndarray] | None = None,
) -> tuple[np.ndarray, np.ndarray, SignatureSpans]:
    """Compare each text in the first half of a batch with its source in the second half.

    A passage is a duplicate if the source contains it verbatim, or if the source passage aligned
    on its first or last shared shingle has a shingle Jaccard similarity of at least
    ``min_similarity``. Returns the start and stop word indices of the merged duplicate spans,
    followed by the passages with no exact match in the source. Duplicate spans are trimmed to
    shared shingles and must still be at least one passage long.
    ``ngram_hashes`` is the optional precomputed result of ``hash_passages_and_shingles``.
    """
    n_pairs = (len(words.bounds) - 1) // 2
    source_start, (passages, shingles) = words.bounds[
        n_pairs
    ], ngram_hashes or hash_passages_and_shingles(words, config)
    salts = rehash(np.arange(2 * n_pairs, dtype=np.uint64) % np.uint64(n_pairs))[
        words.owners
    ]

    def locate_in_source(
        hashes: np.ndarray, length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return n-gram ids and the source position of each text's n-grams, or -1 if absent."""
        ngram_ids, distinct = pd.factorize(hashes + salts)
        is_complete = words.starts_run(length)
        in_source = source_start + np.flatnonzero(is_complete[source_start:])
        positions = np.full(len(distinct), -1)
        positions[ngram_ids[in_source]] = in_source
        return ngram_ids.astype(np.int32), np.where(
            is_complete[:source_start], positions[ngram_ids[:source_start]], -1
        )

    is_exact_match = locate_in_source(passages, config.passage_words)[1] >= 0
    unmatched_starts = np.flatnonzero(
        words.starts_run(config.passage_words)[:source_start] & ~is_exact_match
    )
    shingles, source_positions = locate_in_source(shingles, config.shingle_words)
    first, stop = _find_similar_passages(
        words, unmatched_starts, shingles, source_positions, config
    )

    first = np.concatenate([first, np.flatnonzero(is_exact_match)])
    stop = np.concatenate([stop, np.flatnonzero(is_exact_match) + config.passage_words])
    # Merge on inclusive ends so that duplicate spans in adjacent texts stay separate.
    first, last = merge_ranges(first, stop - 1)
    long_enough = last + 1 - first >= config.passage_words
    unmatched = SignatureSpans(
        passages[unmatched_starts],
        unmatched_starts,
        unmatched_starts + config.passage_words,
    )
    return first[long_enough], last[long_enough] + 1, unmatched


def _find_similar_passages(
    words: Words,
    starts: np.ndarray,
    shingles: np.ndarray,
    source_positions: np.ndarray,
    config: PassageMatchConfig,
) -> tuple[np.ndarray, np.ndarray]:
    length = config.passage_shingles
    shared_cumsum = lengths_to_offsets(source_positions >= 0)
    shared_counts = shared_cumsum[starts + length] - shared_cumsum[starts]
    starts = starts[shared_counts >= config.min_similarity * length]
    shared = np.flatnonzero(source_positions >= 0)
    anchors = shared[shared_cumsum[starts]], shared[shared_cumsum[starts + length] - 1]
    sources = words.owners[starts] + (len(words.bounds) - 1) // 2

    is_similar = np.zeros(len(starts), bool)
    for anchor in anchors:
        aligned = np.maximum(
            source_positions[anchor] - (anchor - starts), words.bounds[sources]
        )
        aligned = np.minimum(aligned, words.bounds[sources + 1] - config.passage_words)
        pending = np.flatnonzero(~is_similar & (aligned >= words.bounds[sources]))
        for offset in range(0, len(pending), _PASSAGES_PER_BATCH):
            batch = pending[offset : offset + _PASSAGES_PER_BATCH]
            passages = sliding_window_view(shingles, length)
            similarity = _jaccard(passages[starts[batch]], passages[aligned[batch]])
            is_similar[batch] = similarity >= config.min_similarity
    return anchors[0][is_similar], anchors[1][is_similar] + config.shingle_words


def _jaccard(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    # Tag each side in the lowest bit: sorted neighbours differing only in that bit are in both sets.
    tagged = np.sort(np.hstack([2 * a, 2 * b + 1]), axis=1)
    bit_diffs = tagged[:, 1:] ^ tagged[:, :-1]
    return np.count_nonzero(bit_diffs == 1, axis=1) / (
        1 + np.count_nonzero(bit_diffs > 1, axis=1)
    )
