"""Exact nearest neighbours by dot product in a block-max inverted index (Ding and Suel, 2011)."""

from typing import NamedTuple

import numpy as np

from isotherm.llm.batches import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    expand_ranges,
)

BLOCK_SIZE = 64

# Number of queries whose per-block upper bounds are held in memory at once.
_QUERIES_PER_BATCH = 512

# Block maxima are stored sparsely and densified for this many terms at a time.
_TERMS_PER_BATCH = 2048

# Round dot products so that summation order does not affect tie-breaking.
_DECIMALS = 10


class Vectors(NamedTuple):
    """Sparse vectors of positive weights in CSR format, with row offsets in ``bounds``."""

    bounds: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    @property
    def n_rows(self) -> int:
        """The number of rows."""
        return len(self.bounds) - 1

    def take(self, rows: np.ndarray) -> "Vectors":
        """Return the selected rows in the given order."""
        lengths = self.bounds[rows + 1] - self.bounds[rows]
        entries = expand_ranges(self.bounds[rows], lengths)
        return Vectors(
            lengths_to_offsets(lengths), self.terms[entries], self.weights[entries]
        )


class BlockMaxIndex:
    """An inverted index that splits posting lists into row blocks and stores each max weight."""

    def __init__(
        self, vectors: Vectors, n_terms: int, block_size: int = BLOCK_SIZE
    ) -> None:
        # Cluster rows by their top IDF-weighted term to keep the upper bounds tight.
        idf = np.log(vectors.n_rows / np.bincount(vectors.terms)[vectors.terms])
        by_weight = np.lexsort(
            (-vectors.weights * idf, offsets_to_parent_indices(vectors.bounds))
        )
        nonempty = np.flatnonzero(np.diff(vectors.bounds))
        order = nonempty[
            np.argsort(
                vectors.terms[by_weight[vectors.bounds[nonempty]]], kind="stable"
            )
        ]
        self._rows = np.append(order, np.full(-len(order) % block_size, -1)).reshape(
            -1, block_size
        )
        self._earliest_rows = np.where(self._rows < 0, vectors.n_rows, self._rows).min(
            axis=1
        )

        sorted_vectors = vectors.take(order)
        n_blocks = len(self._rows)
        block, slot = np.divmod(
            offsets_to_parent_indices(sorted_vectors.bounds), block_size
        )
        list_keys = sorted_vectors.terms.astype(np.int64) * n_blocks + block
        by_key = np.argsort(list_keys, kind="stable")
        self._slots = slot[by_key]
        self._weights = sorted_vectors.weights[by_key]
        # Store only non-empty posting lists, plus an empty sentinel that keeps lookups in bounds.
        list_keys, starts = np.unique(list_keys[by_key], return_index=True)
        self._lists = np.append(list_keys, n_terms * n_blocks)
        self._list_bounds = np.append(starts, [len(by_key)] * 2)
        self._term_bounds = np.searchsorted(
            list_keys, np.arange(n_terms + 1) * n_blocks
        )
        self._block_max = np.maximum.reduceat(self._weights, starts)

    def nearest(self, queries: Vectors, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top ``k`` rows and dot products, breaking ties by lowest row index.

        Rows that share no term with the query are excluded. Padding has row -1 and score 0.
        """
        rows = np.full((queries.n_rows, k), -1)
        scores = np.zeros((queries.n_rows, k))
        nonempty = np.flatnonzero(np.diff(queries.bounds))
        for start in range(0, len(nonempty), _QUERIES_PER_BATCH):
            batch = nonempty[start : start + _QUERIES_PER_BATCH]
            rows[batch], scores[batch] = self._search(queries.take(batch), k)
        return rows, scores

    def _search(self, queries: Vectors, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Scan blocks by descending upper bound until none can improve a query's top ``k``."""
        upper_bounds = self._ceilings(queries)
        rows = np.full((queries.n_rows, k), -1)
        scores = np.zeros((queries.n_rows, k))
        active = np.arange(queries.n_rows)
        min_row_ids = np.broadcast_to(self._earliest_rows, upper_bounds.shape)
        for blocks in np.lexsort((min_row_ids, -upper_bounds)).T:
            margin = upper_bounds[active, blocks[active]] - scores[active, -1]
            wins_ties = self._earliest_rows[blocks[active]] < rows[active, -1]
            active = active[(margin > 0) | (margin == 0) & wins_ties]
            if not len(active):
                break
            block_scores = self._score_blocks(queries.take(active), blocks[active])
            can_improve = block_scores.max(axis=1) >= scores[active, -1]
            to_update = active[can_improve]
            candidates = np.hstack([rows[to_update], self._rows[blocks[to_update]]])
            candidate_scores = np.hstack([scores[to_update], block_scores[can_improve]])
            top_k = np.lexsort((candidates, -candidate_scores))[:, :k]
            rows[to_update] = np.take_along_axis(candidates, top_k, axis=1)
            scores[to_update] = np.take_along_axis(candidate_scores, top_k, axis=1)
        return rows, scores

    def _ceilings(self, queries: Vectors) -> np.ndarray:
        """Return an upper bound on the dot product for each query and block."""
        unique_terms, columns = np.unique(queries.terms, return_inverse=True)
        query_ids = offsets_to_parent_indices(queries.bounds)
        n_blocks = len(self._rows)
        upper_bounds = np.zeros((queries.n_rows, n_blocks))
        for start in range(0, len(unique_terms), _TERMS_PER_BATCH):
            terms = unique_terms[start : start + _TERMS_PER_BATCH]
            in_batch = (columns >= start) & (columns < start + len(terms))
            dense = np.zeros((queries.n_rows, len(terms)))
            maxima = np.zeros((len(terms), n_blocks))
            dense[query_ids[in_batch], columns[in_batch] - start] = queries.weights[
                in_batch
            ]
            lengths = self._term_bounds[terms + 1] - self._term_bounds[terms]
            list_idx = expand_ranges(self._term_bounds[terms], lengths)
            cells = (
                offsets_to_parent_indices(lengths_to_offsets(lengths)),
                self._lists[list_idx] % n_blocks,
            )
            maxima[cells] = self._block_max[list_idx]
            upper_bounds += dense @ maxima
        return (upper_bounds * (1 + 1e-13)).round(_DECIMALS)

    def _score_blocks(self, queries: Vectors, blocks: np.ndarray) -> np.ndarray:
        """Return each query's dot products with the rows of its block."""
        query_ids = offsets_to_parent_indices(queries.bounds)
        size = self._rows.shape[1]
        lookup_keys = (
            queries.terms.astype(np.int64) * len(self._rows) + blocks[query_ids]
        )
        list_idx = np.searchsorted(self._lists, lookup_keys)
        lengths = self._list_bounds[list_idx + 1] - self._list_bounds[list_idx]
        lengths[self._lists[list_idx] != lookup_keys] = 0
        postings = expand_ranges(self._list_bounds[list_idx], lengths)
        cells = np.repeat(query_ids * size, lengths) + self._slots[postings]
        products = np.repeat(queries.weights, lengths) * self._weights[postings]
        return (
            np.bincount(cells, products, len(blocks) * size)
            .reshape(-1, size)
            .round(_DECIMALS)
        )
