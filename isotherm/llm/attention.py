"""A causal self-attention language model in NumPy: windowing, scoring and backpropagation.

Token and position embeddings pass through a single masked attention head with a residual
connection, followed by tanh. The next token is predicted with an exact two-level hierarchical
softmax, first over frequency classes and then within the class (Goodman, 2001), so the cost is
roughly the square root of the vocabulary size. The last hidden feature is fixed at 1 to provide
the output biases. Logits and log probabilities are in base 2.
"""

import math
from collections.abc import Iterator
from functools import lru_cache
from types import SimpleNamespace
from typing import NamedTuple

import numpy as np
from numpy.lib.introspect import opt_func_info

from isotherm.llm.batches import lengths_to_offsets, offsets_to_parent_indices

_MAX_CLASS_SIZE = 512

# Logits within this limit can be exponentiated and summed in float32 without subtracting the max.
_MAX_SCORE = 96.0

# Batch size for the class-level softmax, chosen so that its logits fit in the CPU cache.
_TOKENS_PER_BATCH = 2000


class Windows(NamedTuple):
    """Context windows of ``inputs`` and next-token ``targets``, each belonging to one text."""

    inputs: np.ndarray
    targets: np.ndarray
    scored: np.ndarray
    texts: np.ndarray

    @classmethod
    def over(
        cls, symbols: np.ndarray, offsets: np.ndarray, length: int, overlap: int
    ) -> "Windows":
        """Build sliding windows that score each symbol once. Texts must end with the end symbol.

        Each window repeats the last ``overlap`` positions of the previous one as unscored context.
        Positions past the end of the text are not scored and are hidden by the causal mask.
        """
        stride = length - overlap
        first_window = lengths_to_offsets(
            1 + -(-np.maximum(np.diff(offsets) - length, 0) // stride)
        )
        text_ids = offsets_to_parent_indices(first_window)
        window_idx = np.arange(len(text_ids)) - first_window[text_ids]
        positions = (offsets[text_ids] + window_idx * stride)[:, None] + np.arange(
            length
        )
        scored = positions < offsets[text_ids + 1, None]
        scored[window_idx > 0, :overlap] = False
        # The previous text's end symbol serves as the start symbol.
        inputs = np.roll(symbols, 1).take(positions, mode="clip")
        return cls(inputs, symbols.take(positions, mode="clip"), scored, text_ids)

    def shuffled(self, rng: np.random.Generator) -> "Windows":
        """Return the windows in random order."""
        order = rng.permutation(len(self.texts))
        return Windows(*(field.take(order, axis=0) for field in self))

    def batches(self, tokens: int) -> Iterator["Windows"]:
        """Yield the windows in batches of approximately ``tokens`` tokens."""
        batch_size = math.ceil(tokens / self.inputs.shape[1])
        for start in range(0, len(self.texts), batch_size):
            yield Windows(*(field[start : start + batch_size] for field in self))


class AttentionNetwork:
    """The model architecture. Parameters are passed as one flat array so tasks can average them.

    Token ids seen in training are mapped to symbols in descending order of frequency. Unseen ids
    share the last symbol and split its probability evenly, so every text has nonzero probability.
    """

    def __init__(self, id_counts: np.ndarray, width: int, context: int) -> None:
        self.width, self.context = width, context
        seen_ids = np.argsort(-id_counts, kind="stable")[: np.count_nonzero(id_counts)]
        self.symbol_of = np.full(len(id_counts), len(seen_ids), np.int32)
        self.symbol_of[seen_ids] = np.arange(len(seen_ids))
        self._counts = np.append(id_counts[seen_ids], 1).astype(float)
        n_unseen = max(len(id_counts) - len(seen_ids), 1)
        self._log_share = np.append(np.zeros(len(seen_ids)), -np.log2(n_unseen))

        # Balancing classes by square-root frequency minimises the expected size of both softmaxes.
        sqrt_freqs = np.sqrt(self._counts / self._counts.sum())
        splits = (
            np.flatnonzero(np.diff(np.floor(np.cumsum(sqrt_freqs) - sqrt_freqs))) + 1
        )
        n_symbols = len(self._counts)
        self._class_bounds = np.unique(
            [*splits, *range(0, n_symbols, _MAX_CLASS_SIZE), n_symbols]
        )
        self._class_of = offsets_to_parent_indices(self._class_bounds).astype(np.uint16)
        # The output matrix has one row per symbol, followed by one row per class.
        n_outputs = n_symbols + len(self._class_bounds) - 1
        self._shapes = {
            "embedding": (n_symbols, width),
            "position": (context, width),
            "query": (width, width),
            "value": (width, width),
            "output": (n_outputs, width),
        }
        self.size = sum(map(math.prod, self._shapes.values()))

    def initial_parameters(self, seed: int) -> np.ndarray:
        """Return parameters initialised to predict the unigram distribution."""
        parameters = (
            np.random.default_rng(seed).normal(0, 0.2, self.size).astype(np.float32)
        )
        output = self._named(parameters).output
        totals = np.add.reduceat(self._counts, self._class_bounds[:-1])
        output[:] = 0
        output[:, -1] = np.log2(
            [*self._counts / totals[self._class_of], *totals / totals.sum()]
        )
        return parameters

    def restrain(self, parameters: np.ndarray) -> None:
        """Rescale output rows in place to bound logits by ``_MAX_SCORE`` for inputs in [-1, 1]."""
        output = self._named(parameters).output
        norm_ratio = np.abs(output) @ np.full(self.width, 1 / _MAX_SCORE, output.dtype)
        output[norm_ratio > 1] /= norm_ratio[norm_ratio > 1, None]

    def log2_probabilities(
        self, parameters: np.ndarray, windows: Windows
    ) -> np.ndarray:
        """Return the log2 probability of each scored target, and 0 at unscored positions."""
        model = self._named(parameters)
        order, targets = self._by_class(windows)
        hidden = self._attend(model, windows.inputs).hidden.take(order, axis=0)
        log_p = (hidden * self._right_outputs(model, targets)) @ np.ones(
            self.width, hidden.dtype
        )
        exp_fn, exp_scale = _exponential()
        features = (exp_scale * hidden).T.copy()
        ones = np.ones(len(model.output), hidden.dtype)
        denominators = np.empty((2, len(targets)), hidden.dtype)
        for level, outputs, columns in self._softmaxes(targets):
            logits = model.output[outputs] @ features[:, columns]
            np.matmul(
                ones[outputs],
                exp_fn(logits, out=logits),
                out=denominators[level, columns],
            )
        log_p -= np.log(denominators).sum(axis=0) / math.log(2)
        result = np.zeros(windows.scored.shape)
        result.ravel()[order] = log_p + self._log_share.take(targets)
        return result

    def gradient(self, parameters: np.ndarray, windows: Windows) -> np.ndarray:
        """Return the gradient of the loss, the negative sum of ``log2_probabilities``."""
        gradient = np.zeros_like(parameters)
        model = self._named(parameters)
        grads = self._named(gradient)
        layer = self._attend(model, windows.inputs)
        order, targets = self._by_class(windows)
        # The extra row provides a zero gradient for unscored positions.
        d_sorted = np.zeros((len(order) + 1, self.width), parameters.dtype)
        features = layer.hidden.take(order, axis=0).T.copy()
        d_sorted[:-1] = self._predict_backwards(model, features, targets, grads)

        ranks = np.full(len(layer.hidden), len(order))
        ranks[order] = np.arange(len(order))
        d_tokens = self._attend_backwards(
            model, layer, d_sorted.take(ranks, axis=0), grads
        )
        grads.position[:] = d_tokens.reshape(layer.tokens.shape).sum(axis=0)
        _scatter_add(grads.embedding, windows.inputs.ravel(), d_tokens.T.copy())
        return gradient

    def _named(self, flat: np.ndarray) -> SimpleNamespace:
        views = SimpleNamespace()
        for name, (rows, columns) in self._shapes.items():
            setattr(views, name, flat[: rows * columns].reshape(rows, columns))
            flat = flat[rows * columns :]
        return views

    def _attend(self, model: SimpleNamespace, inputs: np.ndarray) -> SimpleNamespace:
        """Apply self-attention. With one head, the query matrix absorbs the key projection."""
        tokens = model.embedding.take(inputs, axis=0)
        tokens += model.position
        flat_tokens = tokens.reshape(-1, self.width)
        exp_fn, exp_scale = _exponential()
        weights = _pairwise_dot_products(
            tokens, exp_scale * model.query.T @ flat_tokens.T
        )
        np.clip(weights, -exp_scale * _MAX_SCORE, exp_scale * _MAX_SCORE, out=weights)
        exp_fn(weights, out=weights)
        weights *= _causal_mask(*inputs.shape)
        weights *= np.reciprocal(weights.sum(axis=0))
        attended = (weights.transpose(1, 2, 0) @ tokens).reshape(flat_tokens.shape)
        hidden = attended @ model.value
        hidden += flat_tokens
        np.tanh(hidden, out=hidden)[:, -1] = 1
        return SimpleNamespace(
            tokens=tokens, weights=weights, mixed=attended, hidden=hidden
        )

    def _attend_backwards(
        self,
        model: SimpleNamespace,
        layer: SimpleNamespace,
        dx: np.ndarray,
        grads: SimpleNamespace,
    ) -> np.ndarray:
        """Backpropagate ``dx`` in place from the attention layer's output to its input."""
        tokens, weights = layer.tokens, layer.weights
        dx *= 1 - np.square(layer.hidden)
        grads.value[:] = layer.mixed.T @ dx
        d_scores = _pairwise_dot_products(tokens, math.log(2) * model.value @ dx.T)
        d_scores -= np.einsum("kwq,kwq->wq", d_scores, weights)
        d_scores *= weights
        d_values = (weights.transpose(1, 0, 2) @ dx.reshape(tokens.shape)).reshape(
            dx.shape
        )
        d_keys = (d_scores.transpose(1, 0, 2) @ tokens).reshape(dx.shape)
        d_queries = (d_scores.transpose(1, 2, 0) @ tokens).reshape(dx.shape)
        grads.query[:] = tokens.reshape(dx.shape).T @ d_queries
        dx += d_values @ model.value.T.copy()
        dx += d_keys @ model.query
        dx += d_queries @ model.query.T.copy()
        return dx

    def _by_class(self, windows: Windows) -> tuple[np.ndarray, np.ndarray]:
        """Return the scored positions and their targets, sorted by target class."""
        indices = np.flatnonzero(windows.scored)
        targets = windows.targets.ravel()
        order = indices.take(
            np.argsort(self._class_of.take(targets.take(indices)), kind="stable")
        )
        return order, targets.take(order)

    def _softmaxes(self, targets: np.ndarray) -> Iterator[tuple[int, slice, slice]]:
        """Yield the level, output slice and target slice for each softmax."""
        offsets = self._class_bounds.tolist()
        for start in range(0, len(targets), _TOKENS_PER_BATCH):
            yield 0, slice(offsets[-1], None), slice(start, start + _TOKENS_PER_BATCH)
        starts = np.searchsorted(
            targets, self._class_bounds.astype(targets.dtype)
        ).tolist()
        for low, high, start, stop in zip(offsets, offsets[1:], starts, starts[1:]):
            if stop > start:
                yield 1, slice(low, high), slice(start, stop)

    def _right_outputs(self, model: SimpleNamespace, targets: np.ndarray) -> np.ndarray:
        """Return the sum of the symbol and class output vectors for each target."""
        symbol_rows, class_rows = np.split(model.output, [len(self._counts)])
        return (symbol_rows + class_rows.take(self._class_of, axis=0)).take(
            targets, axis=0
        )

    def _predict_backwards(
        self,
        model: SimpleNamespace,
        features: np.ndarray,
        targets: np.ndarray,
        grads: SimpleNamespace,
    ) -> np.ndarray:
        """Return the hidden feature gradient: expected minus target output vectors."""
        d_symbols, d_classes = np.split(grads.output, [len(self._counts)])
        _scatter_add(d_symbols, targets, -features)
        d_classes[:] = np.add.reduceat(d_symbols, self._class_bounds[:-1])

        # The bias feature needs no gradient, so reuse its row to sum the softmax denominators.
        weights = model.output.T.copy()
        weights[-1] = 1
        sums = np.empty((2, *features.shape), features.dtype)
        cache = []
        exp_fn, exp_scale = _exponential()
        scaled_output = exp_scale * model.output
        for level, outputs, columns in self._softmaxes(targets):
            scores = scaled_output[outputs] @ features[:, columns]
            np.matmul(
                weights[:, outputs],
                exp_fn(scores, out=scores),
                out=sums[level, :, columns],
            )
            cache.append((outputs, scores, (level, slice(None), columns)))
        inv_denominators = np.reciprocal(sums[:, -1:])
        scaled_features = features * inv_denominators
        for outputs, scores, index in cache:
            grads.output[outputs] += scores @ scaled_features[index].T
        sums *= inv_denominators
        return sums.sum(axis=0).T.copy() - self._right_outputs(model, targets)


@lru_cache(maxsize=1)
def _exponential() -> tuple[np.ufunc, float]:
    """Return this CPU's fastest exponential ``f`` and the scale for which ``f(scale * x) = 2**x``.

    ``exp2`` is fastest when NumPy has a SIMD kernel for it, which requires AVX-512.
    Otherwise it can take up to twice as long as ``exp``.
    """
    kernel = (
        opt_func_info("^exp2$").get("exp2", {}).get("ff", {}).get("current", "baseline")
    )
    return (np.exp, math.log(2)) if kernel.startswith("baseline") else (np.exp2, 1.0)


def _pairwise_dot_products(keys: np.ndarray, query_columns: np.ndarray) -> np.ndarray:
    """Return dot products with axes (key, window, query), so that sums over keys vectorise."""
    n_windows, length, width = keys.shape
    queries = query_columns.reshape(width, n_windows, length).transpose(1, 0, 2)
    products = np.empty((length, n_windows, length), keys.dtype)
    np.matmul(keys, queries, out=products.transpose(1, 0, 2))
    return products


@lru_cache(maxsize=2)
def _causal_mask(windows: int, length: int) -> np.ndarray:
    """Return a mask that prevents each query from attending to later keys."""
    return np.repeat(np.tri(length, dtype=np.float32).T[:, None, :], windows, axis=1)


def _scatter_add(table: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> None:
    """Add ``columns[:, i]`` to ``table[rows[i]]`` in place, accumulating repeated indices."""
    rows = rows.astype(np.intp)
    for table_column, values in zip(table.T, columns):
        np.add.at(table_column, rows, values)
