"""Train a causal self-attention model on a full corpus and score texts with it.

Texts are encoded as subword ids once. Training runs for one epoch, split into a few rounds of
parameter averaging: each task runs Adagrad on its own windows, starting from the shared parameters,
and Spark averages the results (McDonald, Hall and Mann, 2010). Only model-sized arrays are
collected to the driver.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, struct

from isotherm.functions.numbers import weighted_avg
from isotherm.llm.attention import AttentionNetwork, Windows
from isotherm.llm.batches import (
    batch_column,
    to_binary_array,
    to_bytes_and_offsets,
    map_batches,
)
from isotherm.llm.frames import unpack_row, whole_text
from isotherm.llm.subwords import Subwords
from isotherm.llm.words import LOWER_CASE, Words
from isotherm.sources.workspace import materialize

AVERAGING_ROUNDS = 4

_BATCH_TOKENS = 10_000


@dataclass(frozen=True)
class ModelSettings:
    """Model hyperparameters. The defaults are small to make training on every token affordable."""

    width: int = 8
    context: int = 16
    overlap: int = 4
    learning_rate: float = 0.2
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 <= self.overlap < self.context:
            raise ValueError("overlap must be at least 0 and less than context")


class EncodedCorpus(NamedTuple):
    """A materialized table of ``row, ids, stint``; ``row`` holds a document's non-text columns."""

    table: DataFrame
    end_id: int

    def where(self, flag_col: str, value: bool = True) -> "EncodedCorpus":
        """Filter to documents whose boolean column ``flag_col`` equals ``value``."""
        return self._replace(table=self.table.where(col("row")[flag_col] == value))


class LanguageModel(NamedTuple):
    """A trained, picklable model that can score any corpus encoded with its tokenizer."""

    network: AttentionNetwork
    parameters: np.ndarray
    overlap: int

    def log10_probabilities(self, ids: pa.Array) -> np.ndarray:
        """Score encoded texts, each token once with at least ``overlap`` tokens of left context."""
        windows = _build_context_windows(self.network, ids, self.overlap)
        window_log_probs = [
            self.network.log2_probabilities(self.parameters, batch).sum(axis=1)
            for batch in windows.batches(_BATCH_TOKENS)
        ]
        return np.bincount(
            windows.texts, np.concatenate(window_log_probs)
        ) * math.log10(2)


def encode_corpus(docs: DataFrame, tokenizer: Subwords) -> EncodedCorpus:
    """Materialize each text as subword ids plus an end-of-text id, lowercasing ASCII letters."""
    end_id = tokenizer.size

    def encode(texts: pa.Array) -> pa.Array:
        ids, offsets = tokenizer.encode(Words(texts, LOWER_CASE).normalised(), end_id)
        return to_binary_array(ids.astype(np.min_scalar_type(end_id)), offsets)

    encoded = docs.select(
        struct("*").dropFields("text").alias("row"),
        batch_column(encode, "binary", whole_text()).alias("ids"),
        pmod(F.hash("doc_id"), lit(AVERAGING_ROUNDS)).alias("stint"),
    )
    return EncodedCorpus(
        materialize(encoded, "subword-ids", partition_by="stint"), end_id
    )


def train_language_model(
    corpus: EncodedCorpus, settings: ModelSettings = ModelSettings()
) -> LanguageModel:
    """Train on every token of every row, including duplicate rows.

    An empty corpus gives a uniform distribution over ids. The model depends slightly on how the
    corpus is partitioned, but is unaffected by task retries.
    """
    network = AttentionNetwork(_count_ids(corpus), settings.width, settings.context)
    # Adagrad state: the parameters and their accumulated squared gradients.
    state = np.stack(
        [network.initial_parameters(settings.seed), np.ones(network.size, np.float32)]
    )
    for round_index in range(AVERAGING_ROUNDS):
        round_df = corpus.table.where(col("stint") == round_index).select("ids")
        train_fn = partial(_train_partition, network, state, settings)
        task_states = map_batches(
            round_df, train_fn, "place int, value float, tokens long", "ids"
        )
        mean = weighted_avg(col("value").cast("double"), col("tokens")).alias("value")
        averaged = task_states.groupBy("place").agg(mean).toArrow()
        state = state.copy()
        state.ravel()[averaged["place"].to_numpy()] = averaged["value"].to_numpy()
    return LanguageModel(network, state[0], settings.overlap)


def score_corpus(corpus: EncodedCorpus, model: LanguageModel) -> DataFrame:
    """Return every row without its text, adding ``n_subwords, score, perplexity``.

    ``score`` is the log10 probability of the full text, including the end-of-text token; null or
    empty text is just that token. Scores depend only on the text, so ids may be null or duplicated.

    Long texts are split into as many windows as needed. Empty input returns no rows. Other columns
    are preserved unless an added one has the same name.
    """

    def log10_probabilities(ids: pa.Array) -> pa.Array:
        return pa.array(model.log10_probabilities(ids))

    score = batch_column(log10_probabilities, "double", col("ids"))
    n_subwords = (
        octet_length("ids") / np.min_scalar_type(corpus.end_id).itemsize
    ).cast("long")
    scored = corpus.table.select(
        "row", n_subwords.alias("n_subwords"), score.alias("score")
    )
    perplexity = F.pow(10.0, -col("score") / col("n_subwords"))
    return unpack_row(scored, "n_subwords", "score", perplexity.alias("perplexity"))


def _count_ids(corpus: EncodedCorpus) -> np.ndarray:
    vocab_size = corpus.end_id + 1
    id_dtype = np.min_scalar_type(corpus.end_id)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            counts += np.bincount(
                to_bytes_and_offsets(batch["ids"])[0].view(id_dtype),
                minlength=vocab_size,
            )
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = map_batches(
        corpus.table.select("ids"), count_partition, "id long, count long", "ids"
    )
    totals = partial_counts.groupBy("id").agg(F.sum("count").alias("count")).toArrow()
    return np.bincount(totals["id"].to_numpy(), totals["count"].to_numpy(), vocab_size)


def _train_partition(
    network: AttentionNetwork,
    state: np.ndarray,
    settings: ModelSettings,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Train a copy of the state on one partition and yield it with the token count."""
    state = state.copy()
    n_tokens = 0
    rng = np.random.default_rng(settings.seed)
    parameters, squared_grad_sums = state
    for batch in batches:
        windows = _build_context_windows(network, batch["ids"], overlap=0)
        n_tokens += np.count_nonzero(windows.scored)
        for minibatch in windows.shuffled(rng).batches(_BATCH_TOKENS):
            gradient = network.gradient(parameters, minibatch)
            squared_grad_sums += np.square(gradient)
            gradient /= np.sqrt(squared_grad_sums)
            parameters -= settings.learning_rate * gradient
            network.restrain(parameters)
    if n_tokens:
        indices = np.arange(state.size, dtype=np.int32)
        weights = np.full(state.size, n_tokens)
        yield pa.record_batch(
            {"place": indices, "value": state.ravel(), "tokens": weights}
        )


def _build_context_windows(
    network: AttentionNetwork, ids: pa.Array, overlap: int
) -> Windows:
    id_dtype = np.min_scalar_type(len(network.symbol_of) - 1)
    data, offsets = to_bytes_and_offsets(ids)
    symbols = network.symbol_of.take(data.view(id_dtype))
    return Windows.over(symbols, offsets // id_dtype.itemsize, network.context, overlap)
