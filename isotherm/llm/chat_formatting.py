"""Parse raw chat transcripts into role-labelled turns and render them as ChatML.

A hidden Markov model labels each transcript line. The hidden state encodes the speaker's role
and whether the line starts a turn. The observations are the features from ``transcript_lines``,
assumed to be conditionally independent. This lets the model handle unknown speaker names,
missing speaker markers, and lines that only resemble markers.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    desc,
    expr,
    lit,
    replace,
    struct,
    transform,
)

from isotherm.llm.batches import batch_column
from isotherm.llm.frames import unpack_row, whole_text
from isotherm.llm.transcript_lines import extract_line_features, split_lines
from isotherm.shipping import ship_library

ROLES = ("user", "assistant", "system", "tool")
MAX_FEATURES = 10_000

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

# Each role r has two states: 2r starts a turn and 2r + 1 continues it.
_NUM_STATES = 2 * len(ROLES)
_START_STATE = _NUM_STATES
_TRANSITION_FEATURE = "previous"
_SMOOTHING = 0.5
_TURNS_TYPE = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))


class TranscriptModel(NamedTuple):
    """The HMM's initial-state, transition and emission log probabilities."""

    first: np.ndarray
    transitions: np.ndarray
    emissions: dict[str, np.ndarray]

    def parse(self, transcript: str) -> list[dict[str, str]]:
        """Return the most likely turns, stripped of speaker markers and surrounding empty lines."""
        if not transcript.strip():
            return []
        lines = extract_line_features(split_lines(transcript.strip("\r\n")))
        default = np.zeros(_NUM_STATES)
        scores = [
            sum(self.emissions.get(f, default) for f in line.features) for line in lines
        ]
        turns = []
        for line, state in zip(
            lines, viterbi(self.first, self.transitions, np.array(scores))
        ):
            role, is_continuation = divmod(state, 2)
            if is_continuation:
                turns[-1][1].append(line.text)
            else:
                turns.append((ROLES[role], [line.spoken]))
        return [
            {"role": role, "text": "\n".join(parts).strip("\n")}
            for role, parts in turns
        ]


def train_transcript_model(
    examples: DataFrame, max_features: int = MAX_FEATURES
) -> TranscriptModel:
    """Fit the HMM from state and feature counts in ``turns``, an array column of ``role, text``.

    Each ``text`` is a raw turn, including its speaker marker and trailing empty lines. Turns
    whose role is not in ``ROLES`` provide context but are not counted. Only the ``max_features``
    most frequent features are kept, which bounds model size regardless of the number of speaker
    names. A model trained on no examples parses every transcript as a single user turn.
    """
    ship_library(examples.sparkSession)
    is_transition = col("feature").startswith(f"{_TRANSITION_FEATURE}=")
    state_counts = [
        expr(f"sum(if(state = {state}, count, 0))") for state in range(_NUM_STATES)
    ]
    rows = (
        examples.select("turns")
        .mapInArrow(_count_features, "feature string, state long, count long")
        .groupBy("feature")
        .agg(array(*state_counts).alias("counts"), F.sum("count").alias("total"))
        .orderBy(is_transition.desc(), desc("total"), "feature")
        .limit(max_features + _NUM_STATES + 1)
        .collect()
    )
    families = defaultdict(dict)
    for row in rows:
        families[row.feature.partition("=")[0]][row.feature] = row.counts
    *transitions, initial = _transition_log_probs(families.pop(_TRANSITION_FEATURE, {}))
    emissions = dict(chain.from_iterable(map(_emission_log_probs, families.values())))
    return TranscriptModel(initial, np.array(transitions), emissions)


def format_chats(transcripts: DataFrame, model: TranscriptModel) -> DataFrame:
    """Parse ``text`` into a ``turns`` column and add its ChatML form as ``rendered``.

    A null or blank transcript has no turns and renders as an empty string. Each row is parsed
    independently and in full, without a shuffle, so ids are not required and duplicates are
    allowed. Ties between equally likely parses are broken deterministically.

    Empty input returns no rows. Existing columns are preserved unless a new one has the same name.
    """

    def parse_batch(texts: pa.Array) -> pa.Array:
        return pa.array(map(model.parse, texts.to_pylist()), _TURNS_TYPE)

    turns = batch_column(
        parse_batch, "array<struct<role: string, text: string>>", whole_text()
    )
    parsed_df = transcripts.select(struct("*").alias("row"), turns.alias("turns"))
    return unpack_row(parsed_df, "turns", render_turns(col("turns")).alias("rendered"))


def render_turns(turns: Column) -> Column:
    """Render an array of ``role, text`` as ChatML, escaping delimiters to prevent injection."""

    def render_turn(turn: Column) -> Column:
        text = coalesce(turn["text"], lit(""))
        for token in (TURN_START, TURN_END):
            text = replace(text, lit(token), lit(token.replace("|", " | ")))
        return concat(
            lit(TURN_START), turn["role"], lit("\n"), text, lit(f"{TURN_END}\n")
        )

    return array_join(transform(turns, render_turn), "")


def viterbi(
    initial: np.ndarray, transitions: np.ndarray, scores: np.ndarray
) -> list[int]:
    """Return the most likely state sequence given emission log ``scores`` for one or more lines."""
    backpointers = np.zeros(scores.shape, np.int8)
    best_scores = initial + scores[0]
    for line_idx in range(1, len(scores)):
        path_scores = best_scores[:, None] + transitions
        backpointers[line_idx] = path_scores.argmax(axis=0)
        best_scores = path_scores.max(axis=0) + scores[line_idx]
    states = [int(best_scores.argmax())]
    for line_idx in range(len(scores) - 1, 0, -1):
        states.append(int(backpointers[line_idx, states[-1]]))
    return states[::-1]


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = Counter()
        for turns in batch["turns"]:
            counts.update(
                _extract_labelled_features(
                    [turn for turn in turns.as_py() or [] if turn]
                )
            )
        if counts:
            features, states = zip(*counts)
            columns = [features, states, list(counts.values())]
            yield pa.record_batch(columns, ["feature", "state", "count"])


def _extract_labelled_features(turns: list[dict]) -> Iterator[tuple[str, int]]:
    lines, states = [], []
    for turn in turns:
        for line_idx, line in enumerate(split_lines(turn["text"] or "")):
            lines.append(line)
            is_known_role = turn["role"] in ROLES
            states.append(
                2 * ROLES.index(turn["role"]) + (line_idx > 0)
                if is_known_role
                else None
            )
    for line, previous, state in zip(
        extract_line_features(lines), [_START_STATE, *states], states
    ):
        if state is not None:
            yield from ((feature, state) for feature in line.features)
            if previous is not None:
                yield f"{_TRANSITION_FEATURE}={previous}", state


def _transition_log_probs(observed: dict[str, list[int]]) -> np.ndarray:
    """Return transition log probabilities: one row per previous state, then the start state."""
    previous, state = np.ogrid[: _NUM_STATES + 1, :_NUM_STATES]
    counts = np.array(
        [
            observed.get(f"{_TRANSITION_FEATURE}={n}", [0] * _NUM_STATES)
            for n in range(_NUM_STATES + 1)
        ]
    )
    is_known = (
        counts.any(axis=0)
        if counts.any()
        else (previous == _START_STATE) & (state == 0)
    )
    is_allowed = np.where(state % 2 == 0, is_known, previous // 2 == state // 2)
    smoothed_counts = (counts + _SMOOTHING) * is_allowed
    probs = smoothed_counts / smoothed_counts.sum(axis=1, keepdims=True)
    return np.log(probs, out=np.full(probs.shape, -np.inf), where=is_allowed)


def _emission_log_probs(
    family: dict[str, list[int]],
) -> Iterator[tuple[str, np.ndarray]]:
    """Return a feature family's per-state log probabilities, smoothed towards the marginal."""
    counts = np.array(list(family.values()), float)
    counts += _SMOOTHING * counts.sum(axis=1, keepdims=True) / counts.sum()
    return zip(family, np.log(counts / counts.sum(axis=0)))
