"""Detect benchmark contamination in documents with an Aho-Corasick automaton."""

from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    explode,
    floor,
    lit,
    octet_length,
    size,
    struct,
)

from isotherm.llm.batches import (
    batch_column,
    to_list_array,
    merge_ranges,
    to_struct_array,
)
from isotherm.llm.frames import with_running_totals, unpack_row, whole_text
from isotherm.llm.words import STRIP_PUNCTUATION, Words
from isotherm.sources.workspace import materialize

WINDOW_WORDS = 10

# An automaton uses about 500 times as much memory as its items, in every Python worker.
MAX_ITEM_BYTES = 2**20

_OVERLAP_SCHEMA = (
    "struct<n_words: long, item_ids: array<string>,"
    " spans: array<struct<first_word: long, n_words: long, start: int, end: int>>>"
)


def find_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: tuple[str, ...] = ("text",),
    window: int = WINDOW_WORDS,
    max_item_bytes: int = MAX_ITEM_BYTES,
) -> DataFrame:
    """Add ``n_words, n_hit, item_ids, spans, contaminated`` to every row of ``docs``.

    ``benchmark`` has ``item_id`` and the text columns ``fields``, such as a question and its
    answer. Texts are compared as alphanumeric words, with ASCII letters lowercased. A pattern is
    ``window`` consecutive words of a field, or the whole field if it is shorter. A document word
    counts as a hit if it falls within a pattern match. ``spans`` lists the runs of matched words
    with their ``start`` and ``end`` in the original text, as zero-based code point offsets.
    ``item_ids`` lists the distinct matched items, sorted as strings.

    A single automaton holds all patterns, and each text is scanned once without a shuffle. A
    benchmark larger than ``max_item_bytes`` is split into partitions of that size plus at most
    one item. Each partition costs one pass, and the result is the same.

    Rows are evaluated independently, regardless of id. Null items and items with no words match
    nothing. An item with a null id still matches but is omitted from ``item_ids``.

    Null text has no words, and long texts are scanned in full. An empty benchmark matches nothing.
    Empty input returns no rows. Other columns are preserved unless an added one has the same name.
    """
    packed = _scan_for_overlap(docs, benchmark, fields, window, max_item_bytes)
    span_lengths = col("overlap.spans.n_words")
    return unpack_row(
        packed,
        "overlap.n_words",
        aggregate(span_lengths, lit(0).cast("long"), lambda acc, x: acc + x).alias(
            "n_hit"
        ),
        "overlap.item_ids",
        "overlap.spans",
        (size(span_lengths) > 0).alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: tuple[str, ...] = ("text",),
    window: int = WINDOW_WORDS,
    max_item_bytes: int = MAX_ITEM_BYTES,
) -> DataFrame:
    """Return the rows in which ``find_benchmark_overlap`` finds no match, unchanged."""
    packed = _scan_for_overlap(docs, benchmark, fields, window, max_item_bytes)
    return packed.where(size("overlap.spans") == 0).select("row.*")


def _scan_for_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: tuple[str, ...],
    window: int,
    max_item_bytes: int,
) -> DataFrame:
    """Return each document as a ``row`` struct, with its benchmark matches in ``overlap``."""
    if window < 1:
        raise ValueError("window must be at least 1")
    items = _partition_benchmark_items(benchmark, fields, max_item_bytes)
    part_ids = sorted(
        part_id for (part_id,) in items.select("part").distinct().collect()
    ) or [0]
    packed = docs.select(
        struct("*").alias("row"), lit(None).cast(_OVERLAP_SCHEMA).alias("overlap")
    )
    for part_id in part_ids:
        if part_id != part_ids[0]:
            packed = materialize(packed, "overlap")
        automaton = _build_automaton(
            items.where(col("part") == part_id).collect(), window
        )
        match_batch = partial(
            _accumulate_matches, docs.sparkSession.sparkContext.broadcast(automaton)
        )
        overlap = batch_column(
            match_batch, _OVERLAP_SCHEMA, whole_text("row.text"), col("overlap")
        )
        packed = packed.select("row", explode(array(overlap)).alias("overlap"))
    return packed


def _partition_benchmark_items(
    benchmark: DataFrame, fields: tuple[str, ...], max_bytes: int
) -> DataFrame:
    texts = explode(array(*map(whole_text, fields)))
    items = benchmark.select(
        col("item_id").cast("string"), texts.alias("text")
    ).distinct()
    item_bytes = octet_length("text") + 1
    items = with_running_totals(items, ["item_id", "text"], end=item_bytes)
    part_id = floor((col("end") - item_bytes) / max_bytes)
    return materialize(
        items.select("item_id", "text", part_id.alias("part")), "benchmark"
    )


def _build_automaton(items: list[Row], window: int) -> ahocorasick.Automaton | None:
    """Map each pattern to its word count and item ids. Space padding enforces word boundaries."""
    automaton = ahocorasick.Automaton()
    for item in items:
        words = item.text.encode().translate(STRIP_PUNCTUATION).split()
        length = min(window, len(words))
        for start in range(len(words) - length + 1 if words else 0):
            pattern = _to_automaton_input(
                b" " + b" ".join(words[start : start + length])
            )
            if pattern not in automaton:
                automaton.add_word(pattern, (length, set()))
            automaton.get(pattern)[1].add(item.item_id)
    automaton.make_automaton()
    return automaton if len(automaton) else None


def _to_automaton_input(spaced_words: bytes) -> str:
    """Decode to one character per byte and append a space to terminate the last word."""
    return spaced_words.decode("latin-1") + " "


def _accumulate_matches(
    automaton: Broadcast, texts: pa.Array, earlier: pa.Array
) -> pa.Array:
    """Merge one automaton's matches with those from earlier passes."""
    words = Words(texts, STRIP_PUNCTUATION)
    normalised = words.normalised().to_numpy(zero_copy_only=False)
    word_ranges = [np.zeros((2, 0), np.int64)]
    item_ids = []
    for text, previous, word_offset in zip(
        normalised, earlier.to_pylist(), words.bounds
    ):
        hits, matched_ids = _find_occurrences(automaton.value, text)
        if previous:
            hits += [
                (s["first_word"], s["first_word"] + s["n_words"])
                for s in previous["spans"]
            ]
            matched_ids.update(previous["item_ids"])
        if hits:
            word_ranges.append(word_offset + np.array(merge_ranges(*np.array(hits).T)))
        item_ids.append(sorted(matched_ids - {None}))

    first, stop = np.concatenate(word_ranges, axis=1)
    text_indices, start, end = words.spans(first, stop)
    spans = to_struct_array(
        first_word=first - words.bounds[text_indices],
        n_words=stop - first,
        start=start,
        end=end,
    )
    return to_struct_array(
        n_words=words.counts,
        item_ids=pa.array(item_ids, pa.list_(pa.string())),
        spans=to_list_array(spans, text_indices, len(texts)),
    )


def _find_occurrences(
    automaton: ahocorasick.Automaton | None, text: bytes
) -> tuple[list, set]:
    """Return the word ranges and item ids of all pattern matches in a normalised text."""
    hits, item_ids = [], set()
    byte_offset, stop = 0, 0
    for match_end, (length, pattern_item_ids) in (
        automaton.iter(_to_automaton_input(text)) if automaton else ()
    ):
        stop += text.count(b" ", byte_offset, match_end)
        byte_offset = match_end
        hits.append((stop - length, stop))
        item_ids |= pattern_item_ids
    return hits, item_ids
