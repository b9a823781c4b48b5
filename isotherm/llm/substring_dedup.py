"""Substring deduplication: remove exact and near duplicates of passages in earlier documents.

1. Compute one signature per band for every span of passages (``compact_windows``).
2. Link each span to the first document with its signature. The link count is therefore linear,
   not quadratic, in the number of documents that share a passage.
3. Merge the overlapping links between two documents into intervals, then extract them from
   both texts and verify them word by word.
4. The first document with a signature may contain only part of a passage that two later ones
   share, so relink candidate passages missing from their source by a hash of all their words.
   This guarantees that no exact duplicate is missed.
5. Two later documents may also contain near duplicates of each other. Pool the intervals by
   source and compare any remaining text with the earlier intervals (``other_holders``).
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    exists,
    explode,
    getbit,
    greatest,
    inline,
    lag,
    length,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
    zip_with,
)

from isotherm.llm.batches import (
    BATCH_BYTES,
    slice_by_size,
    to_list_array,
    map_batches,
    to_struct_array,
)
from isotherm.llm.compact_windows import (
    PassageMatchConfig,
    SignatureSpans,
    compute_band_spans,
    verify_pairs,
)
from isotherm.llm.frames import unpack_row, whole_text
from isotherm.llm.other_holders import ExcerptMatcher
from isotherm.llm.words import LOWER_CASE, Words, rehash
from isotherm.operators.partitioning import prepare_skew_join, spread
from isotherm.shipping import ship_library
from isotherm.sources.workspace import (
    materialize,
    make_scratch_path,
    enable_shuffle_cleanup,
    save_table,
    temporary_results,
)

# Heavily duplicated sources are salted so that each task handles about this many intervals.
_INTERVALS_PER_COPY = 64

# Size of the bitmap that prefilters texts before a shuffle: 2 MB regardless of the id count.
_SCREEN_BITS = 2**24

_SIGNATURES_SCHEMA = "doc_id long, band int, stretches array<struct<signature: long, start: int, end: int>>"
_SPAN_SCHEMA = "signature long, doc_id long, start int, end int"
_REPEAT_SCHEMA = "doc_id long, digest long, start int, end int, source_id long"
_PAIR_KEYS = ["doc_id", "source_id"]


def find_repeated_passages(
    docs: DataFrame, rules: PassageMatchConfig = PassageMatchConfig()
) -> DataFrame:
    """Return ``doc_id, digest, start, end, source_id`` for every verified duplicate passage.

    ``start`` and ``end`` are zero-based code point offsets into the text whose ``xxhash64`` is
    ``digest``, and ``source_id`` is a smaller id whose text also contains the passage. Spans may
    overlap. Matching ignores ASCII case and differences in whitespace between words.
    """
    texts = docs.select(col("doc_id").cast("long"), whole_text().alias("text"))
    texts = texts.where(col("doc_id").isNotNull())
    with enable_shuffle_cleanup(docs.sparkSession):
        candidates = _find_candidate_intervals(texts, rules)
        first_pass = materialize(
            _verify_candidates(candidates, texts, rules), "near-repeats"
        )
        exact_candidates = materialize(
            _merge_overlapping_links(
                _filter_shared_signatures(first_pass.dropna(subset="signature"))
            ),
            "intervals",
        )
        exact_repeats = materialize(
            _verify_candidates(exact_candidates, texts, rules).dropna(
                subset="source_id"
            ),
            "repeats",
        )
        repeats = first_pass.dropna(subset="source_id").unionByName(exact_repeats)
        repeats = repeats.select("doc_id", "digest", "start", "end", "source_id")
        excerpts = materialize(
            _build_pooled_excerpts(candidates, texts, repeats), "excerpts"
        )
        pool_repeats = materialize(
            _find_repeats_within_pools(excerpts, rules), "further-repeats"
        )
    return repeats.unionByName(pool_repeats)


def remove_repeated_passages(
    docs: DataFrame, rules: PassageMatchConfig = PassageMatchConfig()
) -> DataFrame:
    """Remove ``find_repeated_passages`` spans from ``text``, keeping the first occurrence.

    Adds ``n_removed`` (in code points), the removed ``spans``, their ``source_ids``, and
    ``shares_passage``, which is also true for source documents.

    Passages are not compared within the same id, so duplicate rows get the same result. Rows with
    a null id, or shorter than a passage, are neither trimmed nor sources. Null texts become empty.

    Long texts are searched in full. Empty input returns no rows. Existing columns are preserved
    unless an added column has the same name.
    """
    repeats = find_repeated_passages(docs, rules)
    span = struct("digest", struct("start", "end", "source_id").alias("span"))
    endpoints = inline(
        array(
            struct("doc_id", span.alias("cut")),
            struct(col("source_id").alias("doc_id"), lit(None).alias("cut")),
        )
    )
    doc_spans = (
        repeats.select(endpoints)
        .groupBy("doc_id")
        .agg(collect_set("cut").alias("cuts"))
    )

    rows = docs.select(
        col("doc_id").cast("long"),
        struct("*").dropFields("text").alias("row"),
        whole_text().alias("original"),
    ).withColumn("digest", xxhash64("original"))
    matching_spans = F.filter("cuts", lambda cut: cut["digest"] == col("digest"))[
        "span"
    ]
    deduplicated = (
        rows.join(prepare_skew_join(doc_spans), "doc_id", "left")
        .withColumn("spans", coalesce(sort_array(matching_spans), array()))
        .withColumn("text", _remove_spans(col("original"), col("spans")))
    )
    return unpack_row(
        deduplicated,
        "text",
        (length("original") - length("text")).cast("long").alias("n_removed"),
        "spans",
        sort_array(array_distinct("spans.source_id")).alias("source_ids"),
        col("cuts").isNotNull().alias("shares_passage"),
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove possibly overlapping spans by keeping text from each sorted end to the next start."""
    gap_starts = concat(array(lit(0)), sort_array(spans["end"]))
    gap_ends = concat(sort_array(spans["start"]), array(length(text)))
    remaining = array_join(
        zip_with(gap_starts, gap_ends, lambda a, b: _slice_text(text, a, b)), ""
    )
    return when(F.size(spans) == 0, text).otherwise(remaining)


def _slice_text(text: Column, start: Column, end: Column) -> Column:
    return substring(text, start + 1, greatest(end - start, lit(0)))


def _find_candidate_intervals(texts: DataFrame, rules: PassageMatchConfig) -> DataFrame:
    """Save and return candidate intervals. Signature spans exceed the corpus size, so drop them."""
    path = make_scratch_path(texts.sparkSession, "intervals")
    with temporary_results(texts.sparkSession):
        signatures = map_batches(
            texts, partial(_compute_signatures, rules), _SIGNATURES_SCHEMA
        )
        signatures = materialize(signatures, "stretches", partition_by="band")
        spans = signatures.select("doc_id", "band", inline("stretches"))
        shared_by_band = [
            _filter_shared_signatures(spans.where(col("band") == band))
            for band in range(rules.bands)
        ]
        return save_table(
            _merge_overlapping_links(reduce(DataFrame.unionByName, shared_by_band)),
            path,
        )


def _compute_signatures(
    rules: PassageMatchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = Words(batch["text"], LOWER_CASE)
        for band, spans in enumerate(compute_band_spans(words, rules)):
            # The margin lets verification extend a near duplicate beyond the matched passages.
            span_lists = _build_span_lists(words, spans, rules.passage_words // 2)
            bands = np.full(len(span_lists), band, np.int32)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "band": bands, "stretches": span_lists}
            )


def _build_span_lists(
    words: Words, stretches: SignatureSpans, margin: int
) -> pa.ListArray:
    """List each text's signatures, each with one span covering all occurrences plus a margin."""
    text_indices = words.owners[stretches.first]
    codes, uniques = pd.factorize(
        stretches.signatures + rehash(text_indices.astype(np.uint64))
    )
    earliest = np.full(len(uniques), len(codes))
    latest = np.zeros(len(uniques), np.int64)
    np.minimum.at(earliest, codes, np.arange(len(codes)))
    np.maximum.at(latest, codes, np.arange(len(codes)))
    first = np.maximum(
        stretches.first[earliest] - margin, words.bounds[text_indices[earliest]]
    )
    stop = np.minimum(
        stretches.stop[latest] + margin, words.bounds[text_indices[earliest] + 1]
    )
    parent_indices, start, end = words.spans(first, stop)
    signatures = stretches.signatures[earliest].view(np.int64)
    return to_list_array(
        to_struct_array(signature=signatures, start=start, end=end),
        parent_indices,
        len(words.counts),
    )


def _filter_shared_signatures(stretches: DataFrame) -> DataFrame:
    """Keep spans whose signature is in multiple documents; ``source_id`` is the smallest id."""
    sources = prepare_skew_join(
        stretches.groupBy("signature")
        .agg(F.min("doc_id").alias("source_id"), F.max("doc_id").alias("last_id"))
        .where(col("source_id") < col("last_id"))
        .drop("last_id")
    )
    # Most spans have no match, and a shuffle hash join drops them without sorting first.
    spans = stretches.select("signature", "doc_id", "start", "end")
    return materialize(
        spans.join(sources.hint("shuffle_hash"), "signature"), "shared-stretches"
    )


def _merge_overlapping_links(shared_spans: DataFrame) -> DataFrame:
    """Merge the links between two documents into intervals wherever they overlap in both."""
    is_source = col("doc_id") == col("source_id")
    sources = shared_spans.where(is_source).groupBy("signature")
    sources = sources.agg(
        F.min("start").alias("source_start"), F.max("end").alias("source_end")
    )
    window = Window.partitionBy(*_PAIR_KEYS).orderBy(
        "start", "end", "source_start", "source_end"
    )
    is_new_interval = (
        (col("start") > lag("end").over(window))
        | (col("source_start") > lag("source_end").over(window))
        | (col("source_end") < lag("source_start").over(window))
    )
    return (
        shared_spans.where(~is_source)
        .join(prepare_skew_join(sources).hint("shuffle_hash"), "signature")
        .withColumn("apart", is_new_interval)
        .withColumn("interval", count_if("apart").over(window))
        .groupBy(*_PAIR_KEYS, "interval")
        .agg(
            *(F.min(name).alias(name) for name in ("start", "source_start")),
            *(F.max(name).alias(name) for name in ("end", "source_end")),
        )
        .drop("interval")
    )


def _prefilter_texts(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """Prefilter texts by a bitmap of ``ids`` to reduce shuffle. False positives may remain."""
    position = pmod(xxhash64("doc_id"), lit(_SCREEN_BITS))
    word_index = shiftright(position, 6)
    bit_index = (position % 64).cast("int")
    flags = bit_or(call_function("shiftleft", lit(1).cast("long"), bit_index)).alias(
        "flags"
    )
    bitmap = ids.toDF("doc_id").groupBy(word_index.alias("word")).agg(flags)
    is_set = (word_index == col("word")) & (getbit("flags", bit_index) == 1)
    return texts.join(broadcast(bitmap), is_set, "semi")


def _verify_candidates(
    intervals: DataFrame, texts: DataFrame, rules: PassageMatchConfig
) -> DataFrame:
    """Return duplicates with a ``source_id`` and unmatched passages with a ``signature``."""
    n_salts = ceil(count("*") / _INTERVALS_PER_COPY).alias("copies")
    salt_counts = prepare_skew_join(intervals.groupBy("source_id").agg(n_salts))
    sources = _prefilter_texts(texts, salt_counts.select("source_id"))
    sources = sources.toDF("source_id", "source").join(salt_counts, "source_id")
    sources = sources.withColumn("copy", explode(sequence(lit(1), "copies"))).drop(
        "copies"
    )
    salt = pmod(xxhash64("doc_id", "start"), "copies") + 1
    salted_intervals = intervals.join(salt_counts, "source_id").withColumn("copy", salt)
    pairs = (
        spread(salted_intervals, "source_id", "copy")
        .join(sources, ["source_id", "copy"])
        .withColumn(
            "source", _slice_text(col("source"), col("source_start"), col("source_end"))
        )
        .join(_prefilter_texts(texts, intervals.select("doc_id")), "doc_id")
        .withColumn("digest", xxhash64("text"))
        .withColumn("text", _slice_text(col("text"), col("start"), col("end")))
        .select(*_PAIR_KEYS, "digest", "start", "text", "source")
    )
    schema = f"{_SPAN_SCHEMA}, digest long, source_id long"
    return map_batches(pairs, partial(_verify_batches, rules), schema, "text", "source")


def _verify_batches(
    rules: PassageMatchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = Words(pa.concat_arrays([batch["text"], batch["source"]]), LOWER_CASE)
        first, stop, unmatched = verify_pairs(words, rules)
        pair_indices, start, end = words.spans(
            np.concatenate([first, unmatched.first]),
            np.concatenate([stop, unmatched.stop]),
        )
        offsets = batch["start"].to_numpy()[pair_indices]
        match_indices = pa.array(
            pair_indices, mask=np.arange(len(pair_indices)) >= len(first)
        )
        signatures = pa.array(unmatched.signatures.view(np.int64))
        yield pa.record_batch(
            {
                "signature": pa.concat_arrays(
                    [pa.nulls(len(first), pa.int64()), signatures]
                ),
                "doc_id": batch["doc_id"].take(pair_indices),
                "start": offsets + start,
                "end": offsets + end,
                "digest": batch["digest"].take(match_indices),
                "source_id": batch["source_id"].take(match_indices),
            }
        )


def _build_pooled_excerpts(
    intervals: DataFrame, texts: DataFrame, repeats: DataFrame
) -> DataFrame:
    """Return the ``text`` and ``cuts`` of intervals whose source is linked to multiple documents.

    All documents with a signature were linked to the same source, whose id is their ``pool``.
    """
    has_multiple_docs = (F.min("doc_id") < F.max("doc_id")).alias("several")
    pools = prepare_skew_join(
        intervals.groupBy("source_id").agg(has_multiple_docs).where("several")
    )
    interval = struct(col("source_id").alias("pool"), "start", "end")
    pooled = intervals.join(pools, "source_id").select(
        "doc_id", interval.alias("interval")
    )
    repeat_spans = repeats.select(
        "doc_id", struct("start", "end", "digest").alias("cut")
    )
    doc_intervals = prepare_skew_join(
        pooled.unionByName(repeat_spans, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            collect_set("interval").alias("intervals"), collect_set("cut").alias("cuts")
        )
        .where(F.size("intervals") > 0)
    )
    start = col("start")
    end = col("end")
    digest = col("digest")
    overlaps = F.filter(
        "cuts", lambda c: (c.digest == digest) & (c.start < end) & (c.end > start)
    )
    return (
        _prefilter_texts(texts, doc_intervals.select("doc_id"))
        .join(doc_intervals, "doc_id")
        .withColumn("digest", xxhash64("text"))
        .select("doc_id", "digest", "text", "cuts", inline("intervals"))
        .withColumns({"text": _slice_text(col("text"), start, end), "cuts": overlaps})
        .withColumn(
            "settled", exists("cuts", lambda c: (c.start <= start) & (c.end >= end))
        )
    )


def _find_repeats_within_pools(
    excerpts: DataFrame, rules: PassageMatchConfig
) -> DataFrame:
    """Match each pool's remaining excerpts against the first occurrence of each distinct excerpt.

    Both sides of a large pool are hashed into blocks, and each block pair is searched separately.
    """
    queries = excerpts.where("NOT settled").drop("end", "settled")
    references = excerpts.groupBy("pool", "text").agg(F.min("doc_id").alias("doc_id"))
    combined = queries.unionByName(references, allowMissingColumns=True)
    combined = materialize(
        combined.withColumn("offered", col("digest").isNull()), "pools"
    )
    is_reference = col("offered")
    size = octet_length("text")

    def count_blocks(in_side: Column) -> Column:
        return ceil(F.sum(when(in_side, size + 1)) / BATCH_BYTES)

    def assign_blocks(in_side: Column, count_col: str) -> Column:
        hashed_block = array(pmod(xxhash64("doc_id", "text"), count_col) + 1)
        return explode(
            when(in_side, hashed_block).otherwise(sequence(lit(1), count_col))
        )

    shape = count_blocks(~is_reference).alias("rows"), count_blocks(is_reference).alias(
        "columns"
    )
    member = struct("doc_id", "offered", "text", "digest", "start", "cuts")
    block_pairs = (
        combined.join(
            prepare_skew_join(combined.groupBy("pool").agg(*shape).dropna()), "pool"
        )
        .withColumn("row", assign_blocks(~is_reference, "rows"))
        .withColumn("column", assign_blocks(is_reference, "columns"))
        .transform(spread, "pool", "row", "column")
        .groupBy("pool", "row", "column")
        # Sort so that the references before a query are exactly those with a smaller id.
        .agg(
            sort_array(collect_list(member)).alias("members"), F.sum(size).alias("size")
        )
    )
    ship_library(excerpts.sparkSession)
    return block_pairs.mapInArrow(partial(_search_pools, rules), _REPEAT_SCHEMA)


def _search_pools(
    rules: PassageMatchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slice_by_size(batch["size"].to_numpy()):
            members = batch["members"][chunk]
            ids, is_reference, texts, digests, offsets, spans = (
                members.flatten().flatten()
            )
            pools, span_rows = (
                pc.list_parent_indices(arr).to_numpy() for arr in (members, spans)
            )
            matcher = ExcerptMatcher(
                texts, pools, is_reference.to_numpy(zero_copy_only=False), rules
            )
            offsets, bounds = (
                offsets.fill_null(0).to_numpy(),
                spans.flatten().flatten()[:2],
            )
            matcher.cut(
                span_rows, *(bound.to_numpy() - offsets[span_rows] for bound in bounds)
            )
            for rows, start, end, source_rows in matcher.repeats():
                yield pa.record_batch(
                    {
                        "doc_id": ids.take(rows),
                        "digest": digests.take(rows),
                        "start": (offsets[rows] + start).astype(np.int32),
                        "end": (offsets[rows] + end).astype(np.int32),
                        "source_id": ids.take(source_rows),
                    }
                )
