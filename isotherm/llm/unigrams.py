"""A word unigram model with add-one smoothing, used as a baseline for other language models.

Each text is tokenized into ASCII-lowercased words followed by one end token.
"""

import math
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    split,
    struct,
)

from isotherm.llm.batches import (
    batch_column,
    to_list_array,
    map_batches,
    to_struct_array,
)
from isotherm.llm.frames import unpack_row, whole_text
from isotherm.llm.words import LOWER_CASE, Words
from isotherm.sources.workspace import materialize

# A word is common if its relative frequency exceeds 1 / MAX_COMMON_WORDS, which caps the number of
# common words. Together with the length limit, this bounds the lookup table sent to every task.
MAX_COMMON_WORDS = 2_000_000
_MAX_COMMON_BYTES = 32

_END_TOKEN = ""
_BATCHES_PER_MERGE = 32


class WordCounts(NamedTuple):
    """A materialized ``word, count`` table with its total and distinct token counts.

    The end token is stored as the empty string.
    """

    table: DataFrame
    tokens: int
    distinct: int


def count_words(docs: DataFrame) -> WordCounts:
    """Count tokens across all rows, pre-aggregating within each partition before the shuffle."""
    texts = docs.select(whole_text().alias("text"))
    counts = map_batches(texts, _count_partition_words, "word string, count long")
    table = materialize(
        counts.groupBy("word").agg(F.sum("count").alias("count")), "word-counts"
    )
    n_tokens, n_distinct = table.agg(F.sum("count"), count("*")).first()
    return WordCounts(table, n_tokens or 0, n_distinct)


def score_with_unigrams(
    docs: DataFrame, counts: WordCounts, max_common_words: int = MAX_COMMON_WORDS
) -> DataFrame:
    """Add ``n_tokens, n_known, base_score`` to every row and drop ``text``.

    ``base_score`` sums ``log10((count + 1) / (tokens + distinct + 1))`` over the tokens, and
    ``n_known`` counts the in-vocabulary tokens. Common words use a map-side lookup. The rest are
    joined to the counts table, so the table need not fit in memory and the join has no hot keys.
    """
    common_counts = counts.table.where(
        (col("count") > counts.tokens / max_common_words)
        & (octet_length("word") <= _MAX_COMMON_BYTES)
        | (col("word") == _END_TOKEN)
    )
    common_scores = docs.select(
        monotonically_increasing_id().alias("number"),
        struct("*").dropFields("text").alias("row"),
        _look_up_common(common_counts.toArrow()).alias("common"),
    )
    common_scores = materialize(common_scores, "common-words")
    rare_scores = (
        common_scores.where(col("common.rest") != "")
        .select("number", explode(split("common.rest", " ")).alias("word"))
        .join(counts.table, "word")
        .groupBy("number")
        .agg(count("*").alias("known"), F.sum(log10(col("count") + 1)).alias("logs"))
    )
    log_numerator = col("common.logs") + coalesce("logs", lit(0.0))
    log_denominator = col("common.n_tokens") * math.log10(
        counts.tokens + counts.distinct + 1
    )
    return unpack_row(
        common_scores.join(rare_scores, "number", "left"),
        "common.n_tokens",
        (col("common.known") + coalesce("known", lit(0))).alias("n_known"),
        (log_numerator - log_denominator).alias("base_score"),
    )


def _count_partition_words(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def count_batch(batch: pa.RecordBatch) -> pa.Table:
        word_ids, distinct = Words(batch["text"], LOWER_CASE).encoded()
        words = pa.concat_arrays([distinct, pa.array([_END_TOKEN])])
        return pa.table(
            {"word": words, "count": np.append(np.bincount(word_ids), len(batch))}
        )

    while tables := list(map(count_batch, islice(batches, _BATCHES_PER_MERGE))):
        by_word = pa.concat_tables(tables).group_by("word", use_threads=False)
        sums = by_word.aggregate([("count", "sum")])
        yield from sums.select(["word", "count_sum"]).rename_columns(
            ["word", "count"]
        ).to_batches()


def _look_up_common(common_counts: pa.Table) -> Column:
    """Sum the log counts of each text's common tokens and return the other words in ``rest``."""
    common_words = common_counts["word"].cast(pa.string()).combine_chunks()
    log_counts = np.log10(common_counts["count"].to_numpy() + 1)
    end_log_count = log_counts[
        pc.equal(common_words, _END_TOKEN).to_numpy(zero_copy_only=False)
    ]

    def look_up_batch(texts: pa.Array) -> pa.Array:
        words = Words(texts, LOWER_CASE)
        word_ids, distinct = words.encoded()
        indices = pc.index_in(common_words, distinct).fill_null(-1).to_numpy()
        word_log_counts = np.bincount(
            indices[indices >= 0], log_counts[indices >= 0], len(distinct)
        )[word_ids]
        rare_idx = np.flatnonzero(word_log_counts == 0)
        rare_words = to_list_array(
            distinct.take(word_ids[rare_idx]), words.owners[rare_idx], len(texts)
        )
        return to_struct_array(
            n_tokens=words.counts + 1,
            known=words.counts
            - rare_words.value_lengths().to_numpy()
            + len(end_log_count),
            logs=np.bincount(words.owners, word_log_counts, len(texts))
            + end_log_count.sum(),
            rest=pc.binary_join(rare_words, " "),
        )

    schema = "n_tokens long, known long, logs double, rest string"
    return batch_column(look_up_batch, schema, whole_text())
