"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of its shuffled documents. A document's virtual finish time is the
number of words that its source has sent once it is through, divided by the source's target.
Serving all queues in the order of those times keeps every prefix of the mix close to the target
proportions (Demers, Keshav and Shenker, 1989).

Only built-in functions are used. Planning moves ids and sizes but no text, no source has to
fit in one task, and the list of sources need not fit anywhere either.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    explode,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    xxhash64,
)

from isotherm.llm.frames import (
    replicate_selected_rows,
    document_key,
    with_running_totals,
    whole_text,
)
from isotherm.llm.words import WORD_PATTERN
from isotherm.sources.workspace import materialize


class MixPlan(NamedTuple):
    """A planned mix.

    ``documents`` has ``key, source, size, source_size, target`` for every document.
    ``schedule`` has a row for each copy that is served: ``key, source, size, epoch``, its
    ``finish`` time, its ``position`` in the mix from 1, and the words ``served`` up to its end.
    In both, ``repeated`` marks the documents that the input has in several rows.
    """

    documents: DataFrame
    schedule: DataFrame

    def usage(self) -> DataFrame:
        """Return ``doc_id, size, source_size, target, taken, source, copies`` per document."""
        copies = coalesce("copies", lit(0))
        return self.documents.join(self._copies(), "key", "left").select(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            (copies * col("size")).alias("taken"),
            "source",
            copies.alias("copies"),
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the rows of the planned ``docs``, each as often as the mix serves it."""
        return replicate_selected_rows(docs, document_key("source"), self._copies())

    def _copies(self) -> DataFrame:
        return self.schedule.groupBy("key", "repeated").agg(count("*").alias("copies"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget_share`` times the words of ``docs``, by ``source, weight``.

    Sources share the budget by weight. A target stops at ``max_epochs`` times the size of its
    source, and the excess goes to the others by weight. A source repeats no document before it
    has served them all, and misses its target by less than its longest document.

    Null is a source like any other. A source without a positive weight gets nothing, and a
    document without words is never served. Rows equal in id, source and text count as one
    document. Ties are broken by source and id, so the same ``seed`` always gives the same mix.

    A long document is served whole or not at all. An empty table gives an empty mix, and other
    columns play no part in it.
    """
    if budget_share < 0 or max_epochs < 1:
        raise ValueError(
            "budget_share must not be negative, and max_epochs must be at least 1"
        )
    size = regexp_count(whole_text(), lit(WORD_PATTERN)).cast("long")
    sized = docs.select(
        document_key("source").alias("key"), "source", size.alias("size")
    )
    sized = sized.groupBy(sized.columns).agg((count("*") > 1).alias("repeated"))
    sized = materialize(sized, "sizes")

    sources = _join_sources(
        sized.groupBy("source").agg(F.sum("size").alias("source_size")),
        weights.groupBy("source").agg(F.max("weight").cast("double").alias("weight")),
    ).withColumns(
        {"weight": greatest("weight", lit(0.0)), "cap": col("source_size") * max_epochs}
    )
    sources = materialize(sources, "sources")
    budget = budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)

    target = least(
        col("cap").cast("double"),
        col("weight") * _solve_words_per_weight(sources, budget),
    )
    targets = sources.select("source", "source_size", target.alias("target"))
    documents = _join_sources(sized, targets)
    return MixPlan(
        documents, _interleave_queues(_build_source_queues(documents, seed), budget)
    )


def cycle_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return ``source, weight``, dealing ``cycle`` to the sources by code point, null last."""
    sources = materialize(docs.select("source").distinct(), "sources")
    ranked = with_running_totals(sources, [asc_nulls_last("source")], rank=lit(1))
    turn = ((col("rank") - 1) % len(cycle)).cast("int")
    return ranked.select(
        "source", get(lit(list(map(float, cycle))), turn).alias("weight")
    )


def _join_sources(rows: DataFrame, per_source: DataFrame) -> DataFrame:
    per_source = per_source.withColumnRenamed("source", "listed")
    return rows.join(per_source, col("source").eqNullSafe(col("listed")), "left").drop(
        "listed"
    )


def _solve_words_per_weight(sources: DataFrame, budget: float) -> float:
    """Return the words per unit of weight that a source gets unless its cap stops it.

    Sources fill up in the order of cap per weight. Supposing that exactly those before some
    source are full gives a level that is never too high, and right for one of them.
    """
    in_order = with_running_totals(
        sources.where(col("weight") > 0),
        [col("cap") / col("weight"), "source"],
        caps=col("cap"),
        weights=col("weight"),
    )
    all_weights = sources.agg(F.sum("weight")).first()[0] or 0.0
    words_left = budget - (col("caps") - col("cap"))
    weight_left = greatest(all_weights - col("weights"), lit(0.0)) + col("weight")
    return in_order.agg(F.max(words_left / weight_left)).first()[0] or 0.0


def _build_source_queues(documents: DataFrame, seed: int) -> DataFrame:
    """Queue each source, reshuffled for every epoch, up to the copy that reaches its target."""
    epochs = ceil(col("target") / col("source_size")).cast("int")
    copies = (
        documents.where((col("size") > 0) & (col("target") > 0))
        .withColumn("epoch", explode(sequence(lit(1), epochs)))
        .withColumn("draw", xxhash64(lit(seed), "epoch", "key"))
    )
    queued = with_running_totals(
        copies, ["epoch", "draw", "key"], ["source"], sent=col("size")
    )
    return queued.where(col("sent") - col("size") < col("target")).selectExpr(
        "key", "source", "size", "repeated", "epoch", "sent / target AS finish"
    )


def _interleave_queues(queues: DataFrame, budget: float) -> DataFrame:
    order = ["finish", "source", "epoch", "key"]
    mixed = with_running_totals(queues, order, position=lit(1), served=col("size"))
    return mixed.where(col("served") <= math.floor(budget))
