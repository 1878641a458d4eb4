"""Mixing of sources to target weights by weighted fair queueing, in built-in functions only.

Each source is a queue of its shuffled documents, one epoch after another. A document finishes at
the virtual time (source's words so far) / (source's target). Sorting all documents by that time
interleaves the sources so that every stretch of the mix has the target proportions, and the mix is
cut where it reaches the budget. Both running sums are taken over ranges, so no source, however
large, passes through one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    sequence,
    xxhash64,
)

from tallystar.llm.documents import ROW_KEY, WORD_PATTERN, join_documents, row_key, text
from tallystar.operators.frames import join_null_safe, materialize, observe_metrics
from tallystar.operators.ordering import with_row_number, with_running_totals

_SAMPLING_ORDER = ["epoch", "lot", "row_hash", "row_no"]


@dataclass(frozen=True)
class MixSchedule:
    """A schedule with a row for each document and epoch, of which those `in_mix` are taken."""

    docs: DataFrame
    schedule: DataFrame

    def per_document(self) -> DataFrame:
        """A row for each input row: its size, its source's size and target, and what is taken."""
        return (
            self.schedule.groupBy(
                "row_no", "doc_id", "size", "source_size", "target", "source"
            )
            .agg(count_if("in_mix").alias("copies"))
            .withColumn("taken", col("size") * col("copies"))
            .select(
                "doc_id", "size", "source_size", "target", "taken", "source", "copies"
            )
        )

    def documents(self) -> DataFrame:
        """The mix itself: the input's columns in training order, with a row for each repeat."""
        order = ["finish", *_SAMPLING_ORDER]
        taken = self.schedule.filter("in_mix").select(
            *dict.fromkeys([*ROW_KEY, *order])
        )
        return join_documents(self.docs, taken).orderBy(*order).select("document.*")


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Deal the weights of `cycle`, over and over, to the sources by code point, null last."""
    sources = materialize(docs.select("source").distinct())
    weights = array(*(lit(float(weight)) for weight in cycle))
    return with_row_number(sources, ["source IS NULL", "source"], "place").select(
        "source", weights[((col("place") - 1) % len(cycle)).cast("int")].alias("weight")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> MixSchedule:
    """Schedule `budget_share` times the corpus's words, by rows of `source` and `weight`.

    No document is taken more than `max_epochs` times, and none in part, so the mix ends within one
    document of the budget. The same rows and seed give the same mix under any partitioning.

    A null source is a source like any other. A source without words or without a positive weight
    has target 0 and is left out; elsewhere an empty text has size 0 and keeps its place in the
    queue. A text longer than its source's target holds back the rest of that queue. Repeated rows
    count as separate documents, and ties in time go by lot. Other columns, whatever their names,
    only come back in `Mix.documents`. An empty table gives an empty mix.
    """
    sized = materialize(
        docs.select(
            *row_key(docs),
            "source",
            regexp_count(text(), lit(WORD_PATTERN)).cast("long").alias("size"),
            xxhash64("doc_id", text(), "source").alias("ticket"),
            monotonically_increasing_id().alias("row_no"),
        )
    )
    targets = _allocate_budget(sized, weights, budget_share, max_epochs)
    queued = (
        join_null_safe(sized, targets, ["source"])
        .withColumn("epoch", explode(sequence(lit(1), lit(max_epochs))))
        .withColumn("lot", xxhash64(lit(seed), "epoch", "ticket"))
        .drop("ticket")
    )
    timed = with_running_totals(
        queued, _SAMPLING_ORDER, {"served": "size"}, ["source"]
    ).withColumn(
        "finish", expr("coalesce(try_divide(served, target), double('infinity'))")
    )
    placed = with_running_totals(timed, ["finish", *_SAMPLING_ORDER], {"mixed": "size"})
    return MixSchedule(
        docs, placed.withColumn("in_mix", expr("target > 0 AND mixed <= budget"))
    )


def _allocate_budget(
    sized: DataFrame, weights: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Share the budget by weight, passing what a source cannot supply on to the others.

    Sources run dry in the order of capacity per weight. Supposing that the first k do gives the
    rest some number of words per weight, and the true number is the largest over all k.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    given = weights.groupBy("source").agg(
        F.sum(col("weight").cast("double")).alias("weight")
    )
    sources, totals = observe_metrics(
        join_null_safe(sizes, given, ["source"], "left").selectExpr(
            "source",
            "source_size",
            "greatest(weight, 0) AS weight",
            f"IF(weight > 0, {max_epochs} * source_size, 0) AS capacity",
        ),
        words="coalesce(sum(source_size), 0)",
        weight="coalesce(sum(weight), 0)",
    )
    sources = materialize(sources)
    budget = budget_share * totals.get["words"]
    filled = with_running_totals(
        sources.filter("weight > 0"),
        ["capacity / weight", "source"],
        {"dry_words": "capacity", "dry_weight": "weight"},
    )
    words_left = budget - expr("dry_words - capacity")
    weight_left = greatest(totals.get["weight"] - expr("dry_weight - weight"), "weight")
    level = filled.agg(F.max(words_left / weight_left)).first()[0] or 0.0
    return sources.select(
        "source",
        "source_size",
        least(col("weight") * level, "capacity").alias("target"),
        lit(budget).alias("budget"),
    )
