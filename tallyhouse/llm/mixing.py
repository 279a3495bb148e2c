"""Mix sources to target weights with weighted fair queueing, using only Spark SQL functions.

Each source queues its documents in a seeded random order, once per epoch. A document's virtual finish time is the
cumulative size of its source's queue, itself included, divided by the source's weight. Sorting by finish time
interleaves the sources in proportion to their weights in every prefix, and the mix is the prefix that fits the budget.
When a source is exhausted, its unused share is redistributed among the others by weight.

Only ids and sizes are sorted. Both running totals are range-partitioned, so a large source spans many tasks.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    sequence,
    struct,
    xxhash64,
)

from tallyhouse.llm.columns import null_to_empty, word_count
from tallyhouse.llm.runtime import materialize
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ordered import with_preceding

_ROW_KEY_COLUMNS = ["source", "doc_id", "content"]


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan for a weighted mix of sources.

    ``sizes`` has one row per input row. ``sources`` has each source's ``weight``, ``source_size`` and ``target``.
    ``queue`` has one row per selected document and ``epoch``, with its word offset in the mix as ``position``.
    """

    sizes: DataFrame
    sources: DataFrame
    queue: DataFrame

    def report(self) -> DataFrame:
        """Return each input row's ``size``, source size and target, words ``taken`` and number of ``copies``."""
        copies_df = self.queue.groupBy(*_ROW_KEY_COLUMNS).agg(
            count("*").alias("copies")
        )
        doc_stats_df = lookup(
            self.sizes, copies_df, _ROW_KEY_COLUMNS, nulls_match=True
        ).fillna({"copies": 0})
        return lookup(
            doc_stats_df, self.sources, ["source"], nulls_match=True
        ).selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * copies AS taken",
            "source",
            "copies",
        )

    def apply(
        self, documents: DataFrame, position_column: str | None = None
    ) -> DataFrame:
        """Return one row per selected copy of each document. Sort by ``position_column`` to interleave the sources."""
        keyed_df = documents.select(struct("*").alias("row"), *_row_key())
        selected_df = lookup(
            keyed_df, self.queue, _ROW_KEY_COLUMNS, "inner", nulls_match=True
        )
        row = (
            col("row").withField(position_column, col("position"))
            if position_column
            else col("row")
        )
        return selected_df.select(row.alias("row")).select("row.*")


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget_share`` times the corpus word count, using each document at most ``max_epochs`` times.

    ``weights`` has columns ``source`` and ``weight``. Weights are summed per source, and sources without a positive
    weight are excluded. Documents are never split, so a source misses its target by about one document.

    Only ``doc_id``, ``source`` and ``text`` are read. Null is treated as its own source, and a null text has size 0.
    Rows that match on all three columns share a queue entry and are selected equally often. The plan does not depend
    on partitioning.
    """
    if budget_share < 0 or max_epochs < 1:
        raise ValueError("A mix needs a budget of zero or more and at least one epoch.")
    sizes_df = materialize(
        documents.select(*_row_key(), word_count(null_to_empty("text")).alias("size"))
    )
    positive_weights_df = (
        weights.groupBy("source")
        .agg(F.sum("weight").cast("double").alias("weight"))
        .where("weight > 0")
    )
    totals_df = sizes_df.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources_df = materialize(
        lookup(totals_df, positive_weights_df, ["source"], nulls_match=True).fillna(
            {"weight": 0.0}
        )
    )
    corpus_size, total_weight = sources_df.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    budget = budget_share * (corpus_size or 0)

    active_sources_df = sources_df.where("weight > 0")
    available_words = col("source_size") * max_epochs
    fair_share = _compute_fair_share(
        active_sources_df.withColumn("supply", available_words),
        budget,
        total_weight or 0.0,
    )
    targets_df = sources_df.withColumn(
        "target", least(available_words.cast("double"), col("weight") * fair_share)
    )
    return MixPlan(
        sizes_df,
        targets_df,
        _build_fair_queue(sizes_df, active_sources_df, budget, max_epochs, seed),
    )


def assign_cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` to the sources round-robin, in code point order with the null source last."""
    sources_df = (
        documents.select("source").distinct().withColumn("is_null", isnull("source"))
    )
    ranked_df = with_preceding(sources_df, [], ["is_null", "source"], rank=("sum", "1"))
    weight = lit(list(map(float, cycle)))[col("rank") % len(cycle)]
    return ranked_df.select("source", weight.alias("weight"))


def _row_key() -> list[Column]:
    return [col("source"), col("doc_id"), xxhash64("text").alias("content")]


def _compute_fair_share(
    sources_df: DataFrame, budget: float, total_weight: float
) -> float:
    """Compute the words per unit of weight that fill the budget, with each source capped at its ``supply``.

    Each source gives one candidate: assume that the sources exhausted before it contribute their full supply and
    the rest split the remaining budget. Every candidate is a lower bound and one is exact, so take the maximum.
    """
    limits_df = sources_df.withColumn("runs_out", col("supply") / col("weight"))
    cumulative_df = with_preceding(
        limits_df,
        [],
        ["runs_out", "source"],
        given=("sum", "supply"),
        gone=("sum", "weight"),
    )
    remaining_weight = greatest(total_weight - col("gone"), "weight")
    return (
        cumulative_df.agg(F.max((budget - col("given")) / remaining_weight)).first()[0]
        or 0.0
    )


def _build_fair_queue(
    sizes_df: DataFrame,
    sources_df: DataFrame,
    budget: float,
    max_epochs: int,
    seed: int,
) -> DataFrame:
    entries_df = (
        sizes_df.groupBy(*_ROW_KEY_COLUMNS)
        .agg(F.sum("size").alias("size"))
        .withColumn("epoch", explode(sequence(lit(0), lit(max_epochs - 1))))
        .withColumn("draw", xxhash64(lit(seed), "epoch", "doc_id", "content"))
    )
    weighted_df = lookup(
        entries_df,
        sources_df.select("source", "weight"),
        ["source"],
        "inner",
        nulls_match=True,
    )
    sort_keys = ["epoch", "draw", "doc_id", "content"]
    source_queues_df = with_preceding(
        weighted_df, ["source"], sort_keys, ahead=("sum", "size")
    )
    finish_times_df = source_queues_df.withColumn(
        "finish", (col("ahead") + col("size")) / col("weight")
    )
    merged_df = with_preceding(
        finish_times_df, [], ["finish", "source", *sort_keys], position=("sum", "size")
    )
    return merged_df.where(col("position") + col("size") <= budget).select(
        *_ROW_KEY_COLUMNS, "epoch", "position"
    )
