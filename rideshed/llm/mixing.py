"""Mix sources to target weights using weighted fair queueing (Demers, Keshav and Shenker, SIGCOMM 1989).

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is
``cumulative words in its queue / weight``, and documents are scheduled in that order until the budget is
reached. Every prefix of the mix therefore has the target proportions, and an exhausted source's share is
redistributed to the others by weight. Only ids and sizes are sorted.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rideshed.execution import Checkpoint, checkpoint
from rideshed.llm.corpus import deduplicate_by_doc_id, pack_rows
from rideshed.llm.running_totals import with_running_total
from rideshed.operators.lookups import join_lookup

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Mix:
    """A planned mix. ``schedule`` has ``doc_id``, ``epoch`` and ``words_before`` for each use of a document."""

    docs: DataFrame
    sizes: DataFrame
    targets: Checkpoint
    schedule: DataFrame

    def documents(self) -> DataFrame:
        """Return the input rows in schedule order, repeated once per use."""
        # Checkpoint first, because a range-partitioned sort scans its input twice.
        scheduled = checkpoint(
            pack_rows(self.docs)
            .join(self.schedule, "doc_id")
            .select("words_before", "row")
        )
        return scheduled.frame.orderBy("words_before").select("row.*")

    def sample(self) -> DataFrame:
        """Return the same rows as ``documents``, unordered, to avoid sorting the texts."""
        selected_df = join_lookup(
            pack_rows(self.docs), checkpoint(self._uses()), ["doc_id"]
        )
        return selected_df.select("row", F.expr("explode(sequence(1, n_uses))")).select(
            "row.*"
        )

    def report(self) -> DataFrame:
        """Return each document's ``size``, words sampled (``taken``), and its source's ``source_size`` and ``target``."""
        usage_df = self.sizes.join(self._uses(), "doc_id", "left").fillna(0, "n_uses")
        return join_lookup(usage_df, self.targets, ["queue"]).selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * n_uses AS taken",
            "n_uses",
            "source",
        )

    def _uses(self) -> DataFrame:
        return self.schedule.groupBy("doc_id").agg(F.count("*").alias("n_uses"))


def cycle_weights(docs: DataFrame, pattern: Sequence[int]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``pattern``, in code point order with nulls last."""
    sources_df = checkpoint(
        docs.select("source").distinct().withColumn("one", F.lit(1))
    ).frame
    ranked_df = with_running_total(
        sources_df, "rank", "one", [F.asc_nulls_last("source")]
    )
    pattern_index = ((F.col("rank") - 1) % len(pattern)).cast("int")
    return ranked_df.select(
        "source", F.get(F.lit(list(pattern)), pattern_index).alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
) -> Mix:
    """Plan a mix of at most ``budget`` words, which defaults to the total word count of the documents.

    ``weights`` has a ``source`` and an integer ``weight``; weights for duplicate sources are summed.
    Documents are never truncated and are used at most ``max_epochs`` times. Ties are broken by the smaller id, so
    the result is deterministic. Null is treated as a regular source. Sources without a positive weight and texts
    that are null or have no words are excluded. ``deduplicate_by_doc_id`` handles null and duplicate ids, other
    columns pass through unchanged, and empty input produces an empty mix.
    """
    if max_epochs < 1:
        raise ValueError("max_epochs must be at least 1")
    if dict(weights.dtypes)["weight"] not in ("tinyint", "smallint", "int", "bigint"):
        raise ValueError("weights must be whole numbers, such as parts per thousand")
    docs = deduplicate_by_doc_id(docs)
    word_count = (
        F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0))
        .cast("long")
        .alias("size")
    )
    sizes = checkpoint(
        docs.select("doc_id", "source", _source_join_key(), word_count),
        total="coalesce(sum(size), 0)",
    )
    budget = sizes.metrics["total"] if budget is None else budget
    targets = _compute_word_targets(sizes.frame, weights, budget, max_epochs)

    queued_df = sizes.frame.filter("size > 0").selectExpr(
        "doc_id", "queue", "size", f"explode(sequence(0, {max_epochs - 1})) AS epoch"
    )
    shuffle_order = ["epoch", F.xxhash64(F.lit(seed), "epoch", "doc_id"), "doc_id"]
    queued_df = with_running_total(
        queued_df, "queue_words", "size", shuffle_order, keys=["queue"]
    )
    weighted_df = join_lookup(queued_df, targets, ["queue"]).filter("weight > 0")
    weighted_df = checkpoint(
        weighted_df.selectExpr(
            "doc_id", "epoch", "size", "queue_words / weight AS finish_time"
        )
    ).frame

    cumulative_df = with_running_total(
        weighted_df, "mix_words", "size", ["finish_time", "doc_id", "epoch"]
    )
    cumulative_df = cumulative_df.filter(F.col("mix_words") <= budget)
    schedule_df = cumulative_df.selectExpr(
        "doc_id", "epoch", "mix_words - size AS words_before"
    )
    return Mix(docs, sizes.frame, targets, schedule_df)


def _source_join_key() -> Column:
    """Encode ``source`` as a non-null join key."""
    return F.coalesce(
        F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")
    ).alias("queue")


def _compute_word_targets(
    sizes: DataFrame, weights: DataFrame, budget: int, max_epochs: int
) -> Checkpoint:
    """Compute each queue's target word count, assuming that documents can be split anywhere.

    For each queue in exhaustion order, compute a candidate end time assuming that all earlier queues are exhausted
    and the rest share the remaining budget. The actual virtual end time is the maximum of these candidates.
    """
    source_sizes_df = sizes.groupBy("queue").agg(F.sum("size").alias("source_size"))
    source_weights_df = (
        weights.filter("weight > 0")
        .groupBy(_source_join_key())
        .agg(F.sum("weight").alias("weight"))
    )
    queues = source_sizes_df.join(source_weights_df, "queue", "left").fillna(
        0, "weight"
    )
    queues = checkpoint(
        queues.withColumn("most", F.col("source_size") * max_epochs),
        weight="coalesce(sum(weight), 0)",
    )

    exhaustion_order = [F.try_divide("most", "weight"), "queue"]
    ranked_df = with_running_total(
        queues.frame.filter("weight > 0"), "spent", "most", exhaustion_order
    )
    ranked_df = with_running_total(ranked_df, "retired", "weight", exhaustion_order)
    end_time_expr = (
        f"({budget} - spent + most) / ({queues.metrics['weight']} - retired + weight)"
    )
    end_time = ranked_df.agg(F.expr(f"coalesce(max({end_time_expr}), 0)")).first()[0]
    target = F.least(F.col("most").cast("double"), F.col("weight") * end_time).alias(
        "target"
    )
    return queues.reduced_to(
        queues.frame.select("queue", "weight", "source_size", target)
    )
