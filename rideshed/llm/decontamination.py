"""Detect benchmark contamination in training documents using a positional inverted index."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rideshed.execution import Checkpoint, checkpoint
from rideshed.llm.corpus import without
from rideshed.llm.positional_index import PositionalIndex, tokenize
from rideshed.operators.lookups import join_lookup


def build_benchmark_ngrams(benchmark: DataFrame, window: int) -> Checkpoint:
    """Return each ``item_id``'s distinct n-grams of ``window`` words as ``phrase``. A shorter item is one phrase."""
    if window < 1:
        raise ValueError("a window has at least one word")
    items = benchmark.select(
        F.col("item_id").cast("string"), tokenize("text").alias("words")
    ).filter("size(words) > 0")
    starts = items.selectExpr(
        "*", f"explode(sequence(1, greatest(size(words) - {window - 1}, 1))) AS start"
    )
    ngrams = starts.selectExpr(
        "item_id", f"array_join(slice(words, start, {window}), ' ') AS phrase"
    )
    return checkpoint(ngrams.distinct())


def measure_contamination(
    index: PositionalIndex, benchmark: DataFrame, window: int = 10, slop: int = 2
) -> DataFrame:
    """Measure each indexed document's overlap with ``benchmark`` (``item_id``, ``text``).

    ``n_hit`` counts the words covered by exact n-gram matches, and ``item_ids`` lists the matching items,
    sorted as strings. ``near_item_ids`` lists additional items that match only with words shifted by up to
    ``slop`` positions. These are reported for review and do not mark a document as ``contaminated``.

    Texts are searched in full, and null text is treated as empty. Items with no words match nothing, duplicate
    items count once, and items with a null id contribute to ``n_hit`` but are not listed. Null and duplicate
    document ids are handled by ``deduplicate_by_doc_id``, and other columns are ignored. If the benchmark is
    empty, no document is contaminated.
    """
    ngrams = build_benchmark_ngrams(benchmark, window)
    matches = checkpoint(index.search(ngrams.frame, slop)).frame

    exact_matches = matches.filter("distance = 0")
    matched_positions = exact_matches.selectExpr(
        "doc_id", "explode(sequence(start, start + n_terms - 1)) AS word"
    )
    hit_counts = matched_positions.groupBy("doc_id").agg(
        F.count_distinct("word").alias("n_hit")
    )
    matched_items = (
        join_lookup(matches, ngrams, ["phrase"])
        .groupBy("doc_id")
        .agg(
            F.expr("collect_set(if(distance = 0, item_id, NULL)) AS exact"),
            F.collect_set("item_id").alias("near"),
        )
    )
    return (
        index.lengths()
        .join(hit_counts, "doc_id", "left")
        .join(matched_items, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "n_words",
            "coalesce(n_hit, 0) AS n_hit",
            "sort_array(coalesce(exact, array())) AS item_ids",
            "sort_array(coalesce(array_except(near, exact), array())) AS near_item_ids",
            "n_hit IS NOT NULL AS contaminated",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Apply ``deduplicate_by_doc_id`` and drop rows that ``measure_contamination`` would flag, keeping all columns."""
    index = PositionalIndex.build(docs)
    matches = index.search(build_benchmark_ngrams(benchmark, window).frame)
    return without(index.docs, checkpoint(matches.select("doc_id").distinct()))
