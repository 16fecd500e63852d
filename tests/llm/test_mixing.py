"""Tests for source mixing with weighted fair queueing against a sequential reference implementation."""

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from rideshed.llm.mixing import cycle_weights, plan_mix
from rideshed.llm.running_totals import with_running_total
from tests.llm.corpora import documents
from tests.support.compare import assert_rows_equal, create_df, collect_rows

SOURCE_DOCS_SCHEMA = "doc_id long, text string, source string"
WEIGHTS = {"hot": 2, "tiny": 5, None: 3, "": 1, "unwanted": 0}
RNG = random.Random(1)
SOURCES = (
    ["hot"] * 300
    + ["tiny"] * 5
    + [None] * 150
    + [""] * 60
    + ["unwanted"] * 5
    + ["unlisted"] * 5
)
ROWS = [
    (doc_id, "w\t" * RNG.randint(0, 30) or None, source)
    for doc_id, source in enumerate(SOURCES)
]
TOKEN_COUNTS = {doc_id: len((text or "").split()) for doc_id, text, _ in ROWS}
TOKEN_BUDGET = sum(TOKEN_COUNTS.values())


@pytest.fixture(scope="module")
def mix(spark):
    docs = documents(
        spark, [*ROWS, ROWS[1], (None, "no id", "hot")], SOURCE_DOCS_SCHEMA
    )
    return plan_mix(
        docs, create_df(spark, "source string, weight int", WEIGHTS.items())
    )


@pytest.fixture(scope="module")
def served(spark) -> list[int]:
    doc_epochs = spark.range(len(ROWS)).selectExpr(
        "id", "explode(sequence(0, 2)) AS epoch"
    )
    cumulative_tokens, finish_times = Counter(), []
    for epoch, _, doc_id in sorted(
        collect_rows(
            doc_epochs.select("epoch", F.xxhash64(F.lit(0), "epoch", "id"), "id")
        )
    ):
        if TOKEN_COUNTS[doc_id] and WEIGHTS.get(source := SOURCES[doc_id]):
            cumulative_tokens[source] += TOKEN_COUNTS[doc_id]
            finish_times.append((cumulative_tokens[source] / WEIGHTS[source], doc_id))
    ordered_ids = [doc_id for _, doc_id in sorted(finish_times)]
    return [
        doc_id
        for doc_id, total in zip(
            ordered_ids, accumulate(map(TOKEN_COUNTS.get, ordered_ids))
        )
        if total <= TOKEN_BUDGET
    ]


def test_orders_documents_by_virtual_finish_time(mix, served):
    ordered = mix.documents()
    assert ordered.columns == mix.docs.columns
    assert [row[:3] for row in collect_rows(ordered)] == [
        ROWS[doc_id] for doc_id in served
    ]
    assert_rows_equal(mix.sample(), ordered)


def test_redistributes_budget_of_exhausted_source(mix, served):
    source_tokens = Counter()
    sample_counts = Counter(served)
    for doc_id, source in enumerate(SOURCES):
        source_tokens[source] += TOKEN_COUNTS[doc_id]
    tokens_per_weight = (TOKEN_BUDGET - 3 * source_tokens["tiny"]) / 6
    targets = {
        source: WEIGHTS.get(source, 0) * tokens_per_weight for source in source_tokens
    } | {"tiny": 3 * source_tokens["tiny"]}
    expected = [
        (
            n,
            TOKEN_COUNTS[n],
            source_tokens[s],
            targets[s],
            TOKEN_COUNTS[n] * sample_counts[n],
            sample_counts[n],
            s,
        )
        for n, s in enumerate(SOURCES)
    ]
    assert_rows_equal(mix.report(), expected)
    for source, target in targets.items():
        assert (
            abs(
                sum(
                    TOKEN_COUNTS[doc_id]
                    for doc_id in served
                    if SOURCES[doc_id] == source
                )
                - target
            )
            <= 30
        )


def test_cycle_weights_assigns_in_code_point_order_with_nulls_last(spark):
    docs = documents(
        spark,
        [(1, "", source) for source in (None, "b", "é", "B", "b", "")],
        SOURCE_DOCS_SCHEMA,
    )
    assert_rows_equal(
        cycle_weights(docs, (5, 2, 1)),
        [("", 5), ("B", 2), ("b", 1), ("é", 5), (None, 2)],
    )


def test_running_total_spans_range_partitions_of_skewed_key(spark):
    df = spark.range(200_000).selectExpr(
        "id", "least(id % 9, 3) AS key", "xxhash64(id) % 100 AS value"
    )
    totals = with_running_total(df, "total", "value", ["id"], ["key"])
    diffs = totals.selectExpr(
        "total - sum(value) OVER (PARTITION BY key ORDER BY id) AS gap"
    )
    assert diffs.filter("gap != 0").isEmpty()


def test_handles_empty_input(spark):
    empty_docs = documents(spark, [], SOURCE_DOCS_SCHEMA)
    assert plan_mix(empty_docs, cycle_weights(empty_docs, (5, 2, 1))).report().isEmpty()
