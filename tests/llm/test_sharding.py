"""Tests for shard assignment using histogram sort."""

import random
from itertools import accumulate, groupby

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rideshed.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import (
    generate_edge_case_texts,
    documents,
    get_physical_plan,
    generate_text,
)
from tests.support.compare import assert_rows_equal, collect_rows


def collect_by_shard(sharded, *columns) -> list[list[tuple]]:
    """Return each shard's rows in slot order, asserting that slots are contiguous from zero."""
    rows = sorted(
        collect_rows(sharded.select("shard", "slot", *columns)), key=lambda row: row[:2]
    )
    shards = [list(shard) for _, shard in groupby(rows, key=lambda row: row[0])]
    assert all([row[1] for row in shard] == list(range(len(shard))) for shard in shards)
    return [[row[2:] for row in shard] for shard in shards]


def test_boundaries_are_within_tolerance_with_many_duplicate_texts(spark):
    rng = random.Random(1)
    docs = documents(
        spark,
        [
            (n, generate_text(rng, rng.randint(1, 20)) if n % 3 else "é" * 40)
            for n in range(6000)
        ],
    )
    sharded = assign_shards(docs, 7, task_bytes=10_000)
    shards = collect_by_shard(sharded, "doc_id", "size")
    assert sorted(doc_id for shard in shards for doc_id, _ in shard) == list(
        range(6000)
    )

    cumulative_sizes = list(
        accumulate(sum(size for _, size in shard) for shard in shards)
    )
    target_size = cumulative_sizes[-1] / 7
    assert all(
        abs(total - n * target_size) <= 0.002 * target_size
        for n, total in enumerate(cumulative_sizes, start=1)
    )
    plan = get_physical_plan(sharded)
    assert plan.count("Exchange") == 1 and "Python" not in plan


def test_clustered_keys_are_sorted_across_shards(spark):
    ids = [None, -(2**63) + 1, *range(0, 997), 2**63 - 1]
    sharded = assign_shards(
        documents(spark, [(n, "x") for n in reversed(ids)]),
        4,
        F.col("doc_id"),
        tolerance=0,
    )
    shards = collect_by_shard(sharded, "doc_id")
    assert [doc_id for shard in shards for doc_id, in shard] == ids and list(
        map(len, shards)
    ) == [250] * 4


@pytest.mark.parametrize("doc_id", [None, 7])
def test_splits_duplicate_rows_exceeding_shard_size(spark, doc_id):
    rows = [(n, f"{n:04}") if n % 3 else (doc_id, "same") for n in range(1200)]
    shards = collect_by_shard(
        assign_shards(documents(spark, rows), 12, tolerance=0), "doc_id", "text"
    )
    assert list(map(len, shards)) == [100] * 12
    assert_rows_equal([row for shard in shards for row in shard], rows)


def test_skewed_keys_stay_ordered_across_shards(spark):
    sort_key = F.expr(
        "CASE WHEN doc_id < 300 THEN NULL WHEN doc_id BETWEEN 350 AND 799 THEN 350 ELSE doc_id END"
    )
    docs = documents(spark, [(n, "x") for n in reversed(range(1000))])
    shards = collect_by_shard(
        assign_shards(docs, 8, sort_key, tolerance=0, task_bytes=600), "doc_id"
    )
    assert [doc_id for shard in shards for doc_id, in shard] == list(range(1000))
    assert list(map(len, shards)) == [125] * 8


def test_edge_case_rows_round_trip_through_parquet(spark, tmp_path):
    rows = [
        *enumerate(generate_edge_case_texts(random.Random(2))),
        (None, None),
        (5, "one"),
        (5, "one"),
    ]
    write_shards(assign_shards(documents(spark, rows), 24), str(tmp_path / "shards"))
    written_rows = pq.read_table(tmp_path / "shards").to_pylist()
    expected = [
        (*row, len((row[1] or "").encode()) + 8, "extra", "extra") for row in rows
    ]
    assert_rows_equal(
        [
            tuple(row[name] for name in ("doc_id", "text", "size", "key", "a.b"))
            for row in written_rows
        ],
        expected,
    )
    for _, shard in groupby(written_rows, key=lambda row: row["shard"]):
        slots = [row["slot"] for row in shard]
        assert slots == list(range(len(slots)))


def test_handles_empty_input(spark):
    assert assign_shards(documents(spark, []), 24).isEmpty()
