"""Shuffle size tests for the largest steps, using synthetic walks and solver OD lines."""

import pyarrow as pa
import pytest

from rideshed.execution import checkpoint
from rideshed.operators.zones import Zones
from rideshed.sources.schemas import LONG, columns
from rideshed.streaming.jobs import LineLoader
from tests.support.compare import assert_rows_equal
from tests.support.traffic import measure_shuffle_bytes

N_LINES = 240_000


def test_distributing_rows_to_zones_shuffles_few_bytes_per_row(spark):
    def compute_totals(walks, nothing):
        yield pa.record_batch(
            {"total_s": [walks["walk_s"].sum().as_py()], "n_others": [len(nothing)]}
        )

    zones = Zones(
        3,
        checkpoint(
            spark.range(3).selectExpr("string(id) AS node_id", "int(id) AS zone")
        ),
    )
    walks = zones.supply(
        spark.range(100_000).selectExpr(
            "string(id DIV 50) AS node", "id * 7 % 1000 AS walk_s"
        ),
        None,
    )
    totals = zones.run(
        compute_totals,
        columns(total_s=LONG, n_others=LONG),
        walks=walks,
        nothing=walks.filter("walk_s < 0"),
    )
    assert (
        0
        < measure_shuffle_bytes(
            spark, lambda: assert_rows_equal(totals, [(49_950_000, 0)] * 3)
        )
        < 3 * 300_000
    )


@pytest.fixture
def lines(spark):
    """Generate OD lines for 1,000 origins and 120 departure times, with two stops per origin."""
    return spark.range(N_LINES, numPartitions=2).selectExpr(
        "concat('M', id % 1000) AS meshblock_id",
        "concat('Centre ', id % 10) AS centre_name",
        "concat('S', id % 2000) AS stop_id",
        "string(TIMESTAMP_NTZ '2019-11-04 07:00' + id DIV 2000 * INTERVAL 1 MINUTE) AS time_of_day",
        "pmod(hash(id), 1800) / 60D AS total_minutes",
        "id % 1000 AS origin_oid",
        "1L AS batch_id",
        "TIMESTAMP_NTZ '2019-11-11' AS solved_at",
    )


def test_micro_batch_load_shuffles_little_more_than_travel_times(
    spark, lines, tmp_path
):
    loader = LineLoader(spark, str(tmp_path))
    loader.apply_lot(lines.filter("origin_oid < 10"), 0)
    assert (
        0
        < measure_shuffle_bytes(spark, lambda: loader.apply_lot(lines, 1))
        < 12 * N_LINES
    )
    assert loader.read().count() == N_LINES
