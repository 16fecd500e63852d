"""Check that a study's largest tables are not shuffled unnecessarily."""

import re
from contextlib import redirect_stdout
from datetime import date, datetime
from io import StringIO

from rideshed import StudyData, service_area
from rideshed.operators import journeys, transit_graph
from rideshed.operators.spells import compute_fastest_intervals
from rideshed.operators.timetable import get_stop_events_for_period, get_stop_events
from rideshed.queries.catalog import QUERIES
from rideshed.settings import MORNING_PEAK, DEFAULT_ROUTING
from tests.support.compare import assert_rows_equal, create_df

MATRIX_SCHEMA = "meshblock_id string, centre_name string, time_of_day timestamp_ntz, total_minutes double"


def plan_of(frame) -> str:
    with redirect_stdout(StringIO()) as plan:
        frame.explain()
    return plan.getvalue()


def test_only_repeated_meshblocks_are_deduplicated_per_departure(
    spark, six_stop_folder
):
    data = StudyData(spark, six_stop_folder)
    departure = datetime(2019, 11, 4, 8)
    rows = [
        ("M1", "Alpha", departure, 20.0),
        ("M1", "Alpha", departure, 10.0),
        ("M2", "Alpha", departure, 15.0),
    ]
    matrix = create_df(spark, MATRIX_SCHEMA, rows)
    repeated = create_df(spark, "meshblock_id string", [("M1",)])
    areas = service_area(matrix, data.centres, data.scenarios, repeated=repeated)
    assert_rows_equal(
        areas.select("meshblock_id", "n", "max_time").distinct(),
        [("M1", 1, 10.0), ("M2", 1, 15.0)],
    )
    assert_rows_equal(areas, service_area(matrix, data.centres, data.scenarios))


def test_compute_fastest_intervals_uses_one_shuffle(spark):
    rides = spark.range(9).selectExpr(
        "id % 2 AS place", "25200 + id AS leave_s", "25900L AS arrive_s", "0 AS rank"
    )
    walks = spark.range(9).selectExpr(
        "id % 2 AS place", "900 + id AS walk_s", "0 AS rank"
    )
    assert (
        plan_of(
            compute_fastest_intervals(rides, walks, ["place"], MORNING_PEAK, 1800)
        ).count("Exchange")
        == 1
    )


def test_route_criticality_does_not_recompute_detours(spark, six_stop_folder):
    plan = plan_of(QUERIES["route_criticality"](spark, six_stop_folder))
    assert "at_s" not in plan and "MapInArrow" not in plan


def test_reconciliation_does_not_explode_routed_matrix(spark, six_stop_folder):
    plan = plan_of(QUERIES["solver_reconciliation"](spark, six_stop_folder))
    assert not re.search(r"Generate explode\(sequence.*\[slot#", plan)


def test_stop_events_outside_window_are_filtered_before_shuffle(
    spark, six_stop_folder, nothing_is_small
):
    stop_events = get_stop_events(
        StudyData(spark, six_stop_folder).feed, date(2019, 11, 4), 28800, 29400
    )
    assert re.search(r"Filter .*pmod.*\n.*FileScan", plan_of(stop_events))
    assert_rows_equal(
        stop_events.select("trip_id", "stop_id"), [("T5", "S1"), ("T5", "S2")]
    )


def test_transfer_walks_plan_has_no_join(spark, six_stop_folder):
    assert "Join" not in plan_of(QUERIES["transfer_walks"](spark, six_stop_folder))


def test_indexing_large_timetable_shuffles_only_for_join(
    messy, nothing_is_small, monkeypatch
):
    monkeypatch.setattr(transit_graph, "checkpoint_as_table", plan_of)
    plan = transit_graph.index_stop_events(
        get_stop_events_for_period(messy.feed, MORNING_PEAK, DEFAULT_ROUTING)
    )
    assert plan.count("Exchange hashpartitioning") == 2


def test_walk_tracing_reuses_search_zones(spark, six_stop_folder, checkpoints):
    QUERIES["segment_loads"](spark, six_stop_folder)
    assert [table.frame.columns for table in checkpoints].count(
        ["node_id", "zone"]
    ) == 1


def test_points_timetable_and_zones_are_reused_across_walking_speeds(
    spark, six_stop_folder, checkpoints
):
    QUERIES["travel_mode_times"](spark, six_stop_folder)
    checkpoint_columns = [table.frame.columns for table in checkpoints]
    assert checkpoint_columns.count(["node_id", "zone"]) == 1
    assert [
        sum(name in columns for columns in checkpoint_columns)
        for name in ("distance_m", "hop_s")
    ] == [1, 1]


def test_walks_to_all_nodes_skip_node_join(spark, six_stop_folder, monkeypatch):
    original_checkpoint = journeys.checkpoint_as_table
    plans = []
    monkeypatch.setattr(
        journeys,
        "checkpoint_as_table",
        lambda walks: plans.append(plan_of(walks)) or original_checkpoint(walks),
    )
    QUERIES["isochrone_grid"](spark, six_stop_folder)
    assert ["Join" in plan for plan in plans] == [False]
