"""Check on synthetic towns that routing produces no unnecessary intermediate data."""

import pytest

from rideshed import StudyData
from rideshed.analysis import isochrones, itineraries, network
from rideshed.operators import zones
from rideshed.operators.router import Router
from rideshed.operators.targets import Targets
from rideshed.settings import PEAK_DEPARTURE, DEFAULT_ROUTING, Period
from tests.support import towns
from tests.support.compare import assert_rows_equal


@pytest.fixture(scope="module")
def line(spark, tmp_path_factory) -> StudyData:
    """Build a town where a bus leaves Far every five minutes, reaching Near in six and the centre in eight.

    The centre is also a one-minute walk from Near.
    """
    departures = range(6 * 3600, 10 * 3600, 300)
    folder = towns.write_town(
        tmp_path_factory.mktemp("line"),
        nodes=[("F", 0, 0), ("N", 3000, 0), ("C", 3075, 0)],
        walk_edges=[("N", "C", 75)],
        trips=[(f"T{dep_s}", "R", "WEEK", 0, 3, None) for dep_s in departures],
        stop_times=[
            (
                f"T{dep_s}",
                towns.format_gtfs_time(dep_s + offset_s),
                towns.format_gtfs_time(dep_s + offset_s),
                stop,
                offset_s,
            )
            for dep_s in departures
            for stop, offset_s in (("F", 0), ("N", 360), ("C", 480))
        ],
        calendar=towns.CALENDAR[:1],
        origins=[(1, "Far", 0, 0), (2, "Near", 3000, 0)],
        destinations=[("C", "Centre", 3075, 0)],
    )
    return StudyData(spark, folder)


@pytest.fixture(scope="module")
def at_eight(line) -> Router:
    return Router.prepare(
        line.origins,
        line.destinations,
        line.network,
        Period(PEAK_DEPARTURE),
        DEFAULT_ROUTING,
    )


def test_router_builds_zones_without_coarsening_footpaths(
    line, checkpoints, monkeypatch
):
    monkeypatch.setattr(zones, "WHOLE_NETWORK_BYTES", 0)
    journeys = itineraries.journey_itineraries(
        line.origins, line.destinations, line.network
    )
    assert_rows_equal(
        journeys.select("meshblock_id", "total_minutes", "n_rides"),
        [("Far", 7.0, 1), ("Near", 1.0, 0)],
    )
    checkpoint_columns = [table.frame.columns for table in checkpoints]
    assert ["node_id", "place"] in checkpoint_columns and [
        "cell",
        "around",
    ] not in checkpoint_columns


def test_only_earliest_trip_is_traced(at_eight):
    journeys = (
        at_eight.search_centres(trace=True)
        .by_vehicle(at_eight.meshblock_nodes)
        .filter("meshblock_id = 'Far'")
    )
    assert_rows_equal(
        journeys.select("leave_s", "arrive_s", "rides.trip_id"),
        [(28_800, 29_220, ["T28800"])],
    )


def test_only_earliest_arrival_is_kept_per_departure(at_eight):
    journeys = at_eight.search_centres(max_rides=3).from_first_departure(
        at_eight.meshblock_nodes
    )
    assert_rows_equal(
        journeys.filter("meshblock_id = 'Far'").select("travel_s", "n_rides"),
        [(420, 1)],
    )


def test_isochrone_components_connect_grid_rows_instead_of_cells(spark, checkpoints):
    grid = spark.range(400).selectExpr(
        "'C' AS centre_name", "id % 20 AS grid_x", "id DIV 20 AS grid_y", "5 min_time"
    )
    outline = "POLYGON ((0 0, 10000 0, 10000 10000, 0 10000, 0 0))"
    assert_rows_equal(
        isochrones.isochrone_outlines(grid, bands=[10]),
        [("C", 10, 400, 100.0, outline)],
    )
    assert (
        max(
            table.rows for table in checkpoints if table.frame.columns == ["src", "dst"]
        )
        == 19
    )


def test_access_egress_walks_avoid_coarsening_and_rescanning_stop_times(
    line, checkpoints, monkeypatch
):
    monkeypatch.setattr(zones, "WHOLE_NETWORK_BYTES", 0)
    walks = network.access_egress_walks(line.origins, line.destinations, line.network)
    access = [
        ("access", "Far", "F", 0),
        ("access", "Near", "N", 0),
        ("access", "Near", "C", 60),
    ]
    assert_rows_equal(
        walks, [*access, ("egress", "Centre", "N", 60), ("egress", "Centre", "C", 0)]
    )
    assert not any("stop_times" in file for file in walks.inputFiles())
    assert not any("around" in table.frame.columns for table in checkpoints)


def test_rides_slower_than_walking_are_pruned_within_task(at_eight):
    connections = at_eight.search(
        Targets.group(at_eight.centre_stops, [], everywhere=True)
    )
    assert_rows_equal(
        connections.by_vehicle(at_eight.meshblock_nodes)
        .select("meshblock_id")
        .distinct(),
        [("Far",)],
    )
    assert_rows_equal(
        connections.on_foot(at_eight.meshblock_nodes).select("meshblock_id", "walk_s"),
        [("Near", 60)],
    )
