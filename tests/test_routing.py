"""Compare the router's results with an exhaustive reference search."""

from collections import Counter
from itertools import pairwise

import pytest

from rideshed import travel_mode
from rideshed.analysis.travel_times import travel_mode_times
from rideshed.execution import BROADCAST_LIMIT_SETTING
from rideshed.operators import journeys
from rideshed.queries import routing
from rideshed.queries.catalog import QUERIES
from tests.support import expected_routing
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.exhaustive import EIGHT_O_CLOCK, RoutingRules, min_by_key
from tests.support.parallel import run_selected_cases

QUERIES_WITH_REFERENCE = [name for name in QUERIES if hasattr(expected_routing, name)]


@pytest.fixture(scope="module")
def routed(request, spark, messy_folder):
    return run_selected_cases(
        request, lambda name: collect_rows(QUERIES[name](spark, messy_folder))
    )


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE)
def test_query_matches_exhaustive_search(routed, exhaustive, name):
    expected = list(getattr(expected_routing, name)(exhaustive))
    assert expected
    assert_rows_equal(routed[name].result(), expected)


@pytest.fixture(scope="module")
def routed_through_shuffles(request, spark, messy_folder):
    session = spark.newSession()
    for setting in (BROADCAST_LIMIT_SETTING, "spark.sql.autoBroadcastJoinThreshold"):
        session.conf.set(setting, "-1")
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return run_selected_cases(
        request, lambda name: collect_rows(QUERIES[name](session, messy_folder))
    )


@pytest.mark.slow
@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE)
def test_query_matches_exhaustive_search_with_broadcast_disabled(
    routed_through_shuffles, exhaustive, name
):
    assert_rows_equal(
        routed_through_shuffles[name].result(),
        getattr(expected_routing, name)(exhaustive),
    )


def test_unknown_travel_mode_is_rejected(messy):
    with pytest.raises(ValueError, match="unknown travel mode 'teleport'"):
        travel_mode_times(
            messy.origins, messy.destinations, messy.network, ["transit", "teleport"]
        )


def test_approx_stop_reach_is_within_tolerance_and_exact_for_zero(
    spark, messy_folder, exhaustive
):
    estimates = dict(collect_rows(routing.approx_stop_reach(spark, messy_folder)))
    assert estimates.keys() == exhaustive.stops
    for stop, estimate in estimates.items():
        exact = len(
            expected_routing.meshblocks_reached(
                exhaustive, stop, RoutingRules(cutoff_s=2700)
            )
        )
        assert abs(estimate - exact) <= (max(0.1 * exact, 2) if exact else 0)


@pytest.fixture(scope="module")
def itineraries(spark, messy_folder):
    return routing.journey_itineraries(spark, messy_folder).collect()


def test_itineraries_are_fastest_with_fewest_rides(itineraries, exhaustive):
    best = min_by_key(
        ((origin["meshblock_id"], stop["centrename"]), (seconds / 60, n_rides))
        for origin, stop, seconds, n_rides in exhaustive.journeys(EIGHT_O_CLOCK)
    )
    assert_rows_equal(
        [row[:4] for row in itineraries],
        [(*od_pair, *metrics) for od_pair, metrics in best.items()],
    )


def test_itineraries_are_feasible(itineraries, exhaustive):
    scheduled_rides = {
        (ride.trip_id, ride.from_stop, ride.to_stop, ride.dep_s, ride.arr_s)
        for ride in exhaustive.all_rides
    }
    for meshblock, centre, minutes, n_rides, legs in itineraries:
        origin_nodes = {
            origin["node"]
            for origin in exhaustive.homes
            if origin["meshblock_id"] == meshblock
        }
        destination_nodes = {
            stop["node"]
            for stop in exhaustive.centre_stops
            if stop["centrename"] == centre
        }
        if not legs:
            assert minutes == 0 and origin_nodes & destination_nodes
            continue
        assert legs[0].from_node in origin_nodes and legs[0].dep_s >= EIGHT_O_CLOCK
        assert (
            legs[-1].to_node in destination_nodes
            and (legs[-1].arr_s - EIGHT_O_CLOCK) / 60 == minutes
        )
        assert all(
            prev.to_node == curr.from_node and prev.arr_s <= curr.dep_s
            for prev, curr in pairwise(legs)
        )
        assert sum(tuple(leg) in scheduled_rides for leg in legs) == n_rides
        assert not origin_nodes & destination_nodes
        for leg in (leg for leg in legs if leg.trip_id is None):
            walk_arrivals = exhaustive.search(
                leg.from_node, leg.dep_s, RoutingRules(on_foot=True)
            )
            assert walk_arrivals[leg.to_node][0][0] == leg.arr_s


def test_breakdown_sums_to_travel_time_to_nearest_centre(spark, six_stop_folder):
    # Departing at 08:00, M1 boards immediately and rides 28 minutes. M2 walks 2 minutes, waits 8 and rides 18.
    expected = [("North", 10, 0, 0, 28, 1), ("South", 30, 2, 8, 18, 1)]
    assert_rows_equal(routing.journey_time_breakdown(spark, six_stop_folder), expected)


def test_segment_loads_conserve_flow_on_valid_segments(
    spark, messy_folder, itineraries, exhaustive
):
    loads = routing.segment_loads(spark, messy_folder).collect()
    nearest_centres = min_by_key(
        (row.meshblock_id, (row.total_minutes, row.centre_name)) for row in itineraries
    )
    flow_balance = Counter()
    for row in (row for row in itineraries if row.legs):
        dwellings = exhaustive.dwellings({row.meshblock_id})
        nearest_dwellings = (
            dwellings if nearest_centres[row.meshblock_id][1] == row.centre_name else 0
        )
        for measure, weight in (
            ("n_journeys", 1),
            ("dwellings", dwellings),
            ("nearest_dwellings", nearest_dwellings),
        ):
            flow_balance[measure, row.legs[0].from_node] += weight
            flow_balance[measure, row.legs[-1].to_node] -= weight
    for load in loads:
        for measure in ("n_journeys", "dwellings", "nearest_dwellings"):
            flow_balance[measure, load.from_node] -= load[measure]
            flow_balance[measure, load.to_node] += load[measure]
    assert set(flow_balance.values()) == {0}

    routes = {trip["trip_id"]: trip["route_id"] for trip in exhaustive.table("trips")}
    stop_events = sorted(
        {
            (row["trip_id"], row["stop_sequence"], row["stop_id"])
            for row in exhaustive.table("stop_times")
        }
    )
    segments = {
        ("ride", routes.get(prev[0]), prev[2], curr[2])
        for prev, curr in pairwise(stop_events)
        if prev[0] == curr[0]
    }
    segments |= {
        ("walk", None, node, neighbour)
        for node, edges in exhaustive.edges(1.25).items()
        for neighbour, _ in edges
    }
    assert {load[:4] for load in loads} <= segments
    assert {load.kind for load in loads} == {"ride", "walk"}
