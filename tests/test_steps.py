"""Check the network tables and stage 1 steps against hand-computed results for the synthetic six-stop town."""

import pytest

from rideshed.queries.catalog import QUERIES
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.parallel import run_selected_cases

WALKS = [
    *((f"S{n}", f"S{n}", 0) for n in range(1, 7)),
    ("S2", "S3", 120),
    ("S3", "S2", 120),
]
# Travel minutes between stop pairs on the long line, for its first and second trips (T1, T5).
LONG_LINE = {
    ("S1", "S2"): (10, 10),
    ("S1", "S4"): (25, 28),
    ("S1", "S6"): (27, 28),
    ("S2", "S4"): (15, 18),
    ("S2", "S6"): (17, 18),
    ("S4", "S6"): (2, 0),
}

# Query name -> (columns to compare, expected rows). Trip T4 runs only on Sundays.
CASES = {
    "origin_id_bounds": ("min_oid, max_oid", [(1, 3)]),
    "origin_bucket": (
        "oid, range_start, range_end, origin_bucket",
        [(oid, 1, 1001, 0) for oid in (1, 2, 3)],
    ),
    "map_input_fields": (
        "role, point_id, point_name",
        [("origin", str(n), f"M{n}") for n in (1, 2, 3)]
        + [
            ("destination", "S4", "Alpha"),
            ("destination", "S5", "Beta"),
            ("destination", "S6", "Alpha"),
        ],
    ),
    "select_travel_mode": ("from_node, to_node, walk_s", WALKS[-2:]),
    "walk_times": ("stop_id, node_id, walk_s", WALKS),
    "transfer_walks": ("from_stop, to_stop, walk_s", WALKS),
    "access_egress_walks": (
        "role, place, stop_id, walk_s",
        [
            ("access", "M1", "S1", 0),
            ("access", "M2", "S3", 0),
            ("access", "M2", "S2", 120),
        ]
        + [
            ("egress", "Alpha", "S4", 0),
            ("egress", "Alpha", "S6", 0),
            ("egress", "Beta", "S5", 0),
        ],
    ),
    "walk_catchments": (
        "node_id, centre_name, walk_s",
        [
            *((f"S{n}", None, None) for n in (1, 2, 3)),
            ("S4", "Alpha", 0),
            ("S5", "Beta", 0),
            ("S6", "Alpha", 0),
        ],
    ),
    "walk_components": (
        "node_id, component_id, component_size",
        [
            *((f"S{n}", f"S{n}", 1) for n in (1, 4, 5, 6)),
            ("S2", "S2", 2),
            ("S3", "S2", 2),
        ],
    ),
    "timetable_legs": (
        "trip_id, from_stop, to_stop, (arr_s - dep_s) / 60",
        [
            (trip, *leg, minutes)
            for leg, times in LONG_LINE.items()
            for trip, minutes in zip(("T1", "T5"), times)
        ]
        + [("T2", "S3", "S5", 17), ("T3", "S3", "S5", 7)],
    ),
    "stop_headways": (
        "stop_id, route_id, n_boardings, max_gap_s",
        [
            (stop, route, 1, None)
            for stop in ("S1", "S2", "S4")
            for route in ("RT1", "RT5")
        ]
        + [("S3", "RT2", 1, None), ("S3", "RT3", 1, None)],
    ),
}


@pytest.fixture(scope="module")
def step_results(request, spark, six_stop_folder):
    def run_query(name: str) -> list[tuple]:
        return collect_rows(
            QUERIES[name](spark, six_stop_folder).selectExpr(
                *CASES[name][0].split(", ")
            )
        )

    return run_selected_cases(request, run_query)


@pytest.mark.parametrize("name", CASES)
def test_step_matches_expected_rows(step_results, name):
    assert_rows_equal(step_results[name].result(), CASES[name][1])
