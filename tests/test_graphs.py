"""Tests for components and shortest paths on worst-case graphs: long chains, hubs and zero-length cycles."""

import random
from itertools import pairwise

import pytest

from rideshed.operators import walking
from rideshed.operators.components import (
    connected_components,
    assign_component_ids,
    strong_components,
)
from rideshed.queries import network
from tests.support import towns
from tests.support.compare import assert_matches_sql, assert_rows_equal, create_df
from tests.support.exhaustive import transitive_closure

EDGES_SCHEMA = "src string, dst string"
TIMED_EDGES_SCHEMA = "from_node string, to_node string, walk_s long"


def named(spark, labels, vertices):
    return assign_component_ids(
        create_df(spark, "name string", [(vertex,) for vertex in vertices]),
        "name",
        labels,
    )


def test_connected_components_over_multiple_passes(spark):
    rng = random.Random(1)
    edges = list(pairwise(f"chain {n}" for n in rng.sample(range(700), 700)))
    edges += [("hub", f"spoke {n}") for n in range(500)] + [("loop", "loop")]
    edges += [(str(rng.randrange(300)), str(rng.randrange(300))) for _ in range(170)]
    components = transitive_closure(edges + [edge[::-1] for edge in edges])
    labels = connected_components(
        create_df(spark, EDGES_SCHEMA, edges), edges_per_task=100
    )
    assert_rows_equal(
        named(spark, labels, components),
        [
            (vertex, min(members), len(members))
            for vertex, members in components.items()
        ],
    )


@pytest.mark.parametrize("edges_per_task", [10, 10_000])
def test_strong_components(spark, edges_per_task):
    rng = random.Random(2)
    edges = [(str(rng.randrange(60)), str(rng.randrange(60))) for _ in range(75)]
    edges += [*pairwise("abcda"), *pairwise("defge"), *pairwise("ghih"), ("i", "0")]
    closure = transitive_closure(edges)
    components = {
        vertex: {other for other in reachable if vertex in closure[other]}
        for vertex, reachable in closure.items()
    }
    labels = strong_components(create_df(spark, EDGES_SCHEMA, edges), edges_per_task)
    assert_rows_equal(
        named(spark, labels, components),
        [
            (vertex, min(members), len(members))
            for vertex, members in components.items()
        ],
    )


def test_transit_components_match_sql_with_invalid_stop_times(spark, tmp_path):
    # Generate out-of-order and missing times, on few enough trips that many components remain.
    rng = random.Random(3)
    gtfs_times = [
        None,
        *(
            towns.format_gtfs_time(seconds)
            for seconds in (0, 1, 2, 3, 4095, 4096, 172_799)
        ),
    ]
    stop_times = [
        (
            f"T{trip}",
            *rng.choices(gtfs_times, k=2),
            str(rng.randrange(70)),
            stop_sequence,
        )
        for trip in range(10)
        for stop_sequence in range(12)
    ]
    trips = [(f"T{trip}", "R", "WEEK", 0, 3, None) for trip in range(10)]
    folder = towns.write_town(
        tmp_path, trips=trips, stop_times=stop_times, calendar=towns.CALENDAR
    )
    components = network.transit_components(spark, folder)
    assert_matches_sql(components, network.TRANSIT_COMPONENTS_SQL, folder)
    assert (
        10 < components.select("component_id").distinct().count() < components.count()
    )


def test_find_nearest_sources_reaches_end_of_long_chain(spark, monkeypatch):
    monkeypatch.setattr(walking, "PASSES_WITHOUT_SHORTCUTS", 1)
    edges = [
        (str(src), str(dst), 7)
        for pair in pairwise(range(3000))
        for src, dst in (pair, pair[::-1])
    ]
    sources = create_df(
        spark, "source string, node string", [("west", "0"), ("east", "1000")]
    )
    nearest = walking.find_nearest_sources(
        sources, walking.index_footpaths(create_df(spark, TIMED_EDGES_SCHEMA, edges))
    )
    expected = (
        min((7 * node, "west"), (7 * abs(node - 1000), "east")) for node in range(3000)
    )
    assert_rows_equal(
        nearest,
        [
            (source, str(node), seconds)
            for node, (seconds, source) in enumerate(expected)
        ],
    )


def test_each_pass_stores_only_improved_labels(spark, monkeypatch):
    updates = []
    original_improvements = walking._improvements
    monkeypatch.setattr(
        walking,
        "_improvements",
        lambda *args: updates.append(original_improvements(*args)) or updates[-1],
    )
    monkeypatch.setattr(walking, "FEW_LABELS", 1)
    # The spokes get their final labels in the first pass. The hub also labels node 12, which is relabelled in the third.
    edges = [("hub", f"spoke {n}", 5) for n in range(200)] + [("hub", "12", 50)]
    edges += [(str(n), str(n + 1), 1) for n in range(12)]
    sources = create_df(spark, "source string, node string", [("a", "hub"), ("b", "0")])
    nearest = walking.find_nearest_sources(
        sources, walking.index_footpaths(create_df(spark, TIMED_EDGES_SCHEMA, edges))
    )
    spokes = [("a", f"spoke {n}", 5) for n in range(200)]
    assert_rows_equal(
        nearest, [("a", "hub", 0), *spokes, *(("b", str(n), n) for n in range(13))]
    )
    assert [labels.rows for labels in updates] == [206, 5, 2]


def test_expand_walks_to_edges_handles_zero_length_cycles(spark):
    edges = [
        ("a", "b", 0),
        ("b", "a", 0),
        ("b", "z", 5),
        ("a", "z", 9),
        *((*pair, 1) for pair in pairwise("z1234567")),
    ]
    walks = create_df(
        spark, "from_node string, to_node string, load int", [("a", "7", 3)]
    )
    actual = walking.expand_walks_to_edges(
        walks, create_df(spark, TIMED_EDGES_SCHEMA, edges), limit=12
    )
    assert_rows_equal(actual, [(3, *edge) for edge in pairwise("abz1234567")])
