"""Tests for zone-partitioned walk search on synthetic streets whose IDs and row order are unrelated to location."""

import random
from itertools import pairwise

import pytest

from rideshed.operators import walking, zones
from tests.support.compare import assert_rows_equal, create_df

N_NODES = 1200
NODE_IDS = random.Random(3).sample([f"n{i}" for i in range(N_NODES)], N_NODES)


@pytest.fixture
def street(spark, monkeypatch):
    """Build a long bidirectional path graph with one-second edges, treated as too large to replicate in full."""
    monkeypatch.setattr(zones, "WHOLE_NETWORK_BYTES", 0)
    edges = sorted(
        (*edge, 1) for pair in pairwise(NODE_IDS) for edge in (pair, pair[::-1])
    )
    return create_df(spark, "from_node string, to_node string, walk_s long", edges)


def test_shortest_walks_are_exact_and_checkpoint_size_is_independent_of_walk_count(
    spark, street, checkpoints
):
    start_nodes = create_df(
        spark, "node_id string", [(node_id,) for node_id in [*NODE_IDS, "island"]]
    )
    nearby_pairs = (
        (i, j)
        for i in range(N_NODES)
        for j in range(max(i - 8, 0), min(i + 9, N_NODES))
    )
    expected = [
        ("island", "island", 0),
        *((NODE_IDS[i], NODE_IDS[j], abs(i - j)) for i, j in nearby_pairs),
    ]
    assert_rows_equal(
        walking.find_shortest_walks(start_nodes, walking.index_footpaths(street), 8),
        expected,
    )
    assert max(table.rows for table in checkpoints) < 3 * N_NODES


def test_walk_paths_can_cross_zone_boundaries(spark, street):
    start_indices = range(0, N_NODES - 4, 3)
    rows = [(NODE_IDS[start], NODE_IDS[start + 4], start) for start in start_indices]
    walks = create_df(
        spark,
        "from_node string, to_node string, load int",
        [*rows, (NODE_IDS[0], NODE_IDS[5], -1)],
    )
    expected = [
        (start, *edge)
        for start in start_indices
        for edge in pairwise(NODE_IDS[start : start + 5])
    ]
    assert_rows_equal(walking.expand_walks_to_edges(walks, street, limit=4), expected)


def test_zone_partitioning_cuts_few_edges(spark, street):
    start_nodes = create_df(
        spark, "node_id string", [(node_id,) for node_id in NODE_IDS]
    )
    partitioning = zones.Zones.around(start_nodes, walking.index_footpaths(street))
    zone_by_node = dict(partitioning.members.frame.collect())
    assert (
        sum(zone_by_node[src] != zone_by_node[dst] for src, dst in pairwise(NODE_IDS))
        < 3.5 * partitioning.count
    )


def test_long_reachability_search_does_not_checkpoint_all_labels_every_iteration(
    spark, street, checkpoints
):
    start_nodes = create_df(spark, "node_id string, zone int", [(NODE_IDS[0], 0)])
    reachable_nodes = walking.find_reachable_nodes(
        start_nodes, walking.index_footpaths(street), 39
    )
    assert_rows_equal(
        reachable_nodes.frame, [(0, NODE_IDS[i], 39 - i) for i in range(40)]
    )
    assert (
        sum(table.rows for table in checkpoints if "state" in table.frame.columns)
        < 2 * 40
    )


def test_trail_shortcuts_do_not_copy_rest_of_network(
    spark, checkpoints, nothing_is_small, monkeypatch
):
    monkeypatch.setattr(walking, "PASSES_WITHOUT_SHORTCUTS", 1)
    town_edges = [
        (f"t{i}", f"t{(i + offset) % 200}", 1)
        for i in range(200)
        for offset in (1, 2, 3)
    ]
    trail_edges = [(*edge, 1) for edge in pairwise(NODE_IDS[:30])]
    edges = create_df(
        spark, "from_node string, to_node string, walk_s long", town_edges + trail_edges
    )
    sources = create_df(spark, "source string, node string", [("Hut", NODE_IDS[0])])
    nearest = walking.find_nearest_sources(sources, walking.index_footpaths(edges))
    assert_rows_equal(
        nearest, [("Hut", node_id, i) for i, node_id in enumerate(NODE_IDS[:30])]
    )
    assert sum(table.rows >= 200 for table in checkpoints) == 1


@pytest.mark.parametrize("n_unplaced", [4, N_NODES // 2])
def test_zones_fall_back_to_footpaths_only_when_many_nodes_lack_coordinates(
    spark, street, checkpoints, n_unplaced
):
    positions = [
        (node_id, 100.0 * i - 50_000, -7.0) for i, node_id in enumerate(NODE_IDS)
    ][n_unplaced:]
    nodes = create_df(
        spark,
        "node_id string, x double, y double",
        [*positions, positions[9], (NODE_IDS[0], None, 0.0)],
    )
    start_nodes = create_df(
        spark, "node_id string", [(node_id,) for node_id in NODE_IDS]
    )
    partitioning = zones.Zones.around(
        start_nodes, walking.index_footpaths(street), nodes
    )
    zone_by_node = dict(partitioning.members.frame.collect())
    assert partitioning.members.rows == N_NODES and set(zone_by_node.values()) <= set(
        range(partitioning.count)
    )
    assert (
        sum(zone_by_node[src] != zone_by_node[dst] for src, dst in pairwise(NODE_IDS))
        < 3.5 * partitioning.count
    )
    assert any("around" in table.frame.columns for table in checkpoints) == (
        n_unplaced > 4
    )
