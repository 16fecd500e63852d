"""Multi-source shortest paths on the walking network.

Iterative joins with the footpaths find each node's nearest source, and the nodes reachable from each of the
``zones``. Walks from individual start nodes are far more numerous, and are computed in per-zone tasks.

A label ``(source, node, state)`` records that a node is reachable from a source. ``state`` is twice
the cost, plus 1 while the label is *open*, that is, its node's outgoing edges have not been
relaxed yet. A plain ``min`` then keeps the cheaper of two labels and, at equal cost, the closed
one, which guarantees termination on zero-length cycles.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager, nullcontext
from dataclasses import replace
from functools import partial
from itertools import repeat

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rideshed.execution import (
    Checkpoint,
    checkpoint,
    checkpoint_as_table,
    spread,
    get_task_count,
    union_all,
)
from rideshed.functions.numbers import is_finite
from rideshed.operators import zone_walks
from rideshed.operators.lookups import join_lookup
from rideshed.operators.zones import Zones, can_broadcast
from rideshed.settings import Routing
from rideshed.sources.schemas import LONG, TEXT, columns

STEPS_PER_CHECKPOINT = 5
PASSES_WITHOUT_SHORTCUTS = 16
OPEN_LABELS_PER_TASK = 20_000
KNOWN_LABELS_PER_TASK = 500_000
KNOWN_PER_OPEN_LABEL = 100
NODES_PER_TASK = 250_000
FEW_LABELS = 1_000_000
NO_LIMIT = 2**60
SLIVERS_PER_SECOND = 2**20
N_OPEN = "count_if(state % 2 = 1)"


def filter_open_edges(walk_edges: DataFrame) -> DataFrame:
    """Return the walkable edges: those with a finite, non-negative length."""
    return walk_edges.filter(is_finite("length_m")).filter("length_m >= 0")


def compute_edge_walk_times(walk_edges: DataFrame, walk_mps: float) -> DataFrame:
    """Return open edges with ``walk_s``, their walk time at ``walk_mps`` rounded up to whole seconds."""
    return filter_open_edges(walk_edges).selectExpr(
        "from_node", "to_node", f"ceil(length_m / {walk_mps}D) AS walk_s"
    )


def index_footpaths(
    edges: DataFrame, limit: int = NO_LIMIT, backward: bool = False
) -> Checkpoint:
    """Build adjacency lists from edges weighted by walk time; ``backward`` reverses the edges.

    Each row lists the ``steps`` out of one ``tail``. Each leads to a ``head`` and adds ``step`` to a label's state.
    """
    tail, head = ("to_node", "from_node") if backward else ("from_node", "to_node")
    usable = edges.filter(f"walk_s <= {limit} AND from_node != to_node")
    return _build_adjacency_lists(
        usable.selectExpr(f"{tail} AS tail", f"{head} AS head", "2L * walk_s AS step")
    )


def build_footpath_index(
    walk_edges: DataFrame, routing: Routing, backward: bool = False
) -> Checkpoint:
    """Index the footpaths at the walking speed of ``routing``, dropping those that exceed its cutoff."""
    return index_footpaths(
        compute_edge_walk_times(walk_edges, routing.mode.walk_mps),
        routing.cutoff_s,
        backward,
    )


def build_walking_zones(
    starts: DataFrame, footpaths: Checkpoint, limit: int, nodes: DataFrame | None = None
) -> Zones:
    """Build zones for walks within the limit from each ``node_id`` of ``starts``.

    The zones are also valid at lower walking speeds. The coordinates in ``nodes`` make them cheaper to build.
    """
    zones = Zones.around(starts, footpaths, nodes)
    if can_broadcast(footpaths):
        return zones
    return replace(
        zones, on_foot=find_reachable_nodes(zones.members.frame, footpaths, limit)
    )


def find_shortest_walks(
    starts: DataFrame | Zones,
    footpaths: Checkpoint,
    limit: int,
    end_nodes: DataFrame | None = None,
) -> DataFrame:
    """Return ``walk_s`` from each ``source`` (a ``node_id`` of ``starts``) to every ``node`` within the limit.

    With ``end_nodes``, only the walks to their ``node_id`` values are returned.
    """
    zones = (
        starts
        if isinstance(starts, Zones)
        else build_walking_zones(starts, footpaths, limit)
    )
    reachable = zones.on_foot
    tables = {
        "starts": zones.members.frame,
        "footpaths": zones.supply(footpaths.frame.toDF("node", "steps"), reachable),
    }
    if end_nodes is not None:
        tables["ends"] = zones.supply(
            end_nodes.selectExpr("node_id AS node").distinct(), reachable
        )
    return zones.run(
        partial(zone_walks.walk_times, limit),
        columns(source=TEXT, node=TEXT, walk_s=LONG),
        **tables,
    )


def find_reachable_nodes(
    starts: DataFrame, footpaths: Checkpoint, limit: int
) -> Checkpoint:
    """Return every ``node`` within the limit of each ``zone`` of ``starts``, with the remaining time ``spare_s``.

    Each pass expands the open labels several steps and checkpoints the improved ones, until none is open.
    Zones are few and large, so the work is partitioned by node, and the footpaths are shuffled only once.
    """

    def partition_by_node(labels: DataFrame) -> DataFrame:
        return spread(labels, ["node"], footpaths.rows, NODES_PER_TASK)

    deltas = [_init_labels(starts.selectExpr("zone AS source", "node_id AS node"))]
    with _partition_by_tail(footpaths) as partitioned:
        networks = _iter_footpaths_with_shortcuts(partitioned, limit)
        while n_open := deltas[-1].metrics["n_open"]:
            candidates, network = (
                deltas[-1].frame.filter("state % 2 = 1"),
                next(networks).frame,
            )
            for _ in range(STEPS_PER_CHECKPOINT):
                candidates = _relax_edges(
                    _min_label_per_source(partition_by_node(candidates)).hint(
                        "shuffle_hash"
                    ),
                    network,
                    limit,
                )
            known = union_all(delta.frame for delta in deltas).withColumnRenamed(
                "state", "known"
            )
            if sum(delta.rows for delta in deltas) > KNOWN_PER_OPEN_LABEL * n_open:
                # Late passes reach few nodes, so semi-join first to shuffle only the known labels of those nodes.
                reached = checkpoint(_min_label_per_source(candidates))
                candidates, known = reached.frame, known.join(
                    reached.for_join(), ["source", "node"], "left_semi"
                )
            grouped = partition_by_node(
                candidates.unionByName(known, allowMissingColumns=True)
            ).groupBy("source", "node")
            best = grouped.agg(
                F.min("state").alias("state"), F.min("known").alias("known")
            )
            improved = best.filter("known IS NULL OR state DIV 2 < known DIV 2").drop(
                "known"
            )
            deltas.append(checkpoint_as_table(improved, n_open=N_OPEN))
    labels = _min_label_per_source(
        partition_by_node(union_all(delta.frame for delta in deltas))
    )
    return checkpoint_as_table(
        labels.selectExpr("source AS zone", "node", f"{limit} - state DIV 2 AS spare_s")
    )


def find_nearest_sources(
    starts: DataFrame, footpaths: Checkpoint, limit: int = NO_LIMIT
) -> DataFrame:
    """Return the nearest ``source`` and its ``walk_s`` for every ``node`` within the limit.

    ``starts`` has a ``source`` and a ``node``; a source may start at many nodes. Each start is searched
    as a separate source, to avoid skew when one source name occurs throughout the network.
    Ties go to the smallest source. Each pass checkpoints only the labels that it improves.
    """
    deltas = [
        _init_labels(
            starts.selectExpr("struct(source AS name, node) AS source", "node")
        )
    ]
    with (
        nullcontext(footpaths) if footpaths.is_small else _partition_by_tail(footpaths)
    ) as base_network:
        networks = _iter_footpaths_with_shortcuts(base_network, limit)
        while n_open := deltas[-1].metrics["n_open"]:
            candidates = _advance(
                deltas[-1].frame.filter("state % 2 = 1"), n_open, next(networks), limit
            )
            deltas.append(_improvements(candidates, deltas))
    nearest = _min_label_per_node(union_all(delta.frame for delta in deltas))
    return nearest.selectExpr("source.name AS source", "node", "state DIV 2 AS walk_s")


def expand_walks_to_edges(
    walks: DataFrame, edges: DataFrame, limit: int, zones: Zones | None = None
) -> DataFrame:
    """Expand each row of ``walks`` (``from_node``, ``to_node``) into one row per edge of a shortest path.

    A small epsilon is added to each edge weight, so the remaining cost strictly decreases even on
    zero-length edges, and ties between equally fast paths go to the one with the fewest edges.
    ``zones`` can be reused from the backward search that found the walks.
    """
    edges = edges.filter(f"walk_s <= {limit}").withColumn(
        "walk_s", F.expr(f"walk_s * {SLIVERS_PER_SECOND} + 1")
    )
    footpaths = index_footpaths(edges, backward=True)
    limit = (limit + 1) * SLIVERS_PER_SECOND - 1
    zones = zones or build_walking_zones(
        walks.selectExpr("to_node AS node_id"), footpaths, limit
    )
    return zones.run(
        partial(zone_walks.walk_edges, limit),
        columns(
            walks.drop("from_node", "to_node").schema, from_node=TEXT, to_node=TEXT
        ),
        walks=join_lookup(
            walks,
            zones.members.reduced_to(zones.members.frame.toDF("to_node", "zone")),
            ["to_node"],
        ),
        footpaths=zones.supply(footpaths.frame.toDF("node", "steps"), zones.on_foot),
    )


def _build_adjacency_lists(steps: DataFrame) -> Checkpoint:
    return checkpoint(
        steps.groupBy("tail").agg(F.expr("collect_set(struct(head, step)) AS steps"))
    )


def _deduplicate_steps(steps: DataFrame) -> DataFrame:
    return steps.groupBy("tail", "head").agg(F.min("step").alias("step"))


def _min_label_per_source(labels: DataFrame) -> DataFrame:
    return labels.groupBy("source", "node").agg(F.expr("min(state) AS state"))


def _min_label_per_node(labels: DataFrame, *tie_breakers: str) -> DataFrame:
    best = F.min(
        F.struct(F.expr("state DIV 2 AS cost"), "source", *tie_breakers, "state")
    ).alias("best")
    return labels.groupBy("node").agg(best).select("node", "best.*").drop("cost")


def _init_labels(starts: DataFrame) -> Checkpoint:
    return checkpoint(
        starts.selectExpr("source", "node", "1L AS state").distinct(), n_open="count(*)"
    )


def _improvements(offers: DataFrame, found: list[Checkpoint]) -> Checkpoint:
    """Return each node's cheapest candidate in ``offers``, if it improves on the earlier labels in ``found``."""
    n_known = sum(delta.rows for delta in found)
    known = union_all(delta.frame for delta in found)
    known = known.coalesce(
        get_task_count(offers.sparkSession, n_known, KNOWN_LABELS_PER_TASK)
    )
    if n_known > max(10 * found[-1].rows, FEW_LABELS):
        # Late passes reach few nodes, so semi-join first to shuffle only the known labels of those nodes.
        reached = checkpoint(_min_label_per_node(offers))
        offers = reached.frame
        known = known.join(reached.for_join(), "node", "left_semi")
    combined = offers.withColumn("is_new", F.lit(True)).unionByName(
        known.withColumn("is_new", F.lit(False))
    )
    return checkpoint(
        _min_label_per_node(combined, "is_new").filter("is_new").drop("is_new"),
        n_open=N_OPEN,
    )


def _advance(
    frontier: DataFrame, n_open: int, footpaths: Checkpoint, limit: int
) -> DataFrame:
    if footpaths.is_small:
        # With the footpaths broadcast, all steps of a source run in one task without a shuffle.
        frontier = spread(frontier, ["source"], n_open, OPEN_LABELS_PER_TASK)
    for _ in range(STEPS_PER_CHECKPOINT):
        frontier = _min_label_per_source(
            _relax_edges(frontier, footpaths.for_join(), limit)
        )
    return frontier


def _relax_edges(labels: DataFrame, footpaths: DataFrame, limit: int) -> DataFrame:
    """Relax the outgoing edges of each open label, and mark every input label as closed."""
    self_loop = "array(struct(node AS head, -(state % 2) AS step))"
    return (
        labels.join(footpaths, F.expr("node = tail AND state % 2 = 1"), "left")
        .selectExpr(
            "source",
            "state",
            f"inline(coalesce(concat(steps, {self_loop}), {self_loop}))",
        )
        .selectExpr("source", "head AS node", "state + step AS state")
        .filter(f"state <= {2 * limit + 1}")
    )


@contextmanager
def _partition_by_tail(footpaths: Checkpoint) -> Iterator[Checkpoint]:
    """Cache the footpaths partitioned by ``tail`` until the context exits, so that no pass shuffles them."""
    cached = (
        spread(footpaths.frame, ["tail"], footpaths.rows, NODES_PER_TASK)
        .sortWithinPartitions("tail")
        .persist()
    )
    try:
        cached.count()
        yield footpaths.reduced_to(cached)
    finally:
        cached.unpersist()


def _iter_footpaths_with_shortcuts(
    footpaths: Checkpoint, limit: int
) -> Iterator[Checkpoint]:
    """Yield the footpaths to use for each pass of a search.

    A search that needs many passes is following chains of nodes without junctions, so later passes add
    shortcut edges along them that double in length each pass. Shortcuts are real walks, so results do not change.
    They are stored separately to avoid reshuffling the footpaths.
    """
    yield from repeat(footpaths, PASSES_WITHOUT_SHORTCUTS)
    chain_nodes = footpaths.frame.filter("size(array_distinct(steps.head)) <= 2")
    shortcuts = checkpoint(
        _deduplicate_steps(chain_nodes.selectExpr("tail", "inline(steps)"))
    )
    extended, shortcut_dfs = footpaths, []
    while shortcuts.rows:
        shortcuts = checkpoint_as_table(
            shortcuts.frame.toDF("tail", "via", "first")
            .join(shortcuts.for_join().toDF("via", "head", "second"), "via")
            .filter(f"tail != head AND first + second <= {2 * limit}")
            .groupBy("tail", "head")
            .agg(F.expr("min(first + second) AS step"))
            .withColumn(
                "place",
                F.expr(
                    "row_number() OVER (PARTITION BY tail ORDER BY step DESC, head)"
                ),
            )
            .filter("place <= 2")
            .drop("place")
        )
        shortcut_dfs.append(shortcuts.frame)
        shortcut_index = _build_adjacency_lists(
            _deduplicate_steps(union_all(shortcut_dfs))
        )
        merged = footpaths.frame.join(
            shortcut_index.for_join().toDF("tail", "leaps"), "tail", "left"
        )
        merged = merged.selectExpr(
            "tail", "coalesce(concat(steps, leaps), steps) AS steps"
        )
        extended = replace(
            footpaths,
            frame=merged,
            size_bytes=footpaths.size_bytes + shortcut_index.size_bytes,
        )
        yield extended
    yield from repeat(extended)
