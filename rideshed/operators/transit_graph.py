"""The timetable and the walks around its stops, indexed for journey searches.

A graph has a direction. In a *backward* graph time is negated and every edge and trip is reversed,
so that searching it forward from a destination finds the journeys that end there.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rideshed.execution import Checkpoint, checkpoint, checkpoint_as_table
from rideshed.operators.timetable import RUN_KEYS
from rideshed.operators.walking import (
    index_footpaths,
    find_shortest_walks,
    build_walking_zones,
)
from rideshed.operators.zones import Zones

WHOLE_WINDOW = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def index_stop_events(calls: DataFrame, backward: bool = False) -> Checkpoint:
    """Index dated stop events for searching, assigning an ID to each vehicle ``run``.

    ``hop_s`` is the non-negative gap between the run's latest time up to this stop and its earliest time from
    ``next_stop`` on. The sum of a ride's hops is thus a lower bound on its duration, even if times are out of order.
    An optional string column ``tag`` lets individual sources exclude some of the runs.
    """
    if "tag" not in calls.columns:
        calls = calls.withColumn("tag", F.lit(""))
    if backward:
        time_exprs = [
            "-bigint(stop_sequence) AS seq",
            "-dep_s AS arr_s",
            "-arr_s AS dep_s",
        ]
    else:
        time_exprs = ["bigint(stop_sequence) AS seq", "arr_s", "dep_s"]
    by_run = f"PARTITION BY {', '.join(RUN_KEYS)}, tag"
    window_asc = f"{by_run} ORDER BY seq, call"
    window_desc = f"{by_run} ORDER BY seq DESC, call DESC"
    running_max_s = (
        f"max(greatest(arr_s, dep_s)) OVER ({window_asc} ROWS UNBOUNDED PRECEDING)"
    )
    next_min_s = f"min(least(arr_s, dep_s)) OVER ({window_desc} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    hop = [
        f"lead(stop_id) OVER ({window_asc}) AS next_stop",
        f"greatest({next_min_s} - {running_max_s}, 0) AS hop_s",
    ]
    return checkpoint_as_table(
        calls.withColumn("call", F.monotonically_increasing_id())
        .dropna(subset=["tag", "stop_id", "stop_sequence"])
        .selectExpr("call", *RUN_KEYS, "route_id", "tag", "stop_id", *time_exprs)
        .selectExpr("*", *hop, f"min(call) OVER ({window_asc} {WHOLE_WINDOW}) AS run")
        .drop("call", "service_date")
    )


@dataclass(frozen=True)
class TransitGraph:
    """Precomputed data shared by journey searches.

    ``walks`` holds the shortest walks within the cutoff from the served ``stops`` and from the start nodes of
    the searches. ``transfers`` is the subset that ends at a served stop.
    """

    stops: DataFrame
    walks: DataFrame
    cutoff_s: int
    calls: Checkpoint
    transfers: Checkpoint
    zones: Zones

    @classmethod
    def connect(
        cls,
        calls: Checkpoint,
        footpaths: Checkpoint,
        cutoff_s: int,
        start_nodes: DataFrame | None = None,
        end_nodes: DataFrame | None = None,
        zones: Zones | None = None,
        nodes: DataFrame | None = None,
    ) -> TransitGraph:
        """Build a graph by computing the walks from every served stop and every ``node_id`` of ``start_nodes``.

        If ``end_nodes`` is given, journeys can end only at those nodes and at served stops.
        ``zones`` can be reused from a graph with the same start nodes and a higher walking speed. Otherwise they
        are built here, using the coordinates of ``nodes`` if given.
        """
        stops = _get_served_stops(calls)
        starts = (
            stops if start_nodes is None else stops.union(start_nodes.select("node_id"))
        )
        ends = None if end_nodes is None else stops.union(end_nodes.select("node_id"))
        zones = zones or build_walking_zones(starts, footpaths, cutoff_s, nodes)
        walks = find_shortest_walks(zones, footpaths, cutoff_s, ends).toDF(
            "from_node", "to_node", "walk_s"
        )
        return cls.from_walks(calls, walks, cutoff_s, zones)

    @classmethod
    def from_walks(
        cls, calls: Checkpoint, walks: DataFrame, cutoff_s: int, zones: Zones
    ) -> TransitGraph:
        """Build a graph from precomputed shortest walks (``from_node``, ``to_node``, ``walk_s``).

        ``walks`` must include all stop-to-stop walks, and ``zones`` must contain every node a search will start from.
        """
        stops = checkpoint(_get_served_stops(calls))
        walks = checkpoint_as_table(walks).frame
        transfers = walks.join(stops.for_join().toDF("to_node"), "to_node", "left_semi")
        return cls(
            stops.frame, walks, cutoff_s, calls, checkpoint_as_table(transfers), zones
        )

    @cached_property
    def without_waits(self) -> Checkpoint:
        """Hops and transfers, indexed like footpaths. Their shortest paths are lower bounds on journey times."""
        hops = self.calls.frame.groupBy("stop_id", "next_stop").agg(F.min("hop_s"))
        edges = self.transfers.frame.unionByName(
            hops.toDF("from_node", "to_node", "walk_s")
        )
        return index_footpaths(edges, self.cutoff_s)

    def walk_only(self, starts: DataFrame, ends: DataFrame | None) -> DataFrame:
        """Join each row of ``starts`` to the ``ends`` within walking range of its ``node_id``, adding ``walk_s``.

        If ``ends`` is None, every node is a destination, returned as ``to_node``.
        """
        walks = starts.join(
            self.walks.withColumnRenamed("from_node", "node_id"), "node_id"
        ).drop("node_id")
        if ends is None:
            return walks
        return walks.join(ends.withColumnRenamed("node_id", "to_node"), "to_node").drop(
            "to_node"
        )

    def walks_to(self, ends: DataFrame | None) -> DataFrame:
        """Join ``ends`` to their inbound walks, replacing ``node_id`` with each walk's start ``node`` and ``walk_s``.

        If ``ends`` is None, every node is a destination, returned as ``to_node``.
        """
        if ends is None:
            return self.walks.withColumnRenamed("from_node", "node")
        walks = self.walks.selectExpr(
            "from_node AS node", "to_node AS node_id", "walk_s"
        )
        return walks.join(checkpoint(ends).for_join(), "node_id").drop("node_id")


def _get_served_stops(calls: Checkpoint) -> DataFrame:
    return calls.frame.selectExpr("stop_id AS node_id").distinct()
