"""Door-to-door routing from origin points to destination points.

There are far fewer destinations than origins, so the search runs backward from the destinations, once
for all origins and departure times. Origins are only joined for the final walking leg of that search.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rideshed.execution import Checkpoint, checkpoint, run_concurrently, union_all
from rideshed.operators.journeys import JourneySearch
from rideshed.operators.lookups import join_lookup
from rideshed.operators.nearest import nearest_nodes
from rideshed.operators.spells import (
    MAX_SPAN_S,
    compute_fastest_intervals,
    explode_intervals,
)
from rideshed.operators.targets import Targets
from rideshed.operators.timetable import get_stop_events_for_period
from rideshed.operators.transit_graph import TransitGraph, index_stop_events
from rideshed.operators.walking import (
    build_footpath_index,
    index_footpaths,
    compute_edge_walk_times,
)
from rideshed.settings import Period, Routing
from rideshed.sources.tables import Network


def _with_nodes(points: DataFrame, snapped: Checkpoint) -> DataFrame:
    """Join points to their snapped nodes. The result is reused, so checkpoint it if the join needs a shuffle."""
    joined = join_lookup(points, snapped, ["x", "y"], "left")
    return joined if snapped.is_small else checkpoint(joined).frame


@dataclass(frozen=True)
class Router:
    """Origins and destinations snapped to a network that is indexed for backward searches.

    ``origins`` and ``destinations`` are the input rows plus a ``node_id``, which is null for unsnapped points.
    """

    origins: DataFrame | None
    destinations: DataFrame
    graph: TransitGraph
    period: Period

    @classmethod
    def prepare(
        cls,
        origins: DataFrame | None,
        destinations: DataFrame,
        network: Network,
        period: Period,
        routing: Routing,
        stop_events: DataFrame | None = None,
    ) -> Router:
        """Snap the points and compute walks to all stops and destinations, for journeys starting in the period.

        ``stop_events`` overrides the network's timetable if provided.
        """
        if period.last_s - period.first_s + routing.cutoff_s >= MAX_SPAN_S:
            raise ValueError("route at most six days at a time")
        if stop_events is None:
            stop_events = get_stop_events_for_period(network.feed, period, routing)
        points = union_all(
            df.select("x", "y") for df in (origins, destinations) if df is not None
        )
        snapped, indexed_events, footpaths = run_concurrently(
            destinations.sparkSession,
            lambda: nearest_nodes(points, network.nodes, routing.tolerance_m),
            lambda: index_stop_events(stop_events, backward=True),
            lambda: build_footpath_index(network.walk_edges, routing, backward=True),
        )
        if origins is not None:
            origins = _with_nodes(origins, snapped)
        destinations = _with_nodes(destinations, snapped)
        located = destinations.filter("node_id IS NOT NULL")
        graph = TransitGraph.connect(
            indexed_events,
            footpaths,
            routing.cutoff_s,
            located,
            origins,
            nodes=network.nodes,
        )
        return cls(origins, destinations, graph, period)

    def slowed_to(self, walk_mps: float, walk_edges: DataFrame) -> Router:
        """Return a router for an equal or lower walking speed. Only the walks are recomputed."""
        graph = self.graph
        footpaths = index_footpaths(
            compute_edge_walk_times(walk_edges, walk_mps), graph.cutoff_s, backward=True
        )
        slower_graph = TransitGraph.connect(
            graph.calls,
            footpaths,
            graph.cutoff_s,
            end_nodes=self.origins,
            zones=graph.zones,
        )
        return replace(self, graph=slower_graph)

    @property
    def named_origins(self) -> DataFrame:
        """Origins with a non-null ``node_id`` and ``meshblock_id``."""
        return self.origins.dropna(subset=["node_id", "meshblock_id"])

    @property
    def meshblock_nodes(self) -> DataFrame:
        """Distinct ``meshblock_id`` and ``node_id`` pairs of the origins."""
        return self.named_origins.select("meshblock_id", "node_id").distinct()

    @property
    def centre_stops(self) -> DataFrame:
        """Destinations with a non-null ``node_id`` and ``centre_name``."""
        return self.destinations.dropna(
            subset=["node_id", "centrename"]
        ).withColumnRenamed("centrename", "centre_name")

    def search(
        self, targets: Targets, max_rides: int | None = None, trace: bool = False
    ) -> BackwardSearch:
        """Find all non-dominated journeys to the targets, arriving by their deadlines if set or else at any time."""
        options = {
            "max_rides": max_rides,
            "trace": trace,
            "few_sources": targets.everywhere,
            "or_walk": True,
        }
        first_s = self.period.first_s
        last_s = self.period.last_s
        step_s = self.period.step_s
        cutoff_s = self.graph.cutoff_s

        def compute_horizon(start_s: np.ndarray) -> np.ndarray:
            """Return the pruning bound: the first departure slot within the cutoff of each arrival, in negated time."""
            return (
                -first_s
                + np.minimum((start_s + cutoff_s + first_s) // step_s, 0) * step_s
            )

        def round_to_slot(at_s: np.ndarray) -> np.ndarray:
            """Round negated times to the last slot that can catch the journey, as leaving later gains nothing."""
            return -np.minimum(first_s + (-at_s - first_s) // step_s * step_s, last_s)

        if "deadline_s" in targets.keys:
            journeys_to = JourneySearch(
                self.graph, targets.starts, **options
            ).at_fixed_times
        else:
            search = JourneySearch(
                self.graph,
                targets.starts,
                horizon=compute_horizon,
                counts_as=round_to_slot,
                **options,
            )
            journeys_to = search.at_all_times
        return BackwardSearch(self.graph, targets, journeys_to, self.period)

    def search_centres(
        self, max_rides: int | None = None, trace: bool = False
    ) -> BackwardSearch:
        """Search for journeys to each centre, breaking travel time ties by the smallest ``stop_id``."""
        return self.search(
            Targets.group(self.centre_stops, ["centre_name"], ["stop_id"]),
            max_rides,
            trace,
        )


@dataclass(frozen=True)
class BackwardSearch:
    """A backward search that returns travel times from the router's origins, or from any location if it has none.

    ``locations`` is a DataFrame of ``node_id`` and the key columns identifying a location. A location
    with multiple nodes starts from the best one. ``None`` selects all nodes, keyed by ``to_node``.
    """

    graph: TransitGraph
    targets: Targets
    journeys_to: Callable[[DataFrame | None, bool], DataFrame]
    period: Period

    def by_vehicle(
        self, locations: DataFrame | None, count_rides: bool = False
    ) -> DataFrame:
        """Return transit journeys with their latest departure ``leave_s`` and arrival ``arrive_s``."""
        journeys = self.journeys_to(locations, count_rides)
        return journeys.selectExpr(
            "*", "-at_s AS leave_s", "-start_s AS arrive_s"
        ).drop("at_s", "start_s")

    def on_foot(self, locations: DataFrame | None) -> DataFrame:
        """Return walk-only journeys, which take ``walk_s`` regardless of departure time."""
        return self.graph.walk_only(self.targets.starts, locations)

    def from_first_departure(self, locations: DataFrame | None) -> DataFrame:
        """Return journeys within the cutoff from the period's first departure, with ``travel_s`` and ``n_rides``."""
        start_s = self.period.first_s
        transit_df = (
            self.by_vehicle(locations, count_rides=True)
            .filter(
                f"leave_s >= {start_s} AND arrive_s <= {start_s + self.graph.cutoff_s}"
            )
            .selectExpr("*", f"arrive_s - {start_s} AS travel_s")
        )
        return self._with_walks(transit_df, locations)

    def meeting_deadlines(self, locations: DataFrame) -> DataFrame:
        """Return journeys to targets with a deadline; ``travel_s`` runs from the latest departure to the deadline."""
        transit_df = self.by_vehicle(locations, count_rides=True)
        return self._with_walks(
            transit_df.selectExpr("*", "arrive_s - leave_s AS travel_s"), locations
        )

    def _with_walks(
        self, transit_df: DataFrame, locations: DataFrame | None
    ) -> DataFrame:
        walk_df = (
            self.on_foot(locations)
            .withColumnRenamed("walk_s", "travel_s")
            .withColumn("n_rides", F.lit(0))
        )
        return transit_df.unionByName(walk_df, allowMissingColumns=True)

    def spells(
        self, locations: DataFrame, partition_keys: Sequence[str] = ()
    ) -> DataFrame:
        """Return the intervals of departures that share a fastest journey, per location and target."""
        keys = [*(name for name in locations.columns if name != "node_id"), "target"]
        transit_df = self.by_vehicle(locations)
        walk_df = self.on_foot(locations)
        intervals = compute_fastest_intervals(
            transit_df, walk_df, keys, self.period, self.graph.cutoff_s, partition_keys
        )
        return self.targets.named(intervals.drop("target"))

    def by_departure(self, locations: DataFrame) -> DataFrame:
        """Return ``time_of_day`` and ``total_minutes`` per location, target and departure within the cutoff."""
        return explode_intervals(self.spells(locations), self.period)
