"""Timetable search from many sources and for many start times at once.

The search follows RAPTOR (Delling, Pajor and Werneck, "Round-Based Public Transit Routing", ALENEX 2012):
round *k* finds the journeys that need *k* rides. Each round walks to another stop, boards and alights,
pruning dominated journeys after each step. The search ends when a round finds nothing new, so there
is no limit on transfers.

A *label* records that leaving ``source`` at ``start_s`` reaches a location by ``at_s``. One label dominates
another at the same location if it departs no earlier and arrives no later. A source may have
several starting points; ``rank`` identifies them and breaks ties between equal start times.

Sources are partitioned into ``zones``. Joins find the stops reachable from each zone assuming zero waiting
time, and supply the zone with the calls and walks of those stops. All rounds then run in the zone's task.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rideshed.execution import Checkpoint, checkpoint, checkpoint_as_table
from rideshed.operators.lookups import join_lookup
from rideshed.operators.transit_graph import TransitGraph
from rideshed.operators.walking import find_reachable_nodes
from rideshed.operators.zone_rides import SearchRequest, find_journeys
from rideshed.operators.zones import can_broadcast

# Maximum number of egress walks to send to all zones unfiltered, since each can produce a label for every source.
FEW_LABELS = 1_000_000
RIDE_TYPE = (
    "struct<run: bigint, trip_id: string, route_id: string, walk_s: bigint, from_stop: string, from_seq: bigint,"
    " dep_s: bigint, to_stop: string, to_seq: bigint, arr_s: bigint>"
)


@dataclass(frozen=True)
class JourneySearch:
    """Finds the Pareto-optimal journeys with at least one ride.

    ``ends`` holds destinations, keyed by their columns other than ``node_id``, or is ``None`` for every ``to_node``.
    With ``count_rides``, a journey includes ``n_rides`` and can only be dominated by one with no more rides.

    :param starts: ``source``, ``rank`` and ``node_id``. Other columns are passed through to the labels;
        a ``without`` column excludes the runs with that ``tag`` for its source.
    :param max_rides: the number of rounds after which to stop early.
    :param trace: whether each label lists its ``rides``, each with the preceding walk.
    :param horizon: gives arrival deadlines ahead of the cutoff; must be non-decreasing in ``start_s``.
    :param few_sources: whether each source spans so much of the network that the work must be partitioned by
        starting point. The result may then include journeys dominated by one from another zone.
    :param counts_as: rounds ``at_s`` up to the next query time. Among journeys with the same rounded
        arrival, only the best is returned; with ``trace``, all those tied for the latest start.
    :param or_walk: whether walk-only journeys are also an option, so that slower journeys may be pruned.
    """

    graph: TransitGraph
    starts: DataFrame
    max_rides: int | None = None
    trace: bool = False
    horizon: Callable[[np.ndarray], np.ndarray] | None = None
    few_sources: bool = False
    counts_as: Callable[[np.ndarray], np.ndarray] | None = None
    or_walk: bool = False

    def at_fixed_times(
        self, ends: DataFrame | None, count_rides: bool = False
    ) -> DataFrame:
        """Find journeys that depart at each starting point's ``start_s``."""
        return self._run(self.starts, self.graph.walks_to(ends), count_rides)

    def at_all_times(
        self, ends: DataFrame | None, count_rides: bool = False
    ) -> DataFrame:
        """Find journeys that start just in time for any departure within walking distance."""
        return self._run(
            self.starts.drop("start_s"), self.graph.walks_to(ends), count_rides
        )

    def from_boardings(self, earliest_s: int, latest_s: int) -> DataFrame:
        """Find journeys that board at the starting stop within the time window and alight at ``to_stop``."""
        zero_length_walks = self.graph.stops.selectExpr(
            "node_id AS node", "node_id AS to_stop", "0L AS walk_s"
        )
        return self._run(
            self.starts.drop("start_s"),
            zero_length_walks,
            False,
            (earliest_s, latest_s),
        )

    def _run(
        self,
        starts: DataFrame,
        egress_walks: DataFrame,
        count_rides: bool,
        boarding_window: tuple[int, int] | None = None,
    ) -> DataFrame:
        graph, zones = self.graph, self.graph.zones
        value_fields = ["start_s bigint", "at_s bigint"]
        value_fields += ["n_rides int"] if count_rides or self.trace else []
        value_fields += [f"rides array<{RIDE_TYPE}>"] if self.trace else []
        key_fields = [
            *starts.drop("node_id", "start_s").schema,
            *egress_walks.drop("node", "walk_s").schema,
        ]
        schema = StructType([*key_fields, *StructType.fromDDL(", ".join(value_fields))])

        starts = self._zoned(starts)
        ends = checkpoint_as_table(egress_walks)
        reachable_nodes = self._reach(starts, ends)
        trace_cols = ["trip_id", "route_id"] if self.trace else []
        calls = graph.calls.frame.selectExpr(
            "stop_id AS node", "run", "tag", "seq", "arr_s", "dep_s", *trace_cols
        )
        limits = graph.cutoff_s, self.horizon, self.max_rides, boarding_window
        return zones.run(
            partial(
                find_journeys,
                SearchRequest(schema.names, *limits, self.counts_as, self.or_walk),
            ),
            schema,
            starts=starts,
            calls=zones.supply(calls, reachable_nodes),
            transfers=zones.supply(
                graph.transfers.frame.withColumnRenamed("from_node", "node"),
                reachable_nodes,
            ),
            ends=zones.supply(ends.frame, reachable_nodes),
        )

    def _zoned(self, starts: DataFrame) -> DataFrame:
        starts = join_lookup(starts, self.graph.zones.members, ["node_id"])
        if not self.few_sources:
            source_zones = starts.groupBy("source").agg(
                F.expr("min_by(zone, xxhash64(node_id)) AS zone")
            )
            starts = starts.drop("zone").join(source_zones, "source")
        return checkpoint(starts).frame

    def _reach(self, starts: DataFrame, ends: Checkpoint) -> Checkpoint | None:
        graph = self.graph
        if ends.rows <= FEW_LABELS and can_broadcast(
            graph.calls, graph.transfers, graph.zones.members
        ):
            return None
        return find_reachable_nodes(starts, graph.without_waits, graph.cutoff_s)
