"""Connected component analysis for finding isolated parts of the walking and transit networks."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rideshed.execution import checkpoint
from rideshed.operators.components import (
    connected_components,
    assign_component_ids,
    strong_components,
)
from rideshed.operators.lookups import join_lookup
from rideshed.operators.sequences import with_running_aggregates
from rideshed.operators.service_days import service_days
from rideshed.operators.timetable import MAX_GTFS_TIME_S, parse_stop_times, stops
from rideshed.operators.walking import filter_open_edges
from rideshed.sources.tables import Feed


def walk_components(nodes: DataFrame, walk_edges: DataFrame) -> DataFrame:
    """Label each node with its connected component in the walking network, ignoring edge direction."""
    labels = connected_components(
        filter_open_edges(walk_edges).selectExpr("from_node AS src", "to_node AS dst")
    )
    return assign_component_ids(nodes.select("node_id"), "node_id", labels)


def transit_components(feed: Feed, service_date: date) -> DataFrame:
    """Label each stop with its strongly connected component for one service day, ignoring transfer timing."""
    active_trips = join_lookup(
        feed.trips,
        service_days(feed, service_date, service_date),
        ["service_id"],
        "left_semi",
    )
    vertex = F.concat(F.lit("stop "), "stop_id")
    stop_times = parse_stop_times(
        feed.stop_times.join(active_trips, "trip_id", "left_semi")
    ).withColumn("vertex", vertex)
    labels = strong_components(_build_ride_edges(stop_times))
    stop_vertices = stops(feed.stop_times).withColumn("vertex", vertex)
    return assign_component_ids(stop_vertices, "stop_id", labels, vertex="vertex").drop(
        "vertex"
    )


def _build_ride_edges(stop_times: DataFrame) -> DataFrame:
    """Build a sparse edge list that preserves stop-to-stop reachability without enumerating all rides.

    A trip is split into segments (``stretch``) wherever consecutive stop times do not form a valid ride.
    Within a segment each stop links to the next. Trips with complete, ordered times need no other edges.
    """
    stop_times = stop_times.select(
        "trip_id", "stop_sequence", "vertex", "arrival_s", "departure_s"
    )
    stop_times = stop_times.dropna(
        how="all", subset=["arrival_s", "departure_s"]
    ).distinct()
    prev_stop_agg = {
        "previous": (F.max, F.struct("stop_sequence", "vertex", "departure_s"))
    }
    stop_times = with_running_aggregates(
        stop_times, ["trip_id"], "stop_sequence", before=prev_stop_agg
    )
    stop_times = stop_times.withColumn(
        "cut", F.expr("if(previous IS NULL OR previous.departure_s <= arrival_s, 0, 1)")
    )
    stop_times = with_running_aggregates(
        stop_times,
        ["trip_id"],
        "stop_sequence",
        before={"earlier_cuts": (F.sum, F.col("cut"))},
    )
    segmented = checkpoint(
        stop_times.withColumn("stretch", F.expr("coalesce(earlier_cuts, 0) + cut"))
    )

    direct_edges = segmented.frame.filter(
        "cut = 0 AND previous IS NOT NULL"
    ).selectExpr("previous.vertex AS src", "vertex AS dst")
    split_trips = (
        segmented.frame.filter("cut = 1")
        .groupBy("trip_id")
        .agg(F.expr("length(bin(max(stretch))) AS n_bits"))
    )
    split_stop_times = join_lookup(
        segmented.frame, segmented.reduced_to(split_trips), ["trip_id"]
    )
    aux_vertices = checkpoint(
        _build_auxiliary_vertices(split_stop_times, "departure_s", 0).unionByName(
            _build_auxiliary_vertices(split_stop_times, "arrival_s + 1", 1)
        )
    )
    traversable = (
        aux_vertices.frame.groupBy("gate")
        .agg(F.expr("min(bit) < max(bit) AS passable"))
        .filter("passable")
    )
    aux_edges = aux_vertices.frame.join(
        aux_vertices.reduced_to(traversable).for_join(), "gate", "left_semi"
    )
    return direct_edges.unionByName(
        aux_edges.selectExpr(
            "if(bit = 0, vertex, gate) AS src", "if(bit = 0, gate, vertex) AS dst"
        )
    )


def _build_auxiliary_vertices(
    stop_times: DataFrame, seconds_expr: str, bit: int
) -> DataFrame:
    """Build the auxiliary vertices that connect a stop to later trip segments, or from earlier ones.

    For integers, a < b if a has a 0 and b has a 1 right after their common binary prefix. Each auxiliary
    vertex (``gate``) encodes such a prefix for both segment index and time. A boarding (``bit`` 0) and an
    alighting (``bit`` 1) therefore share a vertex if and only if they form a valid cross-segment ride,
    and each needs only a few dozen vertices.
    """

    def explode_bit_prefixes(value_expr: str, n_bits: str | int) -> str:
        positions = f"filter(sequence(0, {n_bits} - 1), place -> getbit({value_expr}, place) = {bit})"
        return f"explode(transform({positions}, place -> concat(place, ':', shiftright({value_expr}, place + 1))))"

    return (
        stop_times.withColumn(
            "of_stretch", F.expr(explode_bit_prefixes("stretch", "n_bits"))
        )
        .withColumn(
            "of_time",
            F.expr(
                explode_bit_prefixes(seconds_expr, (MAX_GTFS_TIME_S + 1).bit_length())
            ),
        )
        .selectExpr(
            "vertex",
            "concat_ws(' ', 'gate', of_stretch, of_time, trip_id) AS gate",
            f"{bit} AS bit",
        )
        .distinct()
    )
