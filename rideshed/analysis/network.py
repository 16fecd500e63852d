"""Walking network and timetable analyses that do not require transit routing."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rideshed.execution import (
    checkpoint,
    checkpoint_as_table,
    run_concurrently,
    union_all,
)
from rideshed.functions.numbers import safe_divide
from rideshed.functions.times import add_seconds
from rideshed.operators.dwellings import district_homes
from rideshed.operators.lookups import flag_matching_keys
from rideshed.operators.nearest import snap_points
from rideshed.operators.sequences import with_running_aggregates
from rideshed.operators.timetable import parse_stop_times, get_stop_events, stops
from rideshed.operators.walking import (
    build_footpath_index,
    index_footpaths,
    find_nearest_sources,
    find_shortest_walks,
    compute_edge_walk_times,
    build_walking_zones,
)
from rideshed.settings import MORNING_PEAK, DEFAULT_ROUTING, Period, Routing
from rideshed.sources.tables import Feed, Network


def transfer_walks(
    walk_edges: DataFrame, stop_times: DataFrame, routing: Routing = DEFAULT_ROUTING
) -> DataFrame:
    """Return the shortest walk time for each pair of stops within the cutoff, including self-pairs."""
    footpaths = build_footpath_index(walk_edges, routing)
    stop_nodes = stops(stop_times).toDF("node_id")
    return find_shortest_walks(
        stop_nodes, footpaths, routing.cutoff_s, stop_nodes
    ).toDF("from_stop", "to_stop", "walk_s")


def access_egress_walks(
    origins: DataFrame,
    destinations: DataFrame,
    network: Network,
    routing: Routing = DEFAULT_ROUTING,
) -> DataFrame:
    """Return the shortest access (meshblock to stop) and egress (stop to centre) walks within the cutoff."""
    points = union_all(
        [
            origins.selectExpr("'access' AS role", "meshblock_id AS place", "x", "y"),
            destinations.selectExpr(
                "'egress' AS role", "centrename AS place", "x", "y"
            ),
        ]
    ).filter("place IS NOT NULL")
    snapped_points, footpaths, all_stops = run_concurrently(
        origins.sparkSession,
        lambda: checkpoint(
            snap_points(points, network.nodes, routing.tolerance_m)
            .drop("x", "y", "distance_m")
            .distinct()
        ),
        lambda: build_footpath_index(network.walk_edges, routing, backward=True),
        lambda: checkpoint(stops(network.feed.stop_times)),
    )
    origin_nodes = snapped_points.frame.filter("role = 'access'")
    centre_nodes = checkpoint(snapped_points.frame.filter("role = 'egress'"))
    source_nodes, target_nodes = (
        df.select("node_id").union(all_stops.frame)
        for df in (centre_nodes.frame, origin_nodes)
    )
    zones = build_walking_zones(
        source_nodes, footpaths, routing.cutoff_s, network.nodes
    )
    walks = checkpoint_as_table(
        find_shortest_walks(zones, footpaths, routing.cutoff_s, target_nodes)
    ).frame
    access = origin_nodes.join(
        walks.selectExpr("node AS node_id", "source AS stop_id", "walk_s"), "node_id"
    )
    egress = centre_nodes.for_join().join(
        walks.selectExpr("source AS node_id", "node AS stop_id", "walk_s"), "node_id"
    )
    return (
        access.unionByName(egress)
        .join(all_stops.for_join(), "stop_id", "left_semi")
        .groupBy("role", "place", "stop_id")
        .agg(F.min("walk_s").alias("walk_s"))
    )


def walk_catchments(
    destinations: DataFrame,
    nodes: DataFrame,
    walk_edges: DataFrame,
    routing: Routing = DEFAULT_ROUTING,
) -> DataFrame:
    """Return each node's nearest centre by walk time, with no cutoff, or null if none is reachable."""
    named_destinations = destinations.filter("centrename IS NOT NULL")
    source_nodes, footpaths = run_concurrently(
        nodes.sparkSession,
        lambda: snap_points(named_destinations, nodes, routing.tolerance_m).selectExpr(
            "centrename AS source", "node_id AS node"
        ),
        lambda: index_footpaths(
            compute_edge_walk_times(walk_edges, routing.mode.walk_mps), backward=True
        ),
    )
    nearest = find_nearest_sources(source_nodes, footpaths).selectExpr(
        "node AS node_id", "source AS centre_name", "walk_s"
    )
    return nodes.select("node_id").join(nearest, "node_id", "left")


def stop_headways(feed: Feed, period: Period = MORNING_PEAK) -> DataFrame:
    """Compute departure counts and headways per stop, route and direction (-1 if unknown).

    A trip's final stop does not count as a boarding. Boardings are pre-aggregated by second, so even
    the busiest window partition sorts at most one row per second of the period.
    """
    group_keys = ["stop_id", "route_id", "direction_id"]
    final_stops = feed.stop_times.groupBy("trip_id").agg(
        F.max("stop_sequence").alias("stop_sequence")
    )
    return (
        get_stop_events(feed, period.day, period.first_s, period.last_s)
        .filter(f"dep_s BETWEEN {period.first_s} AND {period.last_s}")
        .join(final_stops, ["trip_id", "stop_sequence"], "left_anti")
        .fillna({"direction_id": -1})
        .groupBy(*group_keys, "dep_s")
        .count()
        .selectExpr(
            "*",
            f"dep_s - lag(dep_s) OVER (PARTITION BY {', '.join(group_keys)} ORDER BY dep_s) AS gap_s",
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("count").alias("n_boardings"),
            add_seconds(period.day, F.min("dep_s")).alias("first_boarding"),
            add_seconds(period.day, F.max("dep_s")).alias("last_boarding"),
            F.expr("try_divide(max(dep_s) - min(dep_s), sum(count) - 1) AS mean_gap_s"),
            F.expr("if(sum(count) > 1, coalesce(max(gap_s), 0), NULL) AS max_gap_s"),
        )
    )


def frequent_stops(feed: Feed, period: Period, min_trips: int) -> DataFrame:
    """Return the stops where at least ``min_trips`` distinct trips can be boarded within the period."""
    onward_aggs = {"onward_s": (F.max, F.col("arrival_s"))}
    stop_times = with_running_aggregates(
        parse_stop_times(feed.stop_times).distinct(),
        ["trip_id"],
        "stop_sequence",
        after=onward_aggs,
    )
    boardable_feed = replace(
        feed,
        stop_times=stop_times.filter("onward_s >= departure_s").select(
            *feed.stop_times.columns
        ),
    )
    return (
        get_stop_events(boardable_feed, period.day, period.first_s, period.last_s)
        .filter(f"dep_s BETWEEN {period.first_s} AND {period.last_s}")
        .groupBy("stop_id")
        .agg(F.count_distinct("trip_id").alias("n_trips"))
        .filter(F.col("n_trips") >= min_trips)
    )


def frequent_service_coverage(
    origins: DataFrame,
    meshblocks: DataFrame,
    network: Network,
    period: Period = MORNING_PEAK,
    routing: Routing = Routing(cutoff_minutes=10),
    min_trips: int = 16,
) -> DataFrame:
    """Compute the share of each district's dwellings within the walking cutoff of a frequent stop."""
    frequent, snapped_origins, footpaths = run_concurrently(
        origins.sparkSession,
        lambda: checkpoint(frequent_stops(network.feed, period, min_trips)),
        lambda: snap_points(
            origins, network.nodes, routing.tolerance_m
        ).withColumnRenamed("node_id", "node"),
        lambda: build_footpath_index(network.walk_edges, routing, backward=True),
    )
    source_nodes = frequent.frame.selectExpr("stop_id AS source", "stop_id AS node")
    reachable_nodes = find_nearest_sources(source_nodes, footpaths, routing.cutoff_s)
    covered_meshblocks = snapped_origins.join(
        reachable_nodes, "node", "left_semi"
    ).select("meshblock_id")
    return (
        flag_matching_keys(
            district_homes(meshblocks), "meshblock_id", covered_meshblocks, "covered"
        )
        .groupBy("district")
        .agg(
            F.expr("sum(if(covered, dwellings, 0)) AS dwelling_covered"),
            F.sum("dwellings").alias("total_dwelling"),
        )
        .withColumn("covered_share", safe_divide("dwelling_covered", "total_dwelling"))
    )
