"""Data quality checks on a study's inputs: stop times, footpaths, points and join keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rideshed.execution import checkpoint, union_all
from rideshed.functions.geometry import length
from rideshed.functions.numbers import finite, is_finite
from rideshed.operators.lookups import flag_matching_keys, join_lookup
from rideshed.operators.sequences import with_running_aggregates
from rideshed.operators.timetable import parse_stop_times, normalize_stop_times
from rideshed.sources.tables import Feed, StudyData

# Maps each issue to the row count column it reports and a predicate on the per-key row counts.
KEY_ISSUES = {
    "repeated_meshblock": ("meshblock_rows", "meshblock_rows > 1"),
    "repeated_centre": ("centre_rows", "centre_rows > 1"),
    "meshblock_without_origin": ("meshblock_rows", "origin_rows = 0"),
    "origin_without_meshblock": ("origin_rows", "meshblock_rows = 0"),
    "line_without_meshblock": ("lines_from", "meshblock_rows = 0"),
    "centre_without_stop": ("centre_rows", "stop_rows = 0"),
    "stop_without_centre": ("stop_rows", "centre_rows = 0"),
    "line_without_centre": ("lines_to", "centre_rows = 0"),
}


def validate_stop_times(feed: Feed, nodes: DataFrame) -> DataFrame:
    """Return distinct stop times with route, service, times in seconds and ``status`` (first failure, or ``ok``)."""
    malformed = "(arrival_time != '' AND arrival_s IS NULL) OR (departure_time != '' AND departure_s IS NULL)"
    stop_times = (
        parse_stop_times(feed.stop_times)
        .selectExpr(
            "trip_id",
            "stop_sequence",
            "stop_id",
            "arrival_s",
            "departure_s",
            f"{malformed} AS garbled",
        )
        .distinct()
    )
    stop_times = with_running_aggregates(
        stop_times,
        ["trip_id"],
        "stop_sequence",
        before={"latest_s": (F.max, F.greatest("arrival_s", "departure_s"))},
    )
    services = feed.calendar.select("service_id").union(
        feed.calendar_dates.select("service_id")
    )
    trips = flag_matching_keys(
        feed.trips.select("trip_id", "route_id", "service_id"),
        "service_id",
        services,
        "known_service",
    )
    status = (
        F.when(F.isnull("known_service"), "unknown_trip")
        .when(~F.col("known_service"), "unknown_service")
        .when(~F.col("known_stop"), "unknown_stop")
        .when(F.col("garbled"), "bad_clock")
        .when(F.isnull("arrival_s") | F.isnull("departure_s"), "untimed")
        .when(F.expr("arrival_s < latest_s OR departure_s < arrival_s"), "backwards")
        .otherwise("ok")
    )
    return (
        flag_matching_keys(
            stop_times.join(trips, "trip_id", "left"),
            "stop_id",
            nodes.select("node_id"),
            "known_stop",
        )
        .withColumn("status", status)
        .select(
            "trip_id",
            "stop_sequence",
            "stop_id",
            "route_id",
            "service_id",
            "arrival_s",
            "departure_s",
            "status",
        )
    )


def validate_points(
    origins: DataFrame,
    destinations: DataFrame,
    centres: DataFrame,
    meshblocks: DataFrame,
) -> DataFrame:
    """Union origins and destinations into one schema and add ``status`` (first failure, or ``ok``)."""

    def normalize_points(
        df: DataFrame, role: str, id_col: str, name_col: str, valid_names: DataFrame
    ) -> DataFrame:
        id_exprs = (
            f"'{role}' AS role",
            f"string({id_col}) AS point_id",
            f"{name_col} AS point_name",
        )
        points = df.selectExpr(*id_exprs, "x", "y")
        return flag_matching_keys(
            points.withColumns({"x": finite("x"), "y": finite("y")}),
            "point_name",
            valid_names,
            "listed",
        )

    status = (
        F.when(F.isnull("point_name"), "no_name")
        .when(F.isnull("x") | F.isnull("y"), "no_coordinates")
        .when(~F.col("listed"), "unlisted")
        .otherwise("ok")
    )
    return (
        normalize_points(
            origins, "origin", "oid", "meshblock_id", meshblocks.select("mb_code16")
        )
        .unionByName(
            normalize_points(
                destinations,
                "destination",
                "stop_id",
                "centrename",
                centres.select("centrename"),
            )
        )
        .select("role", "point_id", "point_name", "x", "y", status.alias("status"))
    )


def _with_straight_line_distance(
    edges: DataFrame, nodes: DataFrame, from_col: str, to_col: str
) -> DataFrame:
    """Add ``straight_m``, the distance between the ``from_col`` and ``to_col`` nodes; null if either is unknown."""
    coordinates = checkpoint(nodes.select("node_id", "x", "y"))
    joined = edges
    for column, suffix in ((from_col, "1"), (to_col, "2")):
        lookup = coordinates.reduced_to(
            coordinates.frame.toDF(column, f"x{suffix}", f"y{suffix}")
        )
        joined = join_lookup(joined, lookup, [column], "left")
    return joined.select(
        *edges.columns, length("x2 - x1", "y2 - y1").alias("straight_m")
    )


def audit_footpaths(
    walk_edges: DataFrame, nodes: DataFrame, tolerance_m: float = 1.0
) -> DataFrame:
    """Return the node pairs whose footpaths would distort routing, with the first ``problem`` that applies.

    ``closed``: none of their edges is open. ``unknown_end``: an endpoint is missing from ``nodes``.
    ``too_short``: the shortest open edge is shorter than the straight-line distance, so walk times are understated.
    """
    open_length = F.when(
        is_finite("length_m") & (F.col("length_m") >= 0), F.col("length_m")
    )
    paths = walk_edges.groupBy("from_node", "to_node").agg(
        F.min(open_length).alias("length_m")
    )
    problem = (
        F.when(F.isnull("length_m"), "closed")
        .when(F.isnull("straight_m"), "unknown_end")
        .when(F.col("length_m") + tolerance_m < F.col("straight_m"), "too_short")
    )
    with_distance = _with_straight_line_distance(paths, nodes, "from_node", "to_node")
    return with_distance.withColumn("problem", problem).filter("problem IS NOT NULL")


def audit_speeds(
    feed: Feed, nodes: DataFrame, max_speed_kmh: float = 160.0, tolerance_s: int = 30
) -> DataFrame:
    """Return the route segments where a trip's implied speed exceeds ``max_speed_kmh``.

    A segment connects two consecutive stop events with parseable times. ``tolerance_s`` allows for
    rounded times. A time that decreases by more than the tolerance fails at any distance.
    """
    stop_times = normalize_stop_times(feed.stop_times).filter("arrival_s IS NOT NULL")
    previous_stop_agg = {
        "previous": (F.max, F.struct("stop_sequence", "stop_id", "departure_s"))
    }
    segments = (
        with_running_aggregates(
            stop_times, ["trip_id"], "stop_sequence", before=previous_stop_agg
        )
        .filter("previous IS NOT NULL")
        .join(feed.trips, "trip_id")
        .withColumn("ride_s", F.expr("arrival_s - previous.departure_s"))
        .groupBy(
            "route_id",
            F.expr("previous.stop_id AS from_stop"),
            F.expr("stop_id AS to_stop"),
            "ride_s",
        )
        .count()
    )
    return (
        _with_straight_line_distance(segments, nodes, "from_stop", "to_stop")
        .filter(
            F.col("straight_m") * 3.6 > (F.col("ride_s") + tolerance_s) * max_speed_kmh
        )
        .groupBy("route_id", "from_stop", "to_stop", "straight_m")
        .agg(F.sum("count").alias("n_rides"), F.min("ride_s").alias("least_ride_s"))
    )


def audit_keys(data: StudyData) -> DataFrame:
    """Return duplicate and unmatched meshblock codes and centre names, with the row count for each.

    All tables are counted per key value in one aggregation; the solver lines are scanned once.
    """
    key_dfs = [
        data.meshblocks.selectExpr(
            "'meshblock_rows' AS place", "mb_code16 AS key_value"
        ),
        data.origins.selectExpr("'origin_rows' AS place", "meshblock_id AS key_value"),
        data.centres.selectExpr("'centre_rows' AS place", "centrename AS key_value"),
        data.destinations.selectExpr("'stop_rows' AS place", "centrename AS key_value"),
        data.od_lines.selectExpr(
            "stack(2, 'lines_from', meshblock_id, 'lines_to', centre_name) AS (place, key_value)"
        ),
    ]
    count_cols = sorted({count_col for count_col, _ in KEY_ISSUES.values()})
    counts = (
        union_all(key_dfs)
        .filter("key_value IS NOT NULL")
        .groupBy("key_value")
        .agg(
            *(
                F.count_if(F.col("place") == count_col).alias(count_col)
                for count_col in count_cols
            )
        )
    )
    issues = [
        F.expr(f"if({cond}, {count_col}, 0)").alias(issue)
        for issue, (count_col, cond) in KEY_ISSUES.items()
    ]
    return (
        counts.select("key_value", *issues)
        .unpivot("key_value", list(KEY_ISSUES), "issue", "n_rows")
        .filter("n_rows > 0")
        .select("issue", "key_value", "n_rows")
    )
