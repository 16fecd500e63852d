"""Queries on the timetable and the walking network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rideshed.analysis import islands, network
from rideshed.operators import nearest, service_days, timetable, validation
from rideshed.queries.definitions import (
    STOP_TIMES_CTE,
    DISTANCE_EXPR,
    EDGES_CTE,
    HOMES_CTE,
    RIDES_CTE,
    SERVICE_DAYS_CTE,
    SNAPS_CTE,
    build_sql,
    build_components_cte,
    build_walks_cte,
)
from rideshed.settings import MORNING_PEAK, DEFAULT_ROUTING
from rideshed.sources.tables import StudyData


def active_trips(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the trips that run on each scenario start date."""
    data = StudyData(spark, data_folder)
    return service_days.active_trips(
        data.feed, data.scenarios.selectExpr("date(start_time) AS service_date")
    )


ACTIVE_TRIPS_SQL = build_sql(
    SERVICE_DAYS_CTE,
    """
    SELECT d.service_date, trip_id, route_id, d.service_id,
           NOT EXISTS (FROM weekly w WHERE w.service_id = d.service_id AND w.service_date = d.service_date)
               AS by_exception
    FROM trips JOIN service_days d USING (service_id)
    WHERE d.service_date IN (SELECT start_time::DATE FROM scenarios)
    """,
)


def service_by_date(spark: SparkSession, data_folder: str) -> DataFrame:
    """Count trips and stop times per route for each service date in the feed."""
    return service_days.summarize_service_by_date(StudyData(spark, data_folder).feed)


SERVICE_BY_DATE_SQL = build_sql(
    SERVICE_DAYS_CTE,
    STOP_TIMES_CTE,
    """
    SELECT service_date, route_id, count(DISTINCT trip_id) AS n_trips, count(stop_sequence) AS n_calls
    FROM trips JOIN service_days USING (service_id) LEFT JOIN calls USING (trip_id) GROUP BY ALL
    """,
)


def timetable_legs(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return all transit legs of at most 30 minutes that depart on the analysis date."""
    return timetable.timetable_legs(
        StudyData(spark, data_folder).feed, MORNING_PEAK.day, DEFAULT_ROUTING.cutoff_s
    )


TIMETABLE_LEGS_SQL = build_sql(
    RIDES_CTE, "FROM rides WHERE dep_s BETWEEN 0 AND 86399 AND arr_s - dep_s <= 1800"
)


def interpolate_stop_times(spark: SparkSession, data_folder: str) -> DataFrame:
    """Convert stop times to seconds, interpolating missing or unparseable values."""
    return timetable.interpolate_stop_times(StudyData(spark, data_folder).stop_times)


INTERPOLATE_STOP_TIMES_SQL = build_sql(
    STOP_TIMES_CTE,
    """
    numbered AS (
        SELECT trip_id, stop_sequence, stop_id, row_number() OVER (PARTITION BY trip_id ORDER BY stop_sequence) AS k,
               coalesce(arrival_s, departure_s) AS arrives, coalesce(departure_s, arrival_s) AS leaves
        FROM calls),
    timed AS (FROM numbered WHERE arrives IS NOT NULL),
    guessed AS (
        SELECT c.*, i.leaves + floor((j.arrives - i.leaves) * (c.k - i.k) / (j.k - i.k))::BIGINT AS guess
        FROM numbered c
        ASOF LEFT JOIN timed i ON i.trip_id = c.trip_id AND i.k < c.k
        ASOF LEFT JOIN timed j ON j.trip_id = c.trip_id AND j.k > c.k)
    """,
    """
    SELECT trip_id, stop_sequence, stop_id, coalesce(arrives, guess) AS arrival_s,
           coalesce(leaves, guess) AS departure_s, arrives IS NULL AS estimated
    FROM guessed
    """,
)


def stop_headways(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute morning peak departure counts and mean and maximum headways per stop, route and direction."""
    return network.stop_headways(StudyData(spark, data_folder).feed)


STOP_HEADWAYS_SQL = build_sql(
    RIDES_CTE,
    """
    boardings AS (
        SELECT stop_id, route_id, coalesce(direction_id, -1) AS direction, midnight_s + departure_s AS dep_s,
               dep_s - lag(dep_s) OVER (PARTITION BY stop_id, route_id, direction ORDER BY dep_s) AS gap_s
        FROM runs JOIN calls c USING (trip_id)
        WHERE dep_s BETWEEN 25200 AND 32400
          AND stop_sequence < (SELECT max(stop_sequence) FROM calls WHERE calls.trip_id = c.trip_id))
    """,
    """
    SELECT stop_id, route_id, direction AS direction_id, count(*) AS n_boardings,
           TIMESTAMP '2019-11-04' + to_seconds(min(dep_s)) AS first_boarding,
           TIMESTAMP '2019-11-04' + to_seconds(max(dep_s)) AS last_boarding,
           avg(gap_s) AS mean_gap_s, max(gap_s) AS max_gap_s
    FROM boardings GROUP BY 1, 2, 3
    """,
)


def snap_to_network(spark: SparkSession, data_folder: str) -> DataFrame:
    """Snap each origin and destination to the nearest node within 500 m."""
    data = StudyData(spark, data_folder)
    return nearest.snap_to_network(
        data.origins, data.destinations, data.nodes, DEFAULT_ROUTING.tolerance_m
    )


SNAP_TO_NETWORK_SQL = build_sql(
    SNAPS_CTE,
    """
    points AS (
        SELECT DISTINCT role, point_id, if(isfinite(x), x, NULL) AS x, if(isfinite(y), y, NULL) AS y
        FROM (SELECT 'origin' AS role, oid::VARCHAR AS point_id, x, y FROM origins
              UNION ALL SELECT 'destination', stop_id, x, y FROM destinations))
    """,
    "SELECT role, point_id, x, y, node_id, distance_m FROM points LEFT JOIN snaps USING (x, y)",
)


def transfer_walks(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute the shortest walking times between stops, up to 30 minutes."""
    data = StudyData(spark, data_folder)
    return network.transfer_walks(data.walk_edges, data.stop_times)


TRANSFER_WALKS_SQL = build_sql(
    STOP_TIMES_CTE,
    build_walks_cte("FROM stops", 1800),
    "SELECT source AS from_stop, node AS to_stop, walk_s FROM walks WHERE node IN (FROM stops)",
)


def access_egress_walks(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute the shortest walking times from meshblocks to stops and from stops to centres, up to 30 minutes."""
    data = StudyData(spark, data_folder)
    return network.access_egress_walks(data.origins, data.destinations, data.network)


ACCESS_EGRESS_WALKS_SQL = build_sql(
    STOP_TIMES_CTE,
    SNAPS_CTE,
    build_walks_cte("FROM stops UNION SELECT node_id FROM home_nodes", 1800),
    """
    SELECT 'access' AS role, meshblock_id AS place, stop_id, min(walk_s) AS walk_s
    FROM walks JOIN home_nodes ON node_id = source JOIN stops ON stop_id = node GROUP BY 2, 3
    UNION ALL
    SELECT 'egress', centrename, stop_id, min(walk_s)
    FROM walks JOIN stops ON stop_id = source JOIN centre_nodes ON node_id = node GROUP BY 2, 3
    """,
)


def walk_catchments(spark: SparkSession, data_folder: str) -> DataFrame:
    """Assign each node to its nearest centre by walking time."""
    data = StudyData(spark, data_folder)
    return network.walk_catchments(data.destinations, data.nodes, data.walk_edges)


WALK_CATCHMENTS_SQL = build_sql(
    SNAPS_CTE,
    EDGES_CTE,
    """
    nearest(node_id, best) USING KEY (node_id) AS (
        SELECT node_id, min({'walk_s': 0::BIGINT, 'centre_name': centrename}) FROM centre_nodes GROUP BY node_id
        UNION ALL
        SELECT from_node, min(offer)
        FROM (SELECT from_node, {'walk_s': best.walk_s + edge_s, 'centre_name': best.centre_name} AS offer
              FROM nearest JOIN edges ON to_node = node_id)
        LEFT JOIN recurring.nearest known ON known.node_id = from_node
        WHERE known.node_id IS NULL OR offer < known.best
        GROUP BY from_node)
    """,
    "SELECT node_id, best.centre_name, best.walk_s FROM nodes LEFT JOIN nearest USING (node_id)",
)


def walk_components(spark: SparkSession, data_folder: str) -> DataFrame:
    """Label each node with its connected component in the walking network."""
    data = StudyData(spark, data_folder)
    return islands.walk_components(data.nodes, data.walk_edges)


WALK_COMPONENTS_SQL = build_sql(
    EDGES_CTE,
    "links AS (SELECT unnest([from_node, to_node]) AS a, unnest([to_node, from_node]) AS b FROM edges)",
    build_components_cte("SELECT node_id FROM nodes"),
    """
    SELECT node_id, least_id AS component_id, count(*) OVER (PARTITION BY least_id) AS component_size
    FROM nodes JOIN components ON id = node_id
    """,
)


def transit_components(spark: SparkSession, data_folder: str) -> DataFrame:
    """Label each stop with its strongly connected component in the transit network on the analysis date."""
    return islands.transit_components(
        StudyData(spark, data_folder).feed, MORNING_PEAK.day
    )


TRANSIT_COMPONENTS_SQL = build_sql(
    RIDES_CTE,
    """
    links AS (SELECT DISTINCT from_stop, to_stop FROM rides WHERE service_date = DATE '2019-11-04'),
    leads(stop_id, other) AS (
        SELECT stop_id, stop_id FROM stops UNION SELECT stop_id, to_stop FROM leads JOIN links ON from_stop = other)
    """,
    """
    SELECT stop_id, min(other) AS component_id, count(*) AS component_size
    FROM (FROM leads INTERSECT SELECT other, stop_id FROM leads) GROUP BY ALL
    """,
)


def frequent_service_coverage(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute the share of each district's dwellings within a 10-minute walk of a stop with at least 16 peak trips."""
    data = StudyData(spark, data_folder)
    return network.frequent_service_coverage(
        data.origins, data.meshblocks, data.network
    )


FREQUENT_SERVICE_COVERAGE_SQL = build_sql(
    RIDES_CTE,
    SNAPS_CTE,
    HOMES_CTE,
    build_walks_cte("SELECT node_id FROM home_nodes", 600),
    """
    frequent AS (
        SELECT from_stop FROM rides WHERE dep_s BETWEEN 25200 AND 32400
        GROUP BY 1 HAVING count(DISTINCT trip_id) >= 16),
    covered AS (SELECT meshblock_id FROM home_nodes JOIN walks ON source = node_id WHERE node IN (FROM frequent))
    """,
    """
    SELECT *, dwelling_covered / nullif(total_dwelling, 0) AS covered_share
    FROM (SELECT district, sum(if(meshblock_id IN (FROM covered), dwelling, 0))::BIGINT AS dwelling_covered
          FROM homes GROUP BY 1)
    JOIN totals USING (district)
    """,
)


def footpath_audit(spark: SparkSession, data_folder: str) -> DataFrame:
    """Find footpaths that are closed, reference an unknown node, or are shorter than the straight-line distance."""
    data = StudyData(spark, data_folder)
    return validation.audit_footpaths(data.walk_edges, data.nodes)


FOOTPATH_AUDIT_SQL = f"""
    SELECT from_node, to_node, length_m, {DISTANCE_EXPR} AS straight_m,
           CASE WHEN length_m IS NULL THEN 'closed' WHEN straight_m IS NULL THEN 'unknown_end'
                WHEN length_m + 1 < straight_m THEN 'too_short' END AS problem
    FROM (SELECT from_node, to_node, min(length_m) FILTER (isfinite(length_m) AND length_m >= 0) AS length_m
          FROM walk_edges GROUP BY ALL)
    LEFT JOIN nodes a ON a.node_id = from_node LEFT JOIN nodes b ON b.node_id = to_node
    WHERE problem IS NOT NULL
"""


def timetable_speed_audit(spark: SparkSession, data_folder: str) -> DataFrame:
    """Find route segments where a trip has an implied speed above 160 km/h or a negative travel time."""
    data = StudyData(spark, data_folder)
    return validation.audit_speeds(data.feed, data.nodes)


TIMETABLE_SPEED_AUDIT_SQL = build_sql(
    STOP_TIMES_CTE,
    """
    sections AS (
        SELECT trip_id, lag(stop_id) OVER along AS from_stop, stop_id AS to_stop,
               coalesce(arrival_s, departure_s) - lag(coalesce(departure_s, arrival_s)) OVER along AS ride_s
        FROM calls WHERE coalesce(arrival_s, departure_s) IS NOT NULL
        WINDOW along AS (PARTITION BY trip_id ORDER BY stop_sequence))
    """,
    f"""
    SELECT route_id, from_stop, to_stop, {DISTANCE_EXPR} AS straight_m, count(*) AS n_rides, min(ride_s) AS least_ride_s
    FROM sections JOIN trips USING (trip_id) JOIN nodes a ON a.node_id = from_stop JOIN nodes b ON b.node_id = to_stop
    WHERE straight_m * 3.6 > (ride_s + 30) * 160 GROUP BY ALL
    """,
)
