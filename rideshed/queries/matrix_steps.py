"""Queries that expose the intermediate tables of stages 1 and 2, for inspecting a study step by step."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rideshed.functions import times
from rideshed.functions.numbers import finite
from rideshed.operators import od_lines, origin_ranges
from rideshed.operators.lookups import join_lookup
from rideshed.operators.od_lines import get_fastest_lines, filter_valid_lines
from rideshed.operators.sequences import with_row_numbers
from rideshed.operators.timetable import parse_stop_times, stops
from rideshed.operators.walking import (
    build_footpath_index,
    find_shortest_walks,
    compute_edge_walk_times,
)
from rideshed.queries.definitions import (
    STOP_TIMES_CTE,
    DEPARTURES_CTE,
    EDGES_CTE,
    FASTEST_CTE,
    LINES_CTE,
    MATRIX_COLUMNS,
    build_sql,
    build_walks_cte,
)
from rideshed.queries.study import make_scratch_table
from rideshed.settings import MORNING_PEAK, DEFAULT_ROUTING, travel_mode
from rideshed.sources.csv_files import conform_to_schema
from rideshed.sources.schemas import MATRIX, TEXT, columns
from rideshed.sources.tables import StudyData

POINT_ROLES = columns(point_id=TEXT, point_name=TEXT)


def scan_origins(spark: SparkSession, data_folder: str) -> DataFrame:
    """Read the origin points with their declared schema."""
    return StudyData(spark, data_folder).origins.select(
        "oid", "meshblock_id", finite("x"), finite("y")
    )


SCAN_ORIGINS_SQL = "SELECT * REPLACE (if(isfinite(x), x, NULL) AS x, if(isfinite(y), y, NULL) AS y) FROM origins"


def scan_destinations(spark: SparkSession, data_folder: str) -> DataFrame:
    """Read the destinations (centre stops) with their declared schema."""
    return StudyData(spark, data_folder).destinations.select(
        "stop_id", "centrename", finite("x"), finite("y")
    )


SCAN_DESTINATIONS_SQL = """
    SELECT * REPLACE (if(isfinite(x), x, NULL) AS x, if(isfinite(y), y, NULL) AS y) FROM destinations
"""


def scan_transit_network(spark: SparkSession, data_folder: str) -> DataFrame:
    """Denormalise the network by joining each stop time to its trip's route and service and its stop's coordinates."""
    data = StudyData(spark, data_folder)
    stop_times = parse_stop_times(data.stop_times).select(
        "trip_id", "stop_sequence", "stop_id", "arrival_s", "departure_s"
    )
    with_trips = join_lookup(
        stop_times.distinct(),
        data.trips.select("trip_id", "route_id", "service_id"),
        ["trip_id"],
        "left",
    )
    with_coordinates = join_lookup(
        with_trips,
        data.nodes.withColumnRenamed("node_id", "stop_id"),
        ["stop_id"],
        "left",
    )
    return with_coordinates.select(
        *stop_times.columns, "route_id", "service_id", "x", "y"
    )


SCAN_TRANSIT_NETWORK_SQL = build_sql(
    STOP_TIMES_CTE,
    """
    SELECT trip_id, stop_sequence, stop_id, arrival_s, departure_s, route_id, service_id, x, y
    FROM calls LEFT JOIN trips USING (trip_id) LEFT JOIN nodes ON node_id = stop_id
    """,
)


def map_input_fields(spark: SparkSession, data_folder: str) -> DataFrame:
    """Map origins and destinations to a common ID and name schema and union them."""
    data = StudyData(spark, data_folder)
    origins = conform_to_schema(
        data.origins, POINT_ROLES, {"point_id": "oid", "point_name": "meshblock_id"}
    )
    destinations = conform_to_schema(
        data.destinations,
        POINT_ROLES,
        {"point_id": "stop_id", "point_name": "centrename"},
    )
    return origins.withColumn("role", F.lit("origin")).union(
        destinations.withColumn("role", F.lit("destination"))
    )


MAP_INPUT_FIELDS_SQL = """
    SELECT oid::VARCHAR AS point_id, meshblock_id AS point_name, 'origin' AS role FROM origins
    UNION ALL SELECT stop_id, centrename, 'destination' FROM destinations
"""


def origin_id_bounds(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the minimum and maximum origin IDs."""
    return origin_ranges.origin_id_bounds(StudyData(spark, data_folder).origins)


ORIGIN_ID_BOUNDS_SQL = "SELECT min(oid) AS min_oid, max(oid) AS max_oid FROM origins"


def origin_bucket(spark: SparkSession, data_folder: str) -> DataFrame:
    """Assign each origin ID to its export bucket, a range of 1,000 IDs."""
    origins = StudyData(spark, data_folder).origins
    return origin_ranges.OriginRanges(origins).assign(origins.select("oid"))


ORIGIN_BUCKET_SQL = """
    SELECT oid, oid - (oid - min(oid) OVER ()) % 1000 AS range_start, range_start + 1000 AS range_end,
           (oid - min(oid) OVER ()) // 1000 AS origin_bucket
    FROM origins
"""


def filter_origin_range(spark: SparkSession, data_folder: str) -> DataFrame:
    """Filter origins to the half-open interval covering the middle half of the ID range."""
    origins = StudyData(spark, data_folder).origins
    min_oid, max_oid = origin_ranges.origin_id_bounds(origins).fillna(0).first()
    margin = (max_oid + 1 - min_oid) // 4
    return origins.filter(
        origin_ranges.in_range(min_oid + margin, max_oid + 1 - margin)
    ).select("oid", "meshblock_id")


FILTER_ORIGIN_RANGE_SQL = """
    SELECT oid, meshblock_id
    FROM origins, (SELECT min(oid) AS low, max(oid) AS high, (high + 1 - low) // 4 AS margin FROM origins)
    WHERE oid BETWEEN low + margin AND high - margin
"""


def departure_grid(spark: SparkSession, data_folder: str) -> DataFrame:
    """Count the valid OD lines departing at each minute of the morning peak."""
    lines = od_lines.filter_lines_on_grid(
        StudyData(spark, data_folder).od_lines, MORNING_PEAK
    )
    counts = lines.groupBy("slot").agg(F.count("*").alias("n_lines"))
    return (
        od_lines.departure_grid(spark, MORNING_PEAK)
        .join(counts, "slot", "left")
        .fillna(0)
        .drop("slot")
    )


DEPARTURE_GRID_SQL = build_sql(
    LINES_CTE,
    DEPARTURES_CTE,
    "SELECT time_of_day, count(batch_id) AS n_lines FROM departures LEFT JOIN usable USING (time_of_day) GROUP BY 1",
)


def cross_departures(spark: SparkSession, data_folder: str) -> DataFrame:
    """Cross join origins with every minute of the morning peak to list the journeys a matrix covers."""
    origin_slots = StudyData(spark, data_folder).origins.withColumn(
        "slot", times.explode_slots(MORNING_PEAK)
    )
    return origin_slots.select(
        "oid", "meshblock_id", times.slot_time(MORNING_PEAK).alias("time_of_day")
    )


CROSS_DEPARTURES_SQL = build_sql(
    DEPARTURES_CTE, "SELECT oid, meshblock_id, time_of_day FROM origins, departures"
)


def select_travel_mode(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the traversable footpaths with their walk times in seconds for the ``transit`` travel mode."""
    return compute_edge_walk_times(
        StudyData(spark, data_folder).walk_edges, travel_mode("transit").walk_mps
    )


SELECT_TRAVEL_MODE_SQL = build_sql(
    EDGES_CTE, "SELECT from_node, to_node, edge_s AS walk_s FROM edges"
)


def walk_times(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the shortest walk time from each stop to every node reachable within 30 minutes."""
    data = StudyData(spark, data_folder)
    footpaths = build_footpath_index(data.walk_edges, DEFAULT_ROUTING)
    walks = find_shortest_walks(
        stops(data.stop_times).toDF("node_id"), footpaths, DEFAULT_ROUTING.cutoff_s
    )
    return walks.toDF("stop_id", "node_id", "walk_s")


WALK_TIMES_SQL = build_sql(
    STOP_TIMES_CTE,
    build_walks_cte("FROM stops", 1800),
    "SELECT source AS stop_id, node AS node_id, walk_s FROM walks",
)


def project_od_lines(spark: SparkSession, data_folder: str) -> DataFrame:
    """Project and cast the input OD lines to the five-column matrix schema."""
    lines = conform_to_schema(StudyData(spark, data_folder).od_lines, MATRIX)
    return lines.withColumn("total_minutes", finite("total_minutes"))


PROJECT_OD_LINES_SQL = build_sql(LINES_CTE, f"SELECT {MATRIX_COLUMNS} FROM lines")


def parse_timestamp(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each distinct departure string in the input OD lines with its parsed timestamp and row count."""
    counts = (
        StudyData(spark, data_folder)
        .od_lines.groupBy(F.col("time_of_day").alias("time_text"))
        .count()
    )
    parsed = counts.withColumn("time_of_day", times.parse_departure("time_text"))
    return parsed.selectExpr("time_text", "time_of_day", "count AS n_lines")


PARSE_TIMESTAMP_SQL = build_sql(
    LINES_CTE,
    "SELECT time_text, time_of_day, count(*) AS n_lines FROM lines GROUP BY ALL",
)


def format_timestamp(spark: SparkSession, data_folder: str) -> DataFrame:
    """Format each distinct departure time in the valid OD lines for file output and for labels."""
    departures = (
        filter_valid_lines(StudyData(spark, data_folder).od_lines)
        .select("time_of_day")
        .distinct()
    )
    return departures.withColumns(
        {
            "in_files": times.format_timestamp("time_of_day"),
            "in_labels": times.format_clock("time_of_day"),
        }
    )


FORMAT_TIMESTAMP_SQL = build_sql(
    LINES_CTE,
    """
    SELECT DISTINCT time_of_day, strftime(time_of_day, '%Y-%m-%d %H:%M:%S') AS in_files,
           strftime(time_of_day, '%H:%M') AS in_labels
    FROM usable
    """,
)


def best_stop_per_centre(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the fastest input OD line per meshblock, centre and departure."""
    return get_fastest_lines(StudyData(spark, data_folder).od_lines).drop("n_lines")


BEST_STOP_PER_CENTRE_SQL = build_sql(
    FASTEST_CTE, f"SELECT {MATRIX_COLUMNS} FROM fastest"
)


def assign_row_id(spark: SparkSession, data_folder: str) -> DataFrame:
    """Assign sequential 1-based IDs to the matrix rows, ordered by centre, meshblock and departure."""
    matrix = best_stop_per_centre(spark, data_folder)
    return with_row_numbers(
        matrix.orderBy("centre_name", "meshblock_id", "time_of_day"), "id"
    )


ASSIGN_ROW_ID_SQL = build_sql(
    FASTEST_CTE,
    f"SELECT {MATRIX_COLUMNS}, row_number() OVER (ORDER BY centre_name, meshblock_id, time_of_day) AS id FROM fastest",
)


def create_matrix_table(spark: SparkSession, data_folder: str) -> DataFrame:
    """Create an empty matrix table, append the valid OD lines, and read it back after a second, idempotent create."""
    table = (
        make_scratch_table(spark)
        .create()
        .append(filter_valid_lines(StudyData(spark, data_folder).od_lines))
    )
    return table.create().read().select(*MATRIX.names)


CREATE_MATRIX_TABLE_SQL = build_sql(LINES_CTE, f"SELECT {MATRIX_COLUMNS} FROM usable")


def cluster_matrix(spark: SparkSession, data_folder: str) -> DataFrame:
    """Write the valid OD lines sorted by centre, departure and travel time, then read them back."""
    lines = filter_valid_lines(StudyData(spark, data_folder).od_lines).select(
        *MATRIX.names
    )
    return make_scratch_table(spark).replace(lines).read()


CLUSTER_MATRIX_SQL = build_sql(LINES_CTE, f"SELECT {MATRIX_COLUMNS} FROM usable")
