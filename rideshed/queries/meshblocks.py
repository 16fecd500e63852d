"""Meshblock-level reports on the delivered origin-destination (OD) lines for the morning peak."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rideshed.analysis import meshblocks, spatial
from rideshed.analysis.access import Access
from rideshed.queries.definitions import (
    CELLS_CTE,
    DISTANCE_EXPR,
    FASTEST_CTE,
    HOMES_CTE,
    POINTS_CTE,
    build_sql,
    build_components_cte,
)
from rideshed.settings import Period
from rideshed.sources.tables import StudyData

SATURDAY_MORNING = Period("2019-11-09 07:00", "2019-11-09 09:00")


def nearest_centres(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the three nearest centres by travel time for each meshblock."""
    return meshblocks.nearest_centres(Access.delivered(StudyData(spark, data_folder)))


NEAREST_CENTRES_SQL = build_sql(
    CELLS_CTE,
    """
    SELECT meshblock_id,
           row_number() OVER (PARTITION BY meshblock_id ORDER BY min_time, n DESC, centre_name)::INT AS centre_rank,
           centre_name, min_time, mean_time, n
    FROM pairs QUALIFY centre_rank <= 3
    """,
)


def travel_time_percentiles(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute p10, p50 and p90 travel times per meshblock and centre, ranking departures with no connection last."""
    return meshblocks.travel_time_percentiles(
        Access.delivered(StudyData(spark, data_folder))
    )


TRAVEL_TIME_PERCENTILES_SQL = build_sql(
    CELLS_CTE,
    """
    SELECT meshblock_id, centre_name, len(times) AS n, times[13] AS p10, times[61] AS p50, times[109] AS p90
    FROM (SELECT meshblock_id, centre_name, list(total_minutes ORDER BY total_minutes) AS times FROM cells GROUP BY ALL)
    """,
)


def access_gaps(spark: SparkSession, data_folder: str) -> DataFrame:
    """Find the morning intervals in which a served meshblock reaches no centre within the travel time budget."""
    return meshblocks.access_gaps(Access.delivered(StudyData(spark, data_folder)))


ACCESS_GAPS_SQL = build_sql(
    CELLS_CTE,
    """
    missed AS (
        SELECT *, time_of_day - to_minutes(row_number() OVER (PARTITION BY meshblock_id ORDER BY time_of_day)) AS run
        FROM (SELECT meshblock_id, time_of_day FROM pairs, departures EXCEPT FROM served))
    """,
    """
    SELECT meshblock_id, min(time_of_day) AS gap_start, max(time_of_day) AS gap_end, count(*) AS n_departures,
           bool_or(time_of_day IN ('2019-11-04 07:00:00', '2019-11-04 09:00:00')) AS at_edge
    FROM missed GROUP BY meshblock_id, run
    """,
)


def matrix_consistency_audit(spark: SparkSession, data_folder: str) -> DataFrame:
    """Find inconsistent delivered travel times, where departing a minute later would give an earlier arrival."""
    return meshblocks.inconsistent_times(
        Access.delivered(StudyData(spark, data_folder))
    )


MATRIX_CONSISTENCY_AUDIT_SQL = build_sql(
    CELLS_CTE,
    """
    SELECT meshblock_id, centre_name, time_of_day, if(total_minutes IS NULL, 'missing', 'too_slow') AS problem,
           total_minutes, next_minutes
    FROM (SELECT meshblock_id, centre_name, time_of_day - INTERVAL 1 MINUTE AS time_of_day,
                 total_minutes AS next_minutes FROM cells)
    JOIN departures USING (time_of_day)
    LEFT JOIN cells USING (meshblock_id, centre_name, time_of_day)
    WHERE coalesce(total_minutes - next_minutes > 61 / 60, next_minutes <= 29)
    """,
)


def weekend_change(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compare Monday and Saturday morning access for each meshblock and centre."""
    data = StudyData(spark, data_folder)
    monday = Access.delivered(data)
    saturday = Access.delivered(data, SATURDAY_MORNING)
    return meshblocks.compare_periods(monday, saturday, names=("monday", "saturday"))


WEEKEND_CHANGE_SQL = build_sql(
    FASTEST_CTE,
    """
    SELECT meshblock_id, centre_name,
           count(*) FILTER (day(time_of_day) = 4) AS n_monday, count(*) FILTER (day(time_of_day) = 9) AS n_saturday,
           min(total_minutes) FILTER (day(time_of_day) = 4) AS min_monday,
           min(total_minutes) FILTER (day(time_of_day) = 9) AS min_saturday,
           CASE WHEN n_saturday = 0 THEN 'lost' WHEN n_monday = 0 THEN 'gained' WHEN n_saturday < n_monday THEN 'fewer'
                WHEN n_saturday > n_monday THEN 'more' ELSE 'same' END AS change
    FROM fastest
    WHERE total_minutes <= 30 AND centre_name IN (SELECT centrename FROM centres) AND second(time_of_day) = 0
      AND time_of_day::DATE IN ('2019-11-04', '2019-11-09') AND time_of_day::TIME BETWEEN '07:00:00' AND '09:00:00'
    GROUP BY 1, 2
    """,
)


def gravity_access(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute a gravity score per meshblock that rises with more centres, shorter journeys and higher frequency."""
    data = StudyData(spark, data_folder)
    return meshblocks.gravity_access(Access.delivered(data), data.meshblocks)


GRAVITY_ACCESS_SQL = build_sql(
    CELLS_CTE,
    HOMES_CTE,
    """
    SELECT meshblock_id, coalesce(sum(pow(0.5, total_minutes / 10)), 0) / 121 AS score,
           count(DISTINCT centre_name) AS n_centres
    FROM sizes LEFT JOIN cells USING (meshblock_id) GROUP BY ALL
    """,
)


def access_grid(spark: SparkSession, data_folder: str) -> DataFrame:
    """Aggregate dwelling counts and the share with access to a 1 km grid."""
    data = StudyData(spark, data_folder)
    return spatial.access_grid(Access.delivered(data), data.origins, data.meshblocks)


ACCESS_GRID_SQL = build_sql(
    CELLS_CTE,
    HOMES_CTE,
    POINTS_CTE,
    """
    SELECT *, dwelling_with_access / nullif(total_dwelling, 0) AS access_share
    FROM (SELECT floor(x / 1000)::BIGINT AS grid_x, floor(y / 1000)::BIGINT AS grid_y, count(*) AS n_meshblocks,
                 coalesce(sum(dwellings), 0)::BIGINT AS total_dwelling,
                 coalesce(sum(dwellings) FILTER (meshblock_id IN (SELECT meshblock_id FROM cells)), 0)::BIGINT
                     AS dwelling_with_access
          FROM positions LEFT JOIN sizes USING (meshblock_id) GROUP BY 1, 2)
    """,
)


def unserved_meshblocks(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the meshblocks without access, with the likely reason and the closest centre."""
    data = StudyData(spark, data_folder)
    access = Access.delivered(data)
    return spatial.unserved_meshblocks(
        access, data.meshblocks, data.origins, data.destinations, data.centres
    )


UNSERVED_MESHBLOCKS_SQL = build_sql(
    CELLS_CTE,
    HOMES_CTE,
    POINTS_CTE,
    f"""
    closest AS (
        SELECT meshblock_id, centrename AS closest_centre, {DISTANCE_EXPR} AS distance_m
        FROM origin_points a, stop_points b WHERE centrename IN (SELECT centrename FROM centres)
        QUALIFY row_number() OVER (PARTITION BY meshblock_id ORDER BY distance_m, centrename) = 1)
    """,
    """
    SELECT meshblock_id, dwellings,
           CASE WHEN meshblock_id IN (SELECT meshblock_id FROM origin_points) THEN 'out_of_reach'
                WHEN meshblock_id IN (SELECT meshblock_id FROM origins) THEN 'no_coordinates'
                ELSE 'no_origin' END AS reason,
           closest_centre, distance_m
    FROM (FROM sizes ANTI JOIN cells USING (meshblock_id)) LEFT JOIN closest USING (meshblock_id)
    """,
)


def unserved_clusters(spark: SparkSession, data_folder: str) -> DataFrame:
    """Cluster the meshblocks without access into connected components, linking those at most 800 m apart."""
    data = StudyData(spark, data_folder)
    return spatial.unserved_clusters(
        Access.delivered(data), data.origins, data.meshblocks
    )


UNSERVED_CLUSTERS_SQL = build_sql(
    CELLS_CTE,
    HOMES_CTE,
    POINTS_CTE,
    f"""
    unserved AS (FROM positions ANTI JOIN cells USING (meshblock_id)),
    links AS (SELECT a.meshblock_id AS a, b.meshblock_id AS b FROM unserved a JOIN unserved b ON {DISTANCE_EXPR} <= 800)
    """,
    build_components_cte("SELECT meshblock_id FROM unserved"),
    """
    SELECT id AS meshblock_id, least_id AS cluster_id, count(*) OVER (PARTITION BY least_id) AS cluster_size,
           sum(coalesce(dwellings, 0)) OVER (PARTITION BY least_id)::BIGINT AS cluster_dwellings
    FROM components LEFT JOIN sizes ON sizes.meshblock_id = id
    """,
)
