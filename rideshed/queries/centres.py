"""Centre-level reports on the input OD lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rideshed.analysis import centres
from rideshed.analysis.access import Access
from rideshed.queries.definitions import CELLS_CTE, HOMES_CTE, build_sql
from rideshed.sources.tables import StudyData


def centre_catchments(spark: SparkSession, data_folder: str) -> DataFrame:
    """Count the dwellings that can reach each centre, that reach it fastest, and that can reach no other."""
    data = StudyData(spark, data_folder)
    return centres.centre_catchments(
        Access.delivered(data), data.centres, data.meshblocks
    )


CENTRE_CATCHMENTS_SQL = build_sql(
    CELLS_CTE,
    HOMES_CTE,
    """
    ranked AS (
        SELECT *, row_number() OVER (PARTITION BY meshblock_id ORDER BY min_time, centre_name) AS place,
               count(*) OVER (PARTITION BY meshblock_id) AS choices
        FROM pairs LEFT JOIN sizes USING (meshblock_id))
    """,
    """
    SELECT centre_name, count(meshblock_id) AS n_meshblocks, coalesce(sum(dwellings), 0)::BIGINT AS dwellings,
           coalesce(sum(dwellings) FILTER (place = 1), 0)::BIGINT AS nearest_dwellings,
           coalesce(sum(dwellings) FILTER (choices = 1), 0)::BIGINT AS exclusive_dwellings
    FROM (SELECT DISTINCT centrename AS centre_name FROM centres WHERE centrename IS NOT NULL)
    LEFT JOIN ranked USING (centre_name) GROUP BY 1
    """,
)


def catchment_overlap(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the pairs of centres with overlapping catchments."""
    data = StudyData(spark, data_folder)
    return centres.catchment_overlap(Access.delivered(data), data.meshblocks)


CATCHMENT_OVERLAP_SQL = build_sql(
    CELLS_CTE,
    HOMES_CTE,
    "members AS (SELECT meshblock_id, centre_name, count(*) OVER (PARTITION BY centre_name) AS size FROM pairs)",
    """
    SELECT a.centre_name AS centre_a, b.centre_name AS centre_b, count(*) AS shared_meshblocks,
           coalesce(sum(dwellings), 0)::BIGINT AS shared_dwellings, count(*) / (a.size + b.size - count(*)) AS jaccard
    FROM members a JOIN members b USING (meshblock_id) LEFT JOIN sizes USING (meshblock_id)
    WHERE a.centre_name < b.centre_name GROUP BY 1, 2, a.size, b.size
    """,
)


def gateway_stops(spark: SparkSession, data_folder: str) -> DataFrame:
    """Count how often each stop provides the fastest route to each centre."""
    return centres.gateway_stops(Access.delivered(StudyData(spark, data_folder)))


GATEWAY_STOPS_SQL = build_sql(
    CELLS_CTE,
    """
    SELECT centre_name, stop_id, count(*) AS n_cells, count(DISTINCT meshblock_id) AS n_meshblocks,
           avg(total_minutes) AS mean_minutes, count(*) / sum(count(*)) OVER (PARTITION BY centre_name) AS centre_share
    FROM cells WHERE stop_id IS NOT NULL GROUP BY 1, 2
    """,
)


def greedy_centre_cover(spark: SparkSession, data_folder: str) -> DataFrame:
    """Greedily select the ten centres that each cover the most additional dwellings."""
    data = StudyData(spark, data_folder)
    return centres.greedy_centre_cover(Access.delivered(data), data.meshblocks)


def approx_catchment_sizes(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the approximate number of meshblocks that can reach each centre in each scenario."""
    data = StudyData(spark, data_folder)
    return centres.approx_catchment_sizes(data.od_lines, data.centres, data.scenarios)


def approx_time_quantiles(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return approximate quantiles of the input travel times per centre and day."""
    return centres.approx_time_quantiles(StudyData(spark, data_folder).od_lines)
