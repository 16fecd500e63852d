"""Study pipeline stages, and jobs that write and validate a travel time matrix."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rideshed.operators.od_lines import parse_departures
from rideshed.operators.service_area import (
    centre_service_area,
    match_lines_to_scenarios,
)
from rideshed.operators.summary import compute_group_access
from rideshed.operators.validation import audit_keys
from rideshed.plans import deliveries, stages
from rideshed.plans.matrix_run import MatrixRun
from rideshed.queries.definitions import (
    AREAS_CTE,
    FASTEST_CTE,
    LINES_CTE,
    MATRIX_COLUMNS,
    build_sql,
)
from rideshed.session import make_scratch_path
from rideshed.settings import CentreGroup
from rideshed.sources.matrix_table import MatrixTable
from rideshed.sources.schemas import MATRIX
from rideshed.sources.tables import StudyData

EXAMPLE_CENTRE = "Town Centre"
FIRST_HOUR = (datetime(2019, 11, 4, 7), datetime(2019, 11, 4, 8))
EXAMPLE_GROUPS = (
    CentreGroup("Shortlist", centres=(EXAMPLE_CENTRE,)),
    CentreGroup("All"),
    CentreGroup("Major", pattern="Metro|Strategic"),
    CentreGroup("Airport", pattern="^Airport"),
)


def generate_scratch_table_name() -> str:
    return f"matrix_{uuid.uuid4().hex}"


def make_scratch_table(spark: SparkSession) -> MatrixTable:
    return MatrixTable(
        spark, generate_scratch_table_name(), make_scratch_path(spark, "matrix-table")
    )


def travel_time_matrix(spark: SparkSession, data_folder: str) -> DataFrame:
    """Stage 1: compute the minimum travel time per meshblock and centre at each minute of the morning peak."""
    data = StudyData(spark, data_folder)
    run = MatrixRun(
        data.origins,
        data.destinations,
        data.network,
        make_scratch_path(spark, "matrix-run"),
    )
    run.compute()
    return run.matrix()


def service_area(spark: SparkSession, data_folder: str) -> DataFrame:
    """Stage 3: aggregate the delivered OD lines that match each scenario by meshblock and centre."""
    data = StudyData(spark, data_folder)
    table = deliveries.compact_matrix(data.od_lines, make_scratch_table(spark))
    return stages.build_service_areas(
        table, data.centres, data.scenarios, make_scratch_path(spark, "service-areas")
    )


SERVICE_AREA_SQL = build_sql(AREAS_CTE, "FROM areas")


def accessibility_study(spark: SparkSession, data_folder: str) -> DataFrame:
    """Run all four stages, from input points and timetable to the share of dwellings with access per district."""
    data = StudyData(spark, data_folder)
    return stages.run_study(
        data,
        make_scratch_path(spark, "study"),
        table_name=generate_scratch_table_name(),
    )


def write_matrix_buckets(spark: SparkSession, data_folder: str) -> DataFrame:
    """Deduplicate the delivered OD lines, keeping the fastest stop, and export them as CSV per origin ID range."""
    data = StudyData(spark, data_folder)
    return deliveries.export_matrix(
        data.od_lines, data.origins, make_scratch_path(spark, "matrix-files")
    )


WRITE_MATRIX_BUCKETS_SQL = build_sql(
    LINES_CTE,
    "bounds AS (SELECT min(oid) AS first_id FROM origins)",
    f"""
    SELECT first_id + 1000 * floor((origin_oid - first_id) / 1000)::BIGINT AS range_start,
           range_start + 1000 AS range_end, {MATRIX_COLUMNS}
    FROM usable, bounds
    QUALIFY row_number() OVER (
        PARTITION BY range_start, meshblock_id, centre_name, time_of_day ORDER BY total_minutes, stop_id NULLS LAST) = 1
    """,
)


def compact_matrix(spark: SparkSession, data_folder: str) -> DataFrame:
    """Write the delivered OD lines to a table, keeping only the fastest stop per meshblock, centre and departure."""
    return deliveries.compact_matrix(
        StudyData(spark, data_folder).od_lines, make_scratch_table(spark)
    ).read()


COMPACT_MATRIX_SQL = build_sql(FASTEST_CTE, "FROM fastest")


def query_matrix_table(spark: SparkSession, data_folder: str) -> DataFrame:
    """Query the matrix table for one centre's service area in the first hour, with a 27-minute budget."""
    lines = parse_departures(StudyData(spark, data_folder).od_lines).select(
        *MATRIX.names
    )
    return centre_service_area(
        make_scratch_table(spark).replace(lines).read(), EXAMPLE_CENTRE, *FIRST_HOUR, 27
    )


QUERY_MATRIX_TABLE_SQL = build_sql(
    LINES_CTE,
    """
    SELECT meshblock_id, centre_name, count(*) AS n, max(total_minutes) AS max_time, min(total_minutes) AS min_time,
           row_number() OVER (ORDER BY meshblock_id) AS row_no
    FROM usable
    WHERE centre_name = 'Town Centre' AND total_minutes <= 27
      AND time_of_day BETWEEN '2019-11-04 07:00:00' AND '2019-11-04 08:00:00'
    GROUP BY meshblock_id, centre_name
    """,
)


def validate_od_lines(spark: SparkSession, data_folder: str) -> DataFrame:
    """Write valid OD lines, quarantine invalid ones, and return counts per batch and validation status."""
    data = StudyData(spark, data_folder)
    return deliveries.validate_lines(
        data.od_lines,
        data.meshblocks,
        data.centres,
        make_scratch_path(spark, "validation"),
    )


VALIDATE_OD_LINES_SQL = build_sql(
    LINES_CTE,
    """
    SELECT batch_id,
           CASE WHEN meshblock_id IS NULL OR centre_name IS NULL OR stop_id IS NULL
                     OR time_text IS NULL OR total_minutes IS NULL THEN 'missing_value'
                WHEN time_of_day IS NULL THEN 'bad_time'
                WHEN total_minutes NOT BETWEEN 0 AND 30 THEN 'out_of_range'
                WHEN NOT EXISTS (FROM meshblocks WHERE mb_code16 = meshblock_id) THEN 'unknown_meshblock'
                WHEN NOT EXISTS (FROM centres WHERE centrename = centre_name) THEN 'unknown_centre'
                ELSE 'ok' END AS verdict,
           count(*) AS n_lines, count(*) - count(DISTINCT lines) AS n_repeats
    FROM lines GROUP BY 1, 2
    """,
)


def input_key_audit(spark: SparkSession, data_folder: str) -> DataFrame:
    """Find unmatched and duplicate join keys that would silently distort the access summary."""
    return audit_keys(StudyData(spark, data_folder))


def _build_unmatched_keys_sql(
    issue: str, table: str, key: str, reference_table: str, reference_key: str
) -> str:
    return f"""
    UNION ALL SELECT '{issue}', a.{key}, count(*) FROM {table} a ANTI JOIN {reference_table} b ON a.{key} = b.{reference_key}
    WHERE a.{key} IS NOT NULL GROUP BY 2"""


INPUT_KEY_AUDIT_SQL = f"""
    SELECT 'repeated_meshblock' AS issue, mb_code16 AS key_value, count(*) AS n_rows
    FROM meshblocks GROUP BY 2 HAVING count(mb_code16) > 1
    UNION ALL SELECT 'repeated_centre', centrename, count(*) FROM centres GROUP BY 2 HAVING count(centrename) > 1
    {_build_unmatched_keys_sql("meshblock_without_origin", "meshblocks", "mb_code16", "origins", "meshblock_id")}
    {_build_unmatched_keys_sql("origin_without_meshblock", "origins", "meshblock_id", "meshblocks", "mb_code16")}
    {_build_unmatched_keys_sql("line_without_meshblock", "od_lines", "meshblock_id", "meshblocks", "mb_code16")}
    {_build_unmatched_keys_sql("centre_without_stop", "centres", "centrename", "destinations", "centrename")}
    {_build_unmatched_keys_sql("stop_without_centre", "destinations", "centrename", "centres", "centrename")}
    {_build_unmatched_keys_sql("line_without_centre", "od_lines", "centre_name", "centres", "centrename")}
"""


def centre_group_access(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the meshblocks with access to centre groups defined by name lists or type patterns."""
    data = StudyData(spark, data_folder)
    return compute_group_access(
        match_lines_to_scenarios(data.od_lines, data.centres, data.scenarios),
        data.centres,
        EXAMPLE_GROUPS,
    )


CENTRE_GROUP_ACCESS_SQL = build_sql(
    AREAS_CTE,
    """
    members AS (
        SELECT centrename AS centre_name, 'All' AS centre_type FROM centres
        UNION SELECT centrename, 'Shortlist' FROM centres WHERE centrename = 'Town Centre'
        UNION SELECT centrename, 'Major' FROM centres WHERE regexp_matches(centretype, 'Metro|Strategic')
        UNION SELECT centrename, 'Airport' FROM centres WHERE regexp_matches(centretype, '^Airport'))
    """,
    "SELECT DISTINCT meshblock_id, label, centre_type, waiting_minutes FROM areas JOIN members USING (centre_name)",
)
