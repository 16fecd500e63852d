"""Intermediate tables of stages 3 and 4, for tracing a summary metric back to its source OD lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rideshed.execution import checkpoint, union_all
from rideshed.functions import times
from rideshed.operators import dwellings, service_area, summary
from rideshed.operators.lookups import join_lookup
from rideshed.operators.od_lines import (
    get_fastest_lines,
    filter_listed_centres,
    filter_valid_lines,
)
from rideshed.operators.sequences import with_row_numbers
from rideshed.queries.definitions import (
    AREAS_CTE,
    FASTEST_CTE,
    SCENARIO_PREDICATE,
    HOMES_CTE,
    LINES_CTE,
    MATRIX_COLUMNS,
    MEMBERS_CTE,
    SUMMARY_CTE,
    WINDOWS_CTE,
    build_sql,
)
from rideshed.queries.study import EXAMPLE_CENTRE, EXAMPLE_GROUPS, FIRST_HOUR
from rideshed.session import make_scratch_path
from rideshed.settings import CENTRE_TYPES, MORNING_PEAK, REGION_NAME
from rideshed.sources import service_area_files
from rideshed.sources.csv_files import read_csv, write_sorted_csv_parts
from rideshed.sources.schemas import MATRIX, SCENARIOS, SERVICE_AREA
from rideshed.sources.service_area_files import BY_CENTRE, COMBINED, SERVICE_AREA_ORDER
from rideshed.sources.tables import StudyData


def _get_usable_lines(data: StudyData) -> DataFrame:
    return filter_valid_lines(data.od_lines).select(*MATRIX.names)


def _get_service_areas(data: StudyData) -> DataFrame:
    return service_area.service_area(data.od_lines, data.centres, data.scenarios)


def _get_scenario_lines(data: StudyData) -> DataFrame:
    return service_area.match_lines_to_scenarios(
        data.od_lines, data.centres, data.scenarios
    )


def _get_type_access(data: StudyData) -> DataFrame:
    return summary.compute_group_access(
        _get_scenario_lines(data), data.centres, CENTRE_TYPES
    )


def _get_access_summary(data: StudyData) -> DataFrame:
    return summary.access_summary(
        _get_scenario_lines(data), data.centres, data.meshblocks
    )


def filter_centre(spark: SparkSession, data_folder: str) -> DataFrame:
    """Filter OD lines to a single centre by exact name match."""
    return _get_usable_lines(StudyData(spark, data_folder)).filter(
        service_area.matches_centre(EXAMPLE_CENTRE)
    )


FILTER_CENTRE_SQL = build_sql(
    LINES_CTE, f"SELECT {MATRIX_COLUMNS} FROM usable WHERE centre_name = 'Town Centre'"
)


def filter_time_window(spark: SparkSession, data_folder: str) -> DataFrame:
    """Filter OD lines to departures between 07:00 and 08:00 inclusive."""
    lines = service_area.filter_by_departure_window(
        StudyData(spark, data_folder).od_lines, *FIRST_HOUR
    )
    return filter_valid_lines(lines).select(*MATRIX.names)


FILTER_TIME_WINDOW_SQL = build_sql(
    LINES_CTE,
    f"SELECT {MATRIX_COLUMNS} FROM usable WHERE time_of_day BETWEEN '2019-11-04 07:00:00' AND '2019-11-04 08:00:00'",
)


def filter_travel_budget(spark: SparkSession, data_folder: str) -> DataFrame:
    """Filter OD lines to travel times of at most 27 minutes."""
    return _get_usable_lines(StudyData(spark, data_folder)).filter(
        service_area.within_budget(27)
    )


FILTER_TRAVEL_BUDGET_SQL = build_sql(
    LINES_CTE, f"SELECT {MATRIX_COLUMNS} FROM usable WHERE total_minutes <= 27"
)


def semi_join_centres(spark: SparkSession, data_folder: str) -> DataFrame:
    """Semi-join OD lines to the centres table, so that duplicate centres do not multiply rows."""
    data = StudyData(spark, data_folder)
    return filter_listed_centres(_get_usable_lines(data), data.centres).select(
        *MATRIX.names
    )


SEMI_JOIN_CENTRES_SQL = build_sql(
    LINES_CTE,
    f"SELECT {MATRIX_COLUMNS} FROM usable WHERE centre_name IN (SELECT centrename FROM centres)",
)


def join_scenarios(spark: SparkSession, data_folder: str) -> DataFrame:
    """Join each matrix row to every scenario whose departure window and travel time budget it satisfies."""
    data = StudyData(spark, data_folder)
    matched_lines = service_area.join_scenarios(
        get_fastest_lines(data.od_lines), data.scenarios
    )
    return matched_lines.select(*MATRIX.names, *SCENARIOS.names)


JOIN_SCENARIOS_SQL = build_sql(
    FASTEST_CTE,
    WINDOWS_CTE,
    f"SELECT {MATRIX_COLUMNS}, start_time, end_time, waiting_minutes FROM fastest JOIN windows ON {SCENARIO_PREDICATE}",
)


def travel_budget(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the travel time budget and the fastest journey's slack per OD pair and waiting allowance."""
    grouped_lines = _get_scenario_lines(StudyData(spark, data_folder)).groupBy(
        *service_area.PAIR_KEY, "waiting_minutes", "budget_minutes"
    )
    return grouped_lines.agg(
        F.expr("budget_minutes - min(total_minutes) AS spare_minutes")
    )


TRAVEL_BUDGET_SQL = build_sql(
    AREAS_CTE,
    """
    SELECT meshblock_id, centre_name, waiting_minutes, 30 - waiting_minutes AS budget_minutes,
           budget_minutes - min(min_time) AS spare_minutes
    FROM areas GROUP BY 1, 2, 3
    """,
)


def window_label(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the labelled departure windows in which each meshblock has access."""
    return (
        _get_scenario_lines(StudyData(spark, data_folder))
        .select("meshblock_id", "start_time", "end_time", "label")
        .distinct()
    )


WINDOW_LABEL_SQL = build_sql(
    AREAS_CTE, "SELECT DISTINCT meshblock_id, start_time, end_time, label FROM areas"
)


def service_area_stats(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute service areas directly from the delivered OD lines without writing any output."""
    return _get_service_areas(StudyData(spark, data_folder))


SERVICE_AREA_STATS_SQL = build_sql(AREAS_CTE, "FROM areas")


def sort_service_area(spark: SparkSession, data_folder: str) -> DataFrame:
    """Sort service areas by centre, scenario and meshblock ID (as a string), and add row numbers."""
    return with_row_numbers(
        _get_service_areas(StudyData(spark, data_folder)).orderBy(*SERVICE_AREA_ORDER),
        "position",
    )


SORT_SERVICE_AREA_SQL = build_sql(
    AREAS_CTE,
    """
    SELECT *, row_number() OVER (ORDER BY centre_name, start_time, end_time, waiting_minutes, meshblock_id) AS position
    FROM areas
    """,
)


def write_per_centre(spark: SparkSession, data_folder: str) -> DataFrame:
    """Write service areas as CSV per centre and read them back."""
    output_dir = make_scratch_path(spark, "service-areas")
    service_area_files.write_per_centre(
        _get_service_areas(StudyData(spark, data_folder)), output_dir
    )
    return read_csv(spark, f"{output_dir}/{BY_CENTRE}", SERVICE_AREA, may_be_empty=True)


WRITE_PER_CENTRE_SQL = build_sql(AREAS_CTE, "FROM areas")


def write_report_csv(spark: SparkSession, data_folder: str) -> DataFrame:
    """Write service areas as one combined CSV and read them back."""
    output_dir = make_scratch_path(spark, "service-areas")
    write_sorted_csv_parts(
        _get_service_areas(StudyData(spark, data_folder)),
        output_dir,
        COMBINED,
        SERVICE_AREA_ORDER,
    )
    return read_csv(spark, f"{output_dir}/{COMBINED}", SERVICE_AREA)


WRITE_REPORT_CSV_SQL = build_sql(AREAS_CTE, "FROM areas")


def match_centre_type(spark: SparkSession, data_folder: str) -> DataFrame:
    """Add strategic and metropolitan flags to each row of the centres table."""
    flag_columns = {
        f"is_{group.name.lower()}": summary.matches_group(group)
        for group in CENTRE_TYPES
        if group.pattern
    }
    return StudyData(spark, data_folder).centres.withColumns(flag_columns)


MATCH_CENTRE_TYPE_SQL = """
    SELECT *, centrename IS NOT NULL AND coalesce(contains(centretype, 'Strategic'), false) AS is_strategic,
           centrename IS NOT NULL AND coalesce(contains(centretype, 'Metro'), false) AS is_metro
    FROM centres
"""


def centres_by_type(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the centres of each reported type."""
    return summary.get_group_members(
        StudyData(spark, data_folder).centres, CENTRE_TYPES
    )


CENTRES_BY_TYPE_SQL = build_sql(
    MEMBERS_CTE, "FROM members WHERE centre_name IS NOT NULL"
)


def filter_centre_list(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the service areas for a single-centre list and for an empty list, which matches all centres."""
    data = StudyData(spark, data_folder)
    group_members = summary.get_group_members(
        data.centres, [group for group in EXAMPLE_GROUPS if group.pattern is None]
    )
    matched_areas = join_lookup(
        _get_service_areas(data), checkpoint(group_members), ["centre_name"]
    )
    return matched_areas.selectExpr(*SERVICE_AREA.names, "centre_type AS centre_list")


FILTER_CENTRE_LIST_SQL = build_sql(
    AREAS_CTE,
    """
    SELECT *, 'All' AS centre_list FROM areas
    UNION ALL SELECT *, 'Shortlist' FROM areas WHERE centre_name = 'Town Centre'
    """,
)


def join_centre_types(spark: SparkSession, data_folder: str) -> DataFrame:
    """Each service-area row once for every reported type that its centre has."""
    data = StudyData(spark, data_folder)
    areas_with_types = join_lookup(
        _get_service_areas(data),
        checkpoint(summary.get_group_members(data.centres, CENTRE_TYPES)),
        ["centre_name"],
    )
    return areas_with_types.select(*SERVICE_AREA.names, "centre_type")


JOIN_CENTRE_TYPES_SQL = build_sql(
    AREAS_CTE, MEMBERS_CTE, "FROM areas JOIN members USING (centre_name)"
)


def distinct_type_access(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the distinct meshblocks with access per window label, centre type and waiting allowance."""
    return _get_type_access(StudyData(spark, data_folder))


DISTINCT_TYPE_ACCESS_SQL = build_sql(SUMMARY_CTE, "FROM type_access")


def union_results(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute access separately for each centre type and union the results, keeping duplicates across types."""
    data = StudyData(spark, data_folder)
    areas = checkpoint(_get_service_areas(data)).frame
    return union_all(
        summary.compute_group_access(areas, data.centres, [group]).drop("centre_type")
        for group in CENTRE_TYPES
    )


UNION_RESULTS_SQL = build_sql(
    SUMMARY_CTE, "SELECT * EXCLUDE (centre_type) FROM type_access"
)


def join_meshblocks(spark: SparkSession, data_folder: str) -> DataFrame:
    """Join access rows to their district and dwelling count, dropping unmatched meshblocks."""
    data = StudyData(spark, data_folder)
    return _get_type_access(data).join(dwellings.homes(data.meshblocks), "meshblock_id")


JOIN_MESHBLOCKS_SQL = build_sql(
    SUMMARY_CTE,
    """
    SELECT type_access.*, district, sum(dwelling)::BIGINT AS dwellings, count(*) AS n_rows
    FROM type_access JOIN homes USING (meshblock_id) GROUP BY ALL
    """,
)


def district_total(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the total dwelling count per district."""
    return dwellings.district_totals(StudyData(spark, data_folder).meshblocks)


DISTRICT_TOTAL_SQL = build_sql(HOMES_CTE, "FROM totals")


def region_total(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the total dwelling count across all districts."""
    return dwellings.region_total(StudyData(spark, data_folder).meshblocks)


REGION_TOTAL_SQL = build_sql(
    HOMES_CTE,
    "SELECT coalesce(sum(total_dwelling), 0)::BIGINT AS total_dwelling FROM totals",
)


def tag_constants(spark: SparkSession, data_folder: str) -> DataFrame:
    """Add the study region and period to the district totals as literal columns."""
    period_columns = {
        "start_time": times.timestamp_ntz_literal(MORNING_PEAK.start),
        "end_time": times.timestamp_ntz_literal(MORNING_PEAK.end),
    }
    return district_total(spark, data_folder).withColumns(
        {"region": F.lit(REGION_NAME), **period_columns}
    )


TAG_CONSTANTS_SQL = build_sql(
    HOMES_CTE,
    """
    SELECT *, 'Greater Region' AS region,
           TIMESTAMP '2019-11-04 07:00:00' AS start_time, TIMESTAMP '2019-11-04 09:00:00' AS end_time
    FROM totals
    """,
)


def district_access(spark: SparkSession, data_folder: str) -> DataFrame:
    """Sum the dwellings with access per district, window label, centre type and waiting allowance."""
    data = StudyData(spark, data_folder)
    return (
        summary.sum_dwellings_with_access(_get_type_access(data), data.meshblocks)
        .filter("NOT is_region")
        .drop("is_region")
    )


DISTRICT_ACCESS_SQL = build_sql(
    SUMMARY_CTE,
    "SELECT * EXCLUDE (total_dwelling, is_region) FROM sums WHERE NOT is_region",
)


def region_access(spark: SparkSession, data_folder: str) -> DataFrame:
    """Sum the dwellings with access across the whole region."""
    data = StudyData(spark, data_folder)
    return (
        summary.sum_dwellings_with_access(_get_type_access(data), data.meshblocks)
        .filter("is_region")
        .drop("is_region")
    )


REGION_ACCESS_SQL = build_sql(
    SUMMARY_CTE,
    "SELECT * EXCLUDE (total_dwelling, is_region) FROM sums WHERE is_region",
)


def join_district_total(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return dwellings with access and total dwellings for each district."""
    return (
        _get_access_summary(StudyData(spark, data_folder))
        .filter("NOT is_region")
        .drop("access_percentage", "is_region")
    )


JOIN_DISTRICT_TOTAL_SQL = build_sql(
    SUMMARY_CTE, "SELECT * EXCLUDE (is_region) FROM sums WHERE NOT is_region"
)


def join_region_total(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return dwellings with access and total dwellings for the region."""
    return (
        _get_access_summary(StudyData(spark, data_folder))
        .filter("is_region")
        .drop("access_percentage", "is_region")
    )


JOIN_REGION_TOTAL_SQL = build_sql(
    SUMMARY_CTE, "SELECT * EXCLUDE (is_region) FROM sums WHERE is_region"
)


def union_district_region(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the district and regional aggregates in one table."""
    return _get_access_summary(StudyData(spark, data_folder)).drop("access_percentage")


UNION_DISTRICT_REGION_SQL = build_sql(SUMMARY_CTE, "FROM sums")


def access_share(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute the summary with access shares directly from the delivered OD lines without writing any output."""
    return _get_access_summary(StudyData(spark, data_folder))


ACCESS_SHARE_SQL = build_sql(SUMMARY_CTE, "FROM summary")


def sort_summary(spark: SparkSession, data_folder: str) -> DataFrame:
    """Sort and number the summary rows in report order: districts by key, then the region."""
    return with_row_numbers(
        _get_access_summary(StudyData(spark, data_folder)).orderBy(
            *summary.SUMMARY_ORDER
        ),
        "position",
    )


SORT_SUMMARY_SQL = build_sql(
    SUMMARY_CTE,
    """
    SELECT *, row_number() OVER (ORDER BY is_region, district, label, centre_type, waiting_minutes) AS position
    FROM summary
    """,
)
