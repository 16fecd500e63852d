"""District-level reports on the input OD lines for the morning peak."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rideshed.analysis import districts
from rideshed.analysis.access import Access
from rideshed.plans.reports import Study, write_scorecard
from rideshed.queries.definitions import CELLS_CTE, HOMES_CTE, MEMBERS_CTE, build_sql
from rideshed.session import make_scratch_path
from rideshed.sources.tables import StudyData


def _build_district_shares_sql(
    level_column: str, levels_sql: str, access_sql: str
) -> str:
    """Build the query for district access shares per level, given the distinct meshblocks with access at each."""
    return build_sql(
        CELLS_CTE,
        HOMES_CTE,
        f"levels AS ({levels_sql}), with_access AS ({access_sql})",
        f"""
        SELECT district, {level_column}, coalesce(sum(dwelling), 0)::BIGINT AS dwelling_with_access, total_dwelling,
               dwelling_with_access / nullif(total_dwelling, 0) AS access_share
        FROM (FROM totals, levels)
        LEFT JOIN (FROM with_access JOIN homes USING (meshblock_id)) USING (district, {level_column})
        GROUP BY district, {level_column}, total_dwelling
        """,
    )


def access_by_minute(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the share of dwellings with access per district and departure minute."""
    data = StudyData(spark, data_folder)
    return districts.access_by_minute(Access.delivered(data), data.meshblocks)


ACCESS_BY_MINUTE_SQL = _build_district_shares_sql(
    "time_of_day", "FROM departures", "FROM served"
)


def access_curve(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each district's share of dwellings with access for travel time budgets from 1 to 30 minutes."""
    data = StudyData(spark, data_folder)
    return districts.access_curve(Access.delivered(data), data.meshblocks)


ACCESS_CURVE_SQL = _build_district_shares_sql(
    "budget_minutes",
    "SELECT range::INT AS budget_minutes FROM range(1, 31)",
    "SELECT DISTINCT meshblock_id, budget_minutes FROM pairs JOIN levels ON min_time <= budget_minutes",
)


def access_reliability(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return district access shares when at least one, 25%, 50%, 75% or all of the departures must provide access."""
    data = StudyData(spark, data_folder)
    return districts.access_reliability(Access.delivered(data), data.meshblocks)


ACCESS_RELIABILITY_SQL = _build_district_shares_sql(
    "min_departures",
    "SELECT unnest([1, 31, 61, 91, 121]) AS min_departures",
    "SELECT meshblock_id, min_departures FROM served, levels GROUP BY 1, 2 HAVING count(*) >= min_departures",
)


def rolling_window_access(spark: SparkSession, data_folder: str) -> DataFrame:
    """Count the dwellings with access at any departure and at every departure in each 15-minute sliding window."""
    data = StudyData(spark, data_folder)
    return districts.rolling_window_access(Access.delivered(data), data.meshblocks)


ROLLING_WINDOW_ACCESS_SQL = build_sql(
    CELLS_CTE,
    HOMES_CTE,
    """
    starts AS (SELECT time_of_day AS window_start FROM departures WHERE time_of_day <= '2019-11-04 08:45:00'),
    hits AS (
        SELECT meshblock_id, window_start, count(*) AS n
        FROM served JOIN starts ON time_of_day BETWEEN window_start AND window_start + INTERVAL 15 MINUTE GROUP BY ALL)
    """,
    """
    SELECT district, window_start, coalesce(sum(dwelling), 0)::BIGINT AS dwelling_sometimes,
           sum(if(n = 16, dwelling, 0))::BIGINT AS dwelling_always, total_dwelling
    FROM (FROM totals, starts) LEFT JOIN (FROM hits JOIN homes USING (meshblock_id)) USING (district, window_start)
    GROUP BY ALL
    """,
)


def district_scorecard(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return district rankings with an access share column per centre type, and write them as CSV in rank order."""
    return write_scorecard(
        Study(StudyData(spark, data_folder), make_scratch_path(spark, "scorecard"))
    )


DISTRICT_SCORECARD_SQL = build_sql(
    CELLS_CTE,
    HOMES_CTE,
    MEMBERS_CTE,
    """
    reach AS (
        SELECT meshblock_id, list(centre_type) AS types, min(min_time) AS best
        FROM pairs JOIN members USING (centre_name) GROUP BY ALL),
    scores AS (
        SELECT district, total_dwelling,
               sum(if(list_contains(types, 'Strategic'), dwelling, 0)) / nullif(total_dwelling, 0) AS strategic_share,
               sum(if(list_contains(types, 'Metro'), dwelling, 0)) / nullif(total_dwelling, 0) AS metro_share,
               sum(if(best <= 30, dwelling, 0)) / nullif(total_dwelling, 0) AS any_share,
               sum(if(best <= 27, dwelling, 0)) / nullif(total_dwelling, 0) AS any_share_wait3
        FROM homes JOIN totals USING (district) LEFT JOIN reach USING (meshblock_id) GROUP BY 1, 2)
    """,
    """
    SELECT *, if(any_share IS NULL, NULL, rank() OVER (ORDER BY any_share DESC NULLS LAST)) AS district_rank FROM scores
    """,
)


def centre_choice(spark: SparkSession, data_folder: str) -> DataFrame:
    """Count dwellings by district and number of reachable centres."""
    data = StudyData(spark, data_folder)
    return districts.centre_choice(Access.delivered(data), data.meshblocks)


CENTRE_CHOICE_SQL = build_sql(
    CELLS_CTE,
    HOMES_CTE,
    "choices AS (SELECT meshblock_id, count(*) AS choices FROM pairs GROUP BY ALL)",
    """
    SELECT district, coalesce(choices.choices, 0) AS n_centres, count(*) AS n_rows, sum(dwelling)::BIGINT AS dwellings,
           sum(dwelling) / nullif(total_dwelling, 0) AS district_share
    FROM homes JOIN totals USING (district) LEFT JOIN choices USING (meshblock_id) GROUP BY 1, 2, total_dwelling
    """,
)


def access_inequality(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each district's dwelling-weighted Gini coefficient of the number of departures with access."""
    data = StudyData(spark, data_folder)
    return districts.access_inequality(Access.delivered(data), data.meshblocks)


ACCESS_INEQUALITY_SQL = build_sql(
    CELLS_CTE,
    HOMES_CTE,
    """
    weighted AS (
        SELECT district, dwelling AS w, (SELECT count(*) FROM served s WHERE s.meshblock_id = homes.meshblock_id) AS v
        FROM homes WHERE dwelling > 0),
    means AS (SELECT district, sum(w)::BIGINT AS total_dwelling, sum(w * v) / sum(w) AS mean FROM weighted GROUP BY 1),
    spreads AS (
        SELECT district, sum(a.w * b.w * abs(a.v - b.v)) AS spread
        FROM weighted a JOIN weighted b USING (district) GROUP BY 1)
    """,
    """
    SELECT district, total_dwelling, mean AS mean_departures, spread / nullif(2 * total_dwelling ^ 2 * mean, 0) AS gini
    FROM means JOIN spreads USING (district)
    """,
)


def district_centre_times(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return dwelling-weighted travel times from each district to each centre."""
    data = StudyData(spark, data_folder)
    return districts.district_centre_times(Access.delivered(data), data.meshblocks)


DISTRICT_CENTRE_TIMES_SQL = build_sql(
    CELLS_CTE,
    HOMES_CTE,
    """
    SELECT district, centre_name, sum(dwelling)::BIGINT AS dwellings,
           sum(dwelling * min_time) / nullif(dwellings, 0) AS best_minutes,
           sum(dwelling * mean_time) / nullif(dwellings, 0) AS usual_minutes
    FROM pairs JOIN homes USING (meshblock_id) WHERE district IS NOT NULL GROUP BY 1, 2
    """,
)


def sampled_access_share(spark: SparkSession, data_folder: str) -> DataFrame:
    """Estimate each district's mean access share from a sample of 30 of the 121 departures."""
    data = StudyData(spark, data_folder)
    return districts.sampled_access_share(Access.delivered(data), data.meshblocks)
