"""Service areas: the meshblocks that reach a centre in each scenario, with departure counts and travel times."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rideshed.execution import checkpoint
from rideshed.functions.numbers import is_finite, travel_budget
from rideshed.functions.times import timestamp_ntz_literal, window_label
from rideshed.operators.lookups import join_lookup
from rideshed.operators.od_lines import (
    MATRIX_KEY,
    may_depart_within,
    filter_listed_centres,
    filter_valid_lines,
    parse_departures,
)
from rideshed.operators.sequences import with_row_numbers
from rideshed.settings import THRESHOLD_MINUTES
from rideshed.sources.schemas import SCENARIOS, SERVICE_AREA

PAIR_KEY = ("meshblock_id", "centre_name")
SERVICE_AREA_KEY = (*PAIR_KEY, *SCENARIOS.names)


def matches_centre(centre_name: str) -> Column:
    """Return a predicate for an exact match on ``centre_name``."""
    return F.col("centre_name") == centre_name


def departs_within(start: datetime, end: datetime) -> Column:
    """Return a predicate for departures between ``start`` and ``end``, inclusive."""
    return F.col("time_of_day").between(
        timestamp_ntz_literal(start), timestamp_ntz_literal(end)
    )


def filter_by_departure_window(
    lines: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return parsed lines that depart in the window. Other dates are filtered at the file scan, before parsing."""
    return parse_departures(lines.filter(may_depart_within(lines, start, end))).filter(
        departs_within(start, end)
    )


def within_budget(budget_minutes: float) -> Column:
    """Return a predicate for finite travel times of at most ``budget_minutes``."""
    return is_finite("total_minutes") & (F.col("total_minutes") <= budget_minutes)


def scenario_budgets(scenarios: DataFrame, threshold_minutes: float) -> DataFrame:
    """Return the distinct valid scenarios with their ``label`` and ``budget_minutes``."""
    return (
        scenarios.filter(is_finite("waiting_minutes"))
        .filter("start_time <= end_time")
        .select(*SCENARIOS.names)
        .distinct()
        .withColumns(
            {
                "label": window_label(),
                "budget_minutes": travel_budget(threshold_minutes),
            }
        )
    )


def join_scenarios(
    df: DataFrame, scenarios: DataFrame, threshold_minutes: float = THRESHOLD_MINUTES
) -> DataFrame:
    """Join each parsed row to every scenario whose window and travel budget it satisfies.

    Scenarios are exploded to one row per date they cover, which makes this an equi-join.
    """
    by_date = scenario_budgets(scenarios, threshold_minutes).withColumn(
        "travel_date", F.expr("explode(sequence(date(start_time), date(end_time)))")
    )
    return (
        join_lookup(
            df.withColumn("travel_date", F.expr("date(time_of_day)")),
            checkpoint(by_date),
            ["travel_date"],
        )
        .filter(
            "time_of_day BETWEEN start_time AND end_time AND total_minutes <= budget_minutes"
        )
        .drop("travel_date")
    )


def match_lines_to_scenarios(
    lines: DataFrame,
    centres: DataFrame,
    scenarios: DataFrame,
    threshold_minutes: float = THRESHOLD_MINUTES,
) -> DataFrame:
    """Join the valid lines for listed centres to every matching scenario."""
    candidates = filter_listed_centres(
        _prefilter_by_scenario_bounds(lines, scenarios, threshold_minutes), centres
    )
    return join_scenarios(candidates, scenarios, threshold_minutes)


def _prefilter_by_scenario_bounds(
    lines: DataFrame, scenarios: DataFrame, threshold_minutes: float
) -> DataFrame:
    """Keep valid lines within the scenarios' overall bounds. Unlike the join, these filters push down to the scan."""
    start, end, min_wait = (
        scenarios.filter(is_finite("waiting_minutes"))
        .agg(F.min("start_time"), F.max("end_time"), F.min("waiting_minutes"))
        .first()
    )
    if start is None or end is None:
        return filter_valid_lines(lines).limit(0)
    return filter_valid_lines(
        filter_by_departure_window(
            lines.filter(within_budget(threshold_minutes - min_wait)), start, end
        )
    )


def time_statistics(df: DataFrame, *keys: str) -> DataFrame:
    """Compute the row count and the maximum and minimum travel time per meshblock, centre and ``keys``."""
    return df.groupBy(*PAIR_KEY, *keys).agg(
        F.count("*").alias("n"),
        F.max("total_minutes").alias("max_time"),
        F.min("total_minutes").alias("min_time"),
    )


def service_area(
    matrix: DataFrame,
    centres: DataFrame,
    scenarios: DataFrame,
    threshold_minutes: float = THRESHOLD_MINUTES,
    repeated: DataFrame | Checkpoint | None = None,
) -> DataFrame:
    """Compute the matching departure count and travel time range per meshblock, listed centre and scenario.

    Duplicate rows for a departure in ``matrix`` count once, with the minimum travel time. The waiting
    allowance reduces the budget and is not added to the travel times. All centres and scenarios share
    one scan of the matrix.

    If only some meshblocks can have duplicate rows for a departure, ``repeated`` lists their ``meshblock_id``.
    All other rows then skip the deduplication shuffle and are aggregated map-side.
    """
    candidates = filter_listed_centres(
        _prefilter_by_scenario_bounds(matrix, scenarios, threshold_minutes), centres
    )
    to_dedupe = (
        candidates
        if repeated is None
        else join_lookup(candidates, repeated, ["meshblock_id"], "left_semi")
    )
    deduped = to_dedupe.groupBy(*MATRIX_KEY).agg(
        F.min("total_minutes").alias("total_minutes")
    )
    if repeated is not None:
        deduped = deduped.union(
            join_lookup(candidates, repeated, ["meshblock_id"], "left_anti").select(
                *deduped.columns
            )
        )
    matched = join_scenarios(deduped, scenarios, threshold_minutes)
    return time_statistics(matched, *SCENARIOS.names, "label").select(
        *SERVICE_AREA.names
    )


def centre_service_area(
    matrix: DataFrame,
    centre_name: str,
    start: datetime,
    end: datetime,
    budget_minutes: float,
) -> DataFrame:
    """Compute one centre's service area without deduplicating matrix rows, with ``row_no`` in meshblock order."""
    candidates = matrix.filter(
        matches_centre(centre_name) & within_budget(budget_minutes)
    )
    valid_lines = filter_valid_lines(filter_by_departure_window(candidates, start, end))
    return with_row_numbers(
        time_statistics(valid_lines).orderBy("meshblock_id"), "row_no"
    )


def mark_changes(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Compare service areas with a previous version and add ``change``: ``new``, ``changed`` or ``same``."""
    stats = F.struct("n", "max_time", "min_time")
    baseline = previous.select(*SERVICE_AREA_KEY, stats.alias("earlier"))
    change = (
        F.when(F.isnull("earlier"), "new")
        .when(F.col("earlier") == stats, "same")
        .otherwise("changed")
    )
    return current.join(baseline, list(SERVICE_AREA_KEY), "left").select(
        *SERVICE_AREA.names, change.alias("change")
    )
