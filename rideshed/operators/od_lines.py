"""Parse and validate origin-destination (OD) lines and reduce them to a travel time matrix."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rideshed.functions.numbers import finite, is_finite
from rideshed.functions.times import (
    departure_string_variants,
    timestamp_ntz_literal,
    parse_departure,
    slot_time,
)
from rideshed.operators.lookups import flag_matching_keys, join_lookup
from rideshed.settings import Period
from rideshed.sources.schemas import OD_LINES

MATRIX_KEY = ("meshblock_id", "centre_name", "time_of_day")


def parse_departures(lines: DataFrame) -> DataFrame:
    """Parse ``time_of_day`` to a timestamp, or null if malformed. Non-string input is returned unchanged."""
    if dict(lines.dtypes)["time_of_day"] != "string":
        return lines
    # The generator blocks predicate pushdown, so the string is parsed once rather than once per filter.
    return lines.withColumn(
        "time_of_day", F.explode(F.array(parse_departure("time_of_day")))
    )


def is_valid_line(departure: Column) -> Column:
    """Return a predicate for lines with all required matrix fields. ``stop_id`` may be null."""
    has_keys = F.expr("meshblock_id IS NOT NULL AND centre_name IS NOT NULL")
    return has_keys & is_finite("total_minutes") & departure.isNotNull()


def filter_valid_lines(lines: DataFrame) -> DataFrame:
    """Parse departures and keep lines with a meshblock, centre, departure and finite travel time."""
    return parse_departures(lines).filter(is_valid_line(F.col("time_of_day")))


def may_depart_within(lines: DataFrame, start: datetime, end: datetime) -> Column:
    """Return a pushdown predicate that keeps all lines in a window. Raw strings are compared by date only."""
    if dict(lines.dtypes)["time_of_day"] == "string":
        return F.col("time_of_day").between(f"{start.date()} ", f"{end.date()}~")
    return F.col("time_of_day").between(
        timestamp_ntz_literal(start), timestamp_ntz_literal(end)
    )


def departure_grid(spark: SparkSession, period: Period) -> DataFrame:
    """Return one row per departure ``slot`` in the period, with its ``time_of_day``."""
    slots = spark.range(period.n_slots, numPartitions=1).selectExpr("int(id) AS slot")
    return slots.withColumn("time_of_day", slot_time(period))


def filter_lines_on_grid(lines: DataFrame, period: Period) -> DataFrame:
    """Keep valid lines that depart exactly at a ``slot`` of the period.

    Raw lines are joined on the few string formats of each slot, which is cheaper than parsing them.
    The size of the broadcast grid depends only on the period, not on the data volume.
    """
    grid = departure_grid(lines.sparkSession, period)
    window_filter = may_depart_within(lines, period.start, period.end)
    if dict(lines.dtypes)["time_of_day"] == "string":
        grid = grid.withColumn(
            "given", F.explode(departure_string_variants("time_of_day"))
        )
    else:
        grid = grid.withColumn("given", F.col("time_of_day"))
    candidates = lines.filter(
        window_filter & is_valid_line(F.col("time_of_day"))
    ).withColumnRenamed("time_of_day", "given")
    return candidates.join(F.broadcast(grid), "given").drop("given")


def listed_centres(centres: DataFrame) -> DataFrame:
    """Return the distinct non-null ``centre_name`` values in the centres table."""
    return centres.selectExpr("centrename AS centre_name").dropna().distinct()


def filter_listed_centres(df: DataFrame, centres: DataFrame) -> DataFrame:
    """Keep rows whose ``centre_name`` is in the centres table."""
    return join_lookup(df, listed_centres(centres), ["centre_name"], "left_semi")


def _first_line(*order_by: Column | str, carry: Sequence[str] = ()) -> Column:
    return F.min(F.struct(*order_by, F.isnull("stop_id"), "stop_id", *carry))


def get_fastest_lines(lines: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Return the fastest valid line per meshblock, centre and departure, with the group size as ``n_lines``.

    Ties are broken by the smallest ``stop_id``, nulls last. ``extra_keys`` lists additional
    grouping columns.
    """
    return (
        filter_valid_lines(lines)
        .groupBy(*MATRIX_KEY, *extra_keys)
        .agg(_first_line("total_minutes").alias("best"), F.count("*").alias("n_lines"))
        .select(
            *extra_keys,
            "meshblock_id",
            "centre_name",
            "best.stop_id",
            "time_of_day",
            "best.total_minutes",
            "n_lines",
        )
    )


def get_latest_solve_lines(lines: DataFrame) -> DataFrame:
    """Return the fastest valid line from the latest solve per origin, meshblock, centre and departure."""
    latest_first = F.expr("TIMESTAMP_NTZ '1970-01-01' - solved_at")
    return (
        filter_valid_lines(lines)
        .groupBy("origin_oid", *MATRIX_KEY)
        .agg(
            _first_line(latest_first, "total_minutes", carry=["solved_at"]).alias(
                "best"
            )
        )
        .select(
            "origin_oid",
            *MATRIX_KEY[:2],
            "best.stop_id",
            "time_of_day",
            "best.total_minutes",
            "best.solved_at",
        )
    )


def validate_lines(
    lines: DataFrame, meshblocks: DataFrame, centres: DataFrame, cutoff_minutes: float
) -> DataFrame:
    """Add a ``verdict`` column to raw solver lines: the first failed validation check, or ``ok``."""
    flagged = flag_matching_keys(
        lines, "meshblock_id", meshblocks.select("mb_code16"), "known_meshblock"
    )
    flagged = flag_matching_keys(
        flagged, "centre_name", centres.select("centrename"), "known_centre"
    )
    verdict = (
        F.when(
            ~is_valid_line(F.col("time_of_day")) | F.isnull("stop_id"), "missing_value"
        )
        .when(parse_departure("time_of_day").isNull(), "bad_time")
        .when(~F.col("total_minutes").between(0, cutoff_minutes), "out_of_range")
        .when(~F.col("known_meshblock"), "unknown_meshblock")
        .when(~F.col("known_centre"), "unknown_centre")
        .otherwise("ok")
    )
    return flagged.select(*lines.columns, verdict.alias("verdict"))


def count_verdicts(validated: DataFrame) -> DataFrame:
    """Count total lines and duplicate lines per batch and verdict."""
    counts = (
        validated.withColumn("total_minutes", finite("total_minutes"))
        .groupBy(*OD_LINES.names, "verdict")
        .count()
    )
    return counts.groupBy("batch_id", "verdict").agg(
        F.sum("count").alias("n_lines"), F.sum(F.col("count") - 1).alias("n_repeats")
    )
