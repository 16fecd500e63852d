"""Travel times over a period, stored as intervals (spells) of departures that share a fastest journey.

An interval covers the slots ``first_slot`` to ``last_slot``. Either all of them take ``walk_s``, or all
arrive ``arrive_s`` seconds after the period's start; the other column is null.

Internally, each candidate journey is bit-packed into a long (``offer``), with its seconds in the high
bits and its destination's rank in the low bits, so ``min`` picks the fastest and breaks ties by rank.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rideshed.functions.times import slot_time
from rideshed.operators.targets import RANK_BITS
from rideshed.settings import Period

MAX_SPAN_S = 2 ** (62 - RANK_BITS)
SLOTS_PER_WORD = 62
MAX_PREFORMATTED_VALUES = 20_000


def compute_fastest_intervals(
    transit_df: DataFrame,
    walk_df: DataFrame,
    keys: list[str],
    period: Period,
    cutoff_s: int,
    partition_keys: Sequence[str] = (),
) -> DataFrame:
    """Compute the fastest-journey intervals within the cutoff per ``keys`` value, with the destination's ``rank``.

    ``transit_df`` holds journeys with ``leave_s`` and ``arrive_s``; ``walk_df`` holds journeys with ``walk_s``.
    ``partition_keys`` is a subset of ``keys`` to partition the result by, without an extra shuffle.
    """
    first_s = period.first_s
    step_s = period.step_s
    last_slot = period.n_slots - 1

    # Assign each ride to the last departure slot that can catch it. Walks get a sentinel slot after all departures.
    rides = (
        transit_df.filter(f"leave_s >= {first_s}")
        .selectExpr(
            "*", f"least((leave_s - {first_s}) DIV {step_s}, {last_slot}) AS slot"
        )
        .filter(f"arrive_s <= {first_s} + slot * {step_s} + {cutoff_s}")
        .selectExpr(
            *keys,
            "slot",
            f"shiftleft(arrive_s - {first_s}, {RANK_BITS}) + rank AS offer",
        )
    )
    walks = walk_df.selectExpr(
        *keys,
        f"{last_slot + 1}L AS slot",
        f"shiftleft(walk_s, {RANK_BITS}) + rank AS offer",
    )
    candidates = rides.unionByName(walks).repartition(*partition_keys or keys)
    candidates = candidates.groupBy(*keys, "slot").agg(F.min("offer").alias("offer"))

    # Each candidate covers the slots after the previous candidate's, using the best ride at or after its own slot.
    latest_first = Window.partitionBy(*keys).orderBy(F.desc("slot"))
    running_window = latest_first.rowsBetween(Window.unboundedPreceding, 0)
    intervals = candidates.select(
        *keys,
        (F.lead("slot", 1, -1).over(latest_first) + 1).alias("low"),
        F.expr(f"least(slot, {last_slot}) AS high"),
        F.expr(f"min(if(slot <= {last_slot}, offer, NULL))")
        .over(running_window)
        .alias("ride"),
        F.expr(f"min(if(slot > {last_slot}, offer, NULL))")
        .over(running_window)
        .alias("walk"),
    )
    return _split_walk_and_ride_intervals(intervals, keys, period, cutoff_s)


def _split_walk_and_ride_intervals(
    intervals: DataFrame, keys: list[str], period: Period, cutoff_s: int
) -> DataFrame:
    """Split each interval at the first slot where the ride, including the wait, beats the walk or meets the cutoff."""
    threshold = f"coalesce(walk, {((cutoff_s + 1) << RANK_BITS) - 1})"
    split_slot = f"coalesce(floor(shiftright(ride - {threshold}, {RANK_BITS}) / {period.step_s}) + 1, {period.n_slots})"
    subintervals = "stack(2, low, least(high, switch - 1), walk, true, greatest(low, switch), high, ride, false)"
    seconds = f"shiftright(offer, {RANK_BITS})"
    return (
        intervals.selectExpr("*", f"{split_slot} AS switch")
        .selectExpr(*keys, f"{subintervals} AS (first_slot, last_slot, offer, on_foot)")
        .filter("first_slot <= last_slot")
        .selectExpr(
            *keys,
            "first_slot",
            "last_slot",
            f"offer % {2**RANK_BITS} AS rank",
            f"if(on_foot, {seconds}, NULL) AS walk_s",
            f"if(on_foot, NULL, {seconds}) AS arrive_s",
        )
    )


def explode_intervals(intervals: DataFrame, period: Period) -> DataFrame:
    """Explode intervals to one row per departure, with ``slot``, ``time_of_day`` and ``total_minutes``."""
    return (
        _explode_slots(intervals, period)
        .withColumns(
            {
                "total_minutes": F.expr("travel_s / 60D"),
                "time_of_day": slot_time(period),
            }
        )
        .drop("travel_s")
    )


def explode_intervals_for_csv(
    intervals: DataFrame, period: Period, cutoff_s: int
) -> DataFrame:
    """Like ``explode_intervals``, but with departures and minutes preformatted as strings for CSV output.

    Formatting is much of the per-row cost, so each possible value is formatted once into a lookup array.
    If there are too many values, formatting is left to the CSV writer.
    """
    if period.n_slots + cutoff_s > MAX_PREFORMATTED_VALUES:
        return explode_intervals(intervals, period)
    times = (
        period.start + timedelta(seconds=slot * period.step_s)
        for slot in range(period.n_slots)
    )
    departures = F.split(
        F.lit(",".join(time.isoformat(" ", "seconds") for time in times)), ","
    )
    minutes = F.split(
        F.lit(",".join(str(seconds / 60) for seconds in range(cutoff_s + 1))), ","
    )
    formatted_cols = {
        "total_minutes": minutes[F.expr("int(travel_s)")],
        "time_of_day": departures[F.col("slot")],
    }
    return (
        _explode_slots(intervals, period).withColumns(formatted_cols).drop("travel_s")
    )


def _explode_slots(intervals: DataFrame, period: Period) -> DataFrame:
    return (
        intervals.selectExpr(
            "*", "explode(sequence(int(first_slot), int(last_slot))) AS slot"
        )
        .selectExpr(
            "*", f"coalesce(walk_s, arrive_s - slot * {period.step_s}L) AS travel_s"
        )
        .drop("first_slot", "last_slot", "walk_s", "arrive_s")
    )


def count_failed_departures(
    locations: DataFrame, intervals: DataFrame, keys: Sequence[str], period: Period
) -> DataFrame:
    """Return ``n_failed`` and ``first_failed`` for each location that has departures with no journey.

    Departures are encoded as a bitset of a few words per location, so intervals merge without exploding to slots.
    """
    width = SLOTS_PER_WORD

    def to_bitmasks(df: DataFrame) -> DataFrame:
        low = f"greatest(first_slot - word * {width}, 0)"
        high = f"least(last_slot + 1 - word * {width}, {width})"
        words = df.selectExpr(
            "*",
            f"explode(sequence(first_slot DIV {width}, last_slot DIV {width})) AS word",
        )
        return words.selectExpr(
            *keys,
            "word",
            f"shiftleft(1L, int({high})) - shiftleft(1L, int({low})) AS bits",
        )

    served = (
        to_bitmasks(intervals)
        .groupBy(*keys, "word")
        .agg(F.bit_or("bits").alias("served"))
    )
    expected = to_bitmasks(
        locations.selectExpr(
            *keys, "0 AS first_slot", f"{period.n_slots - 1} AS last_slot"
        ).distinct()
    )
    return (
        expected.join(served, [*keys, "word"], "left")
        .selectExpr(*keys, "word", "bits ^ coalesce(served, 0) AS failed")
        .filter("failed != 0")
        .groupBy(*keys)
        .agg(
            F.expr("sum(bit_count(failed)) AS n_failed"),
            F.expr(f"min(word * {width} + bit_count((failed & -failed) - 1)) AS slot"),
        )
        .select(*keys, "n_failed", slot_time(period).alias("first_failed"))
    )
