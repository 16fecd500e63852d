"""Build timed stop events and legs from a GTFS feed's stop times and calendars."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rideshed.execution import checkpoint
from rideshed.functions.times import SECONDS_PER_DAY, parse_clock
from rideshed.operators.lookups import join_lookup
from rideshed.operators.sequences import with_running_aggregates
from rideshed.operators.service_days import service_days
from rideshed.settings import Period, Routing
from rideshed.sources.tables import Feed

MAX_GTFS_TIME_S = 2 * SECONDS_PER_DAY - 1
TIME_COLUMNS = ["arrival_s", "departure_s"]
RUN_KEYS = ["trip_id", "service_date"]


def stops(stop_times: DataFrame) -> DataFrame:
    """Return the distinct ``stop_id`` values served by any trip."""
    return stop_times.select("stop_id").distinct()


def parse_stop_times(stop_times: DataFrame) -> DataFrame:
    """Parse GTFS time strings into seconds as ``arrival_s`` and ``departure_s``, or null if malformed."""
    return stop_times.withColumns(
        {
            "arrival_s": parse_clock("arrival_time"),
            "departure_s": parse_clock("departure_time"),
        }
    )


def normalize_stop_times(stop_times: DataFrame) -> DataFrame:
    """Parse stop times to seconds and deduplicate. If only one of arrival and departure is valid, use it for both."""
    time_exprs = [
        "coalesce(arrival_s, departure_s) AS arrival_s",
        "coalesce(departure_s, arrival_s) AS departure_s",
    ]
    return (
        parse_stop_times(stop_times)
        .selectExpr("trip_id", "stop_sequence", "stop_id", *time_exprs)
        .distinct()
    )


def get_stop_events(
    feed: Feed, day: date, first_s: int, last_s: int, whole_trips: bool = False
) -> DataFrame:
    """Return the distinct stop events that arrive or depart within a time window, from any service day.

    The bounds and the ``arr_s`` and ``dep_s`` columns are seconds since midnight at the start of
    ``day``, so yesterday's 24:10:00 and today's 00:10:00 are both 600. Set ``whole_trips`` when
    downstream steps process events by trip, so that a large timetable is shuffled only once.
    """
    start_date = day - timedelta(days=(MAX_GTFS_TIME_S - first_s) // SECONDS_PER_DAY)
    end_date = day + timedelta(days=last_s // SECONDS_PER_DAY)
    runs = join_lookup(
        feed.trips, service_days(feed, start_date, end_date), ["service_id"]
    ).withColumn(
        "midnight_s",
        F.expr(f"datediff(service_date, DATE '{day}') * {SECONDS_PER_DAY}L"),
    )
    # Before the shuffle, drop stop events that cannot fall within the window on any day.
    window_filters = (
        f"pmod({time_col} - {first_s}, {SECONDS_PER_DAY}) <= {last_s - first_s}"
        for time_col in TIME_COLUMNS
    )
    runs = checkpoint(runs.drop("trip_headsign"))
    if runs.is_small:
        events = parse_stop_times(feed.stop_times.join(runs.for_join(), "trip_id"))
    else:
        events = parse_stop_times(feed.stop_times).filter(" OR ".join(window_filters))
        events = (
            events.join(runs.for_join(), "trip_id")
            if whole_trips
            else join_lookup(events, runs, ["trip_id"])
        )
    return (
        events.withColumns(
            {
                "arr_s": F.expr("midnight_s + arrival_s"),
                "dep_s": F.expr("midnight_s + departure_s"),
            }
        )
        .filter(
            f"arr_s BETWEEN {first_s} AND {last_s} OR dep_s BETWEEN {first_s} AND {last_s}"
        )
        .select(
            *RUN_KEYS,
            "route_id",
            "route_type",
            "direction_id",
            "stop_sequence",
            "stop_id",
            "arr_s",
            "dep_s",
        )
        .distinct()
    )


def get_stop_events_for_period(
    feed: Feed, period: Period, routing: Routing, earlier_s: int = 0
) -> DataFrame:
    """Return the stop events usable by journeys that start in the period, or up to ``earlier_s`` before it."""
    return _get_usable_stop_events(
        feed,
        routing,
        period.day,
        period.first_s - earlier_s,
        period.last_s + routing.cutoff_s,
    )


def get_stop_events_for_deadlines(
    feed: Feed, deadlines: Period, routing: Routing
) -> DataFrame:
    """Return the stop events usable by journeys that must arrive by one of the deadlines."""
    return _get_usable_stop_events(
        feed,
        routing,
        deadlines.day,
        deadlines.first_s - routing.cutoff_s,
        deadlines.last_s,
    )


def _get_usable_stop_events(
    feed: Feed, routing: Routing, day: date, first_s: int, last_s: int
) -> DataFrame:
    events = get_stop_events(feed, day, first_s, last_s, whole_trips=True)
    return events if routing.mode.rides else events.limit(0)


def timetable_legs(feed: Feed, day: date, max_duration_s: int) -> DataFrame:
    """Build all legs between two stops of a trip that board on ``day`` and last at most ``max_duration_s``.

    Stop events are joined within time buckets to avoid a full self-join of long trips.
    """
    bucket_s = max(max_duration_s, 1)
    events = checkpoint(
        get_stop_events(feed, day, 0, SECONDS_PER_DAY - 1 + max_duration_s)
    )
    boardings = events.frame.filter(
        f"dep_s >= 0 AND dep_s < {SECONDS_PER_DAY}"
    ).selectExpr(
        *RUN_KEYS,
        "stop_sequence AS from_sequence",
        "stop_id AS from_stop",
        "dep_s",
        f"explode(array(dep_s DIV {bucket_s}, dep_s DIV {bucket_s} + 1)) AS band",
    )
    alightings = events.for_join().selectExpr(
        *RUN_KEYS,
        "stop_sequence AS to_sequence",
        "stop_id AS to_stop",
        "arr_s",
        f"arr_s DIV {bucket_s} AS band",
    )
    return (
        boardings.join(alightings, [*RUN_KEYS, "band"])
        .filter(
            f"to_sequence > from_sequence AND arr_s BETWEEN dep_s AND dep_s + {max_duration_s}"
        )
        .select(
            "service_date",
            "trip_id",
            "from_sequence",
            "to_sequence",
            "from_stop",
            "to_stop",
            "dep_s",
            "arr_s",
        )
    )


def interpolate_stop_times(stop_times: DataFrame) -> DataFrame:
    """Fill missing or malformed stop times by linear interpolation between the surrounding timed stops.

    Stops before the first or after the last timed stop keep null times.
    """
    events = normalize_stop_times(stop_times)
    events = with_running_aggregates(
        events, ["trip_id"], "stop_sequence", before={"n_before": (F.sum, F.lit(1))}
    )
    events = with_running_aggregates(
        events.withColumn("place", F.expr("coalesce(n_before, 0)")),
        ["trip_id"],
        "stop_sequence",
        before={
            "behind": (
                F.max,
                F.expr("if(arrival_s IS NULL, NULL, struct(place, departure_s AS s))"),
            )
        },
        after={
            "ahead": (
                F.min,
                F.expr("if(arrival_s IS NULL, NULL, struct(place, arrival_s AS s))"),
            )
        },
    )
    elapsed = "try_divide((ahead.s - behind.s) * (place - behind.place), ahead.place - behind.place)"
    interpolated = f"behind.s + floor({elapsed})"
    return events.selectExpr(
        "trip_id",
        "stop_sequence",
        "stop_id",
        f"coalesce(arrival_s, {interpolated}) AS arrival_s",
        f"coalesce(departure_s, {interpolated}) AS departure_s",
        "arrival_s IS NULL AS estimated",
    )
