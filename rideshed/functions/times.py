"""Parsing, formatting and arithmetic for local timestamps, independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from rideshed.settings import Period

SECONDS_PER_DAY = 86_400

# Accepted formats for departure timestamps, timetable clock times (hours up to 47) and feed dates.
DEPARTURE_PATTERN = r"\A\d{4}-\d\d-\d\d \d\d?:\d\d(?::\d\d)?\z"
CLOCK_PATTERN = r"\A(?:[0-3]?\d|4[0-7]):[0-5]\d:[0-5]\d\z"
FEED_DATE_PATTERN = r"\A\d{8}\z"


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Build a ``TIMESTAMP_NTZ`` literal. A date is interpreted as midnight."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def parse_departure(name: str) -> Column:
    """Text such as ``2019-11-04 7:00`` or ``2019-11-04 07:00:00`` as a time; null for other text."""
    return F.when(
        F.col(name).rlike(DEPARTURE_PATTERN), F.col(name).try_cast("timestamp_ntz")
    )


def parse_clock(name: str) -> Column:
    """Parse a timetable clock time into seconds since midnight of the service day, returning null if invalid."""
    seconds = F.expr(
        f"bigint(substring_index({name}, ':', 1)) * 3600 + int(substr({name}, -5, 2)) * 60 + int(right({name}, 2))"
    )
    return F.when(F.col(name).rlike(CLOCK_PATTERN), seconds)


def parse_feed_date(name: str) -> Column:
    """Parse a ``yyyyMMdd`` string as a date, returning null if invalid."""
    iso_date = F.expr(
        f"concat_ws('-', left({name}, 4), substr({name}, 5, 2), right({name}, 2))"
    )
    return F.when(F.col(name).rlike(FEED_DATE_PATTERN), iso_date.try_cast("date"))


def format_timestamp(name: str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``.

    Avoids ``date_format``, which converts via the session time zone and shifts times in a daylight-saving gap.
    """
    return F.col(name).cast("string").substr(1, 19)


def departure_string_variants(name: str) -> Column:
    """Return an array of all strings that ``parse_departure`` parses to this timestamp."""
    formatted = format_timestamp(name)
    with_seconds = [formatted, F.replace(formatted, F.lit(" 0"), F.lit(" "))]
    return F.array_distinct(
        F.array(
            *with_seconds,
            *(F.regexp_replace(text, ":00$", "") for text in with_seconds),
        )
    )


def format_clock(name: str) -> Column:
    """Format a timestamp as ``HH:mm``."""
    return format_timestamp(name).substr(12, 5)


def window_label(start: str = "start_time", end: str = "end_time") -> Column:
    """Format a departure window as ``HH:mm-HH:mm``."""
    return F.concat_ws("-", format_clock(start), format_clock(end))


def add_seconds(base: date | datetime, seconds: Column) -> Column:
    """Return the timestamp ``seconds`` after ``base``."""
    return timestamp_ntz_literal(base) + seconds * F.expr("INTERVAL 1 SECOND")


def slot_time(period: Period, slot: Column | str = "slot") -> Column:
    """Convert a slot index within the period to a timestamp."""
    slot = F.col(slot) if isinstance(slot, str) else slot
    return add_seconds(period.start, slot.cast("long") * period.step_s)


def explode_slots(period: Period) -> Column:
    """Explode each row into one row per slot in the period."""
    return F.explode(F.sequence(F.lit(0), F.lit(period.n_slots - 1)))
