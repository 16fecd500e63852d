"""Resolve GTFS calendars into the services and trips active on each date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rideshed.functions.numbers import total
from rideshed.functions.times import parse_feed_date
from rideshed.operators.lookups import join_lookup
from rideshed.sources.schemas import WEEKDAYS
from rideshed.sources.tables import Feed

# GTFS exception types.
ADDED, REMOVED = 1, 2


def service_days(
    feed: Feed, start_date: date | None = None, end_date: date | None = None
) -> DataFrame:
    """Return one row per ``service_id`` and active ``service_date``, optionally within a date range.

    A service is active on its weekly pattern and added dates, excluding its removed dates.
    ``by_exception`` flags dates that are not in the weekly pattern. Rows with an invalid date
    are ignored.
    """
    min_date = F.lit(start_date).cast("date")
    max_date = F.lit(end_date).cast("date")
    weekly = (
        feed.calendar.select(
            "service_id",
            F.array(*WEEKDAYS).alias("pattern"),
            parse_feed_date("start_date").alias("opens"),
            parse_feed_date("end_date").alias("closes"),
        )
        .filter("opens <= closes")
        .withColumns(
            {
                "opens": F.greatest("opens", min_date),
                "closes": F.least("closes", max_date),
            }
        )
        .withColumn(
            "service_date",
            F.expr("explode(if(opens <= closes, sequence(opens, closes), NULL))"),
        )
        .filter("pattern[weekday(service_date)] = 1")
        .selectExpr("service_id", "service_date", "true AS weekly", "false AS removed")
    )
    service_date = parse_feed_date("service_date")
    exceptions = (
        feed.calendar_dates.filter(f"exception_type IN ({ADDED}, {REMOVED})")
        .filter(
            service_date.between(
                F.coalesce(min_date, service_date), F.coalesce(max_date, service_date)
            )
        )
        .withColumn("service_date", service_date)
        .selectExpr(
            "service_id",
            "service_date",
            "false AS weekly",
            f"exception_type = {REMOVED} AS removed",
        )
    )
    return (
        weekly.unionByName(exceptions)
        .groupBy("service_id", "service_date")
        .agg(F.bool_or("weekly").alias("weekly"), F.bool_or("removed").alias("removed"))
        .filter("NOT removed")
        .selectExpr("service_id", "service_date", "NOT weekly AS by_exception")
    )


def active_trips(feed: Feed, dates: DataFrame) -> DataFrame:
    """Return the trips active on each ``service_date`` in ``dates``."""
    start_date, end_date = dates.agg(
        F.min("service_date"), F.max("service_date")
    ).first()
    active_services = service_days(feed, start_date, end_date).join(
        dates, "service_date", "left_semi"
    )
    return join_lookup(feed.trips, active_services, ["service_id"]).select(
        "service_date", "trip_id", "route_id", "service_id", "by_exception"
    )


def summarize_service_by_date(feed: Feed) -> DataFrame:
    """Count trips and stop events per route and date, to help choose a typical analysis day.

    Trips are aggregated per service before the join to dates, which avoids one row per trip and date.
    """
    stop_counts = feed.stop_times.groupBy("trip_id").agg(
        F.count_distinct("stop_sequence").alias("n_calls")
    )
    service_totals = (
        feed.trips.join(stop_counts, "trip_id", "left")
        .groupBy("route_id", "service_id")
        .agg(F.count("*").alias("n_trips"), total("n_calls").alias("n_calls"))
    )
    return (
        service_totals.join(service_days(feed), "service_id")
        .groupBy("service_date", "route_id")
        .agg(F.sum("n_trips").alias("n_trips"), F.sum("n_calls").alias("n_calls"))
    )
