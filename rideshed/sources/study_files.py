"""Readers for study inputs stored as CSV with headers: GTFS feeds, walking networks, points and lookup tables."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rideshed.execution import create_empty_df, run_concurrently
from rideshed.sources import schemas
from rideshed.sources.csv_files import InputError, conform_to_schema, read_csv
from rideshed.sources.files import exists
from rideshed.sources.tables import Feed


@dataclass(frozen=True)
class PointColumns:
    """Source column names in the origin and destination point files."""

    origin_id: str = "oid"
    origin_name: str = "meshblock_id"
    stop_id: str = "stop_id"
    centre_name: str = "centrename"
    x: str = "x"
    y: str = "y"

    @property
    def of_origins(self) -> dict[str, str]:
        return {
            "oid": self.origin_id,
            "meshblock_id": self.origin_name,
            "x": self.x,
            "y": self.y,
        }

    @property
    def of_destinations(self) -> dict[str, str]:
        return {
            "stop_id": self.stop_id,
            "centrename": self.centre_name,
            "x": self.x,
            "y": self.y,
        }


def read_input(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a ``.parquet`` path as Parquet and any other path as CSV with a header, resolving columns by name."""
    if path.rstrip("/").endswith(".parquet"):
        return conform_to_schema(spark.read.parquet(path), schema, origin=path)
    return read_csv(spark, path, schema)


def find_table(spark: SparkSession, folder: str, table: str) -> str | None:
    """Return the path of ``<table>.txt``, ``<table>.csv`` or a ``<table>`` subdirectory, or None if not found."""
    paths = (f"{folder}/{table}{suffix}" for suffix in (".txt", ".csv", ""))
    return next((path for path in paths if exists(spark, path)), None)


def read_table(
    spark: SparkSession,
    folder: str,
    table: str,
    schema: StructType | None = None,
    names: Mapping[str, str] | None = None,
    optional: Collection[str] = (),
    line_breaks: bool | None = None,
) -> DataFrame:
    """Read a study table, resolving columns by name. ``schema`` defaults to the table's declared schema."""
    path = find_table(spark, folder, table)
    if path is None:
        raise InputError(f"{folder} has no {table}.txt, {table}.csv or {table} folder")
    return read_csv(
        spark,
        path,
        schema or schemas.STUDY_TABLES[table],
        names,
        optional,
        line_breaks=line_breaks,
    )


def read_feed(
    spark: SparkSession, folder: str, line_breaks: bool | None = None
) -> Feed:
    """Read an unpacked GTFS feed. Raises ``InputError`` if a required file or column is missing.

    ``route_type`` is read from the trips file, falling back to the routes file as in standard GTFS.
    One of the two calendar files may be missing. The exception date column may be ``date`` or ``service_date``.
    """

    def read_feed_table(table: str, **options) -> DataFrame:
        return read_table(spark, folder, table, line_breaks=line_breaks, **options)

    def read_trips() -> DataFrame:
        optional = ("direction_id", "trip_headsign")
        if find_table(spark, folder, "routes") is None:
            return read_feed_table("trips", optional=optional)
        routes_df = (
            read_feed_table("routes", schema=schemas.ROUTES)
            .groupBy("route_id")
            .agg(F.min("route_type").alias("listed_type"))
        )
        trips_df = read_feed_table("trips", optional=(*optional, "route_type")).join(
            routes_df, "route_id", "left"
        )
        return trips_df.withColumn(
            "route_type", F.coalesce("route_type", "listed_type")
        ).select(*schemas.TRIPS.names)

    def read_calendar(table: str, alternative_table: str, **options) -> DataFrame:
        if find_table(spark, folder, table) is None and find_table(
            spark, folder, alternative_table
        ):
            return create_empty_df(spark, schemas.STUDY_TABLES[table])
        return read_feed_table(table, **options)

    def read_calendar_dates() -> DataFrame:
        try:
            return read_calendar("calendar_dates", "calendar")
        except InputError:
            return read_calendar(
                "calendar_dates", "calendar", names={"service_date": "date"}
            )

    readers = (
        read_trips,
        partial(read_feed_table, "stop_times"),
        partial(read_calendar, "calendar", "calendar_dates"),
        read_calendar_dates,
    )
    return Feed(*run_concurrently(spark, *readers))
