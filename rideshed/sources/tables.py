"""The input tables of a study."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from rideshed.sources.schemas import STUDY_TABLES


@dataclass(frozen=True)
class Feed:
    """A GTFS timetable."""

    trips: DataFrame
    stop_times: DataFrame
    calendar: DataFrame
    calendar_dates: DataFrame


@dataclass(frozen=True)
class Network:
    """A walking network and a GTFS timetable. A stop and a node with the same ID refer to the same location."""

    nodes: DataFrame
    walk_edges: DataFrame
    feed: Feed

    @property
    def tables(self) -> dict[str, DataFrame]:
        return {"nodes": self.nodes, "walk_edges": self.walk_edges, **vars(self.feed)}


def _lazy_table(name: str) -> cached_property:
    def read(data: StudyData) -> DataFrame:
        return data.spark.read.schema(STUDY_TABLES[name]).parquet(
            f"{data.folder}/{name}.parquet"
        )

    return cached_property(read)


class StudyData:
    """Study tables stored as ``<table>.parquet`` files or directories, each loaded lazily on first access."""

    origins = _lazy_table("origins")
    destinations = _lazy_table("destinations")
    centres = _lazy_table("centres")
    meshblocks = _lazy_table("meshblocks")
    scenarios = _lazy_table("scenarios")
    nodes = _lazy_table("nodes")
    walk_edges = _lazy_table("walk_edges")
    trips = _lazy_table("trips")
    stop_times = _lazy_table("stop_times")
    calendar = _lazy_table("calendar")
    calendar_dates = _lazy_table("calendar_dates")
    od_lines = _lazy_table("od_lines")

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @property
    def feed(self) -> Feed:
        return Feed(self.trips, self.stop_times, self.calendar, self.calendar_dates)

    @property
    def network(self) -> Network:
        return Network(self.nodes, self.walk_edges, self.feed)
