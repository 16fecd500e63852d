"""Import CSV inputs into a data folder, the set of typed Parquet tables that ``StudyData`` reads."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rideshed.execution import run_concurrently
from rideshed.operators.validation import (
    audit_footpaths,
    validate_stop_times,
    validate_points,
)
from rideshed.sources.csv_files import write_sorted_csv_parts
from rideshed.sources.study_files import PointColumns, find_table, read_feed, read_table
from rideshed.sources.tables import StudyData


def _store(rows: DataFrame, data_folder: str, table: str) -> DataFrame:
    path = f"{data_folder}/{table}.parquet"
    rows.hint("rebalance").write.parquet(path, mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _import_tables(
    spark: SparkSession,
    csv_folder: str,
    data_folder: str,
    names: Mapping[str, Mapping[str, str] | None],
) -> None:
    """Import CSV tables as Parquet, validating all headers before writing any table."""
    readers = (
        partial(read_table, spark, csv_folder, table, names=column_mapping)
        for table, column_mapping in names.items()
    )
    dfs = run_concurrently(spark, *readers)
    run_concurrently(
        spark,
        *(partial(_store, rows, data_folder, table) for table, rows in zip(names, dfs)),
    )


def import_network(spark: SparkSession, csv_folder: str, data_folder: str) -> DataFrame:
    """Import ``nodes`` and ``walk_edges``. Return the invalid footpaths, which are also written as CSV."""
    _import_tables(
        spark, csv_folder, data_folder, dict.fromkeys(["nodes", "walk_edges"])
    )
    data = StudyData(spark, data_folder)
    invalid_footpaths = audit_footpaths(data.walk_edges, data.nodes)
    return write_sorted_csv_parts(
        invalid_footpaths, data_folder, "faulty_footpaths", ["from_node", "to_node"]
    )


def import_transit_feed(
    spark: SparkSession,
    feed_folder: str,
    nodes: DataFrame,
    data_folder: str,
    multiline: bool | None = None,
) -> DataFrame:
    """Import a GTFS feed as four typed tables and validate its stop times.

    Returns the stored ``calls`` table, which has a validation status for each stop time. Rows whose
    status is not ``ok`` are also written as CSV to ``faulty_calls``.
    """
    feed = read_feed(spark, feed_folder, multiline)
    run_concurrently(
        spark,
        *(
            partial(_store, rows, data_folder, table)
            for table, rows in vars(feed).items()
        ),
    )
    stop_times = _store(
        validate_stop_times(StudyData(spark, data_folder).feed, nodes),
        data_folder,
        "calls",
    )
    write_sorted_csv_parts(
        stop_times.filter("status != 'ok'"),
        data_folder,
        "faulty_calls",
        ["trip_id", "stop_sequence"],
    )
    return stop_times


def import_study_inputs(
    spark: SparkSession,
    csv_folder: str,
    data_folder: str,
    columns: PointColumns = PointColumns(),
) -> DataFrame:
    """Import origins, destinations, centres, meshblocks and, if present, scenarios.

    Returns the stored ``points`` table, which has a validation status for each origin and destination.
    """
    names = {"origins": columns.of_origins, "destinations": columns.of_destinations}
    names |= {"centres": None, "meshblocks": None}
    if find_table(spark, csv_folder, "scenarios"):
        names["scenarios"] = None
    _import_tables(spark, csv_folder, data_folder, names)
    data = StudyData(spark, data_folder)
    return _store(
        validate_points(data.origins, data.destinations, data.centres, data.meshblocks),
        data_folder,
        "points",
    )
