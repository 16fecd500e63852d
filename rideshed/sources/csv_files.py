"""Read and write CSV with headers, preserving leading zeros, surrounding spaces, quotes, line breaks and Unicode.

An unquoted empty field is null, and a quoted empty field is an empty string.
"""

from __future__ import annotations

import csv
import logging
from collections.abc import Collection, Mapping, Sequence
from functools import reduce
from itertools import accumulate
from operator import or_
from pathlib import PurePosixPath
from urllib.parse import unquote, urlparse

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StructField, StructType

from rideshed.execution import Checkpoint, checkpoint, create_empty_df, union_all
from rideshed.functions.times import format_timestamp, parse_departure
from rideshed.sources.files import absolute_path, exists, escape_glob, expand_glob
from rideshed.sources.schemas import TEXT, TIME

log = logging.getLogger(__name__)

# With Spark's default nullValue (the empty string), quoted empty fields would also be read as null.
READ_OPTIONS = {"header": "true", "escape": '"', "nullValue": "\0"}
WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
FIELD_PATTERN = '(?:(?:"[^"]*+")++|[^",]*+)'
COMPLETE_RECORD_PATTERN = rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\z"
HIDDEN_CSV_GLOB = "[_.]*.csv"


class InputError(ValueError):
    """Raised when an input file or column is missing."""


def conform_to_schema(
    df: DataFrame,
    schema: StructType,
    names: Mapping[str, str] | None = None,
    optional: Collection[str] = (),
    origin: str = "the input",
) -> DataFrame:
    """Select the schema's columns from ``df`` by name and cast them; invalid values become null.

    ``names`` maps schema column names to source column names in ``df``. A missing ``optional``
    column is filled with nulls; any other missing column raises ``InputError``.
    """
    source_names = {name: (names or {}).get(name, name) for name in schema.names}
    missing = [
        source
        for name, source in source_names.items()
        if source not in df.columns and name not in optional
    ]
    if missing:
        raise InputError(
            f"{origin} lacks the column(s) {', '.join(missing)}; it has {', '.join(df.columns)}"
        )
    selected_df = df.select(
        *(
            (F.col(f"`{source}`") if source in df.columns else F.lit(None)).alias(name)
            for name, source in source_names.items()
        )
    )
    return selected_df.select(
        *(
            _cast_field(selected_df.schema[field.name], field.dataType).alias(
                field.name
            )
            for field in schema
        )
    )


def _cast_field(field: StructField, target_type: DataType) -> Column:
    if field.dataType == TEXT and target_type == TIME:
        return parse_departure(field.name)
    if field.dataType == TEXT and isinstance(target_type, IntegralType):
        # Spreadsheets and pandas write integers as 17.0 when the column contains nulls.
        return F.regexp_replace(field.name, r"\.0*$", "").try_cast(target_type)
    return F.col(field.name).try_cast(target_type)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    names: Mapping[str, str] | None = None,
    optional: Collection[str] = (),
    pattern: str = "*",
    line_breaks: bool | None = None,
    may_be_empty: bool = False,
    recursive: bool = False,
) -> DataFrame:
    """Read a CSV file, or the files in a directory that match ``pattern``, resolving columns by name.

    Partition directories (``key=value``) are always read. Other subdirectories are read if ``recursive`` is set,
    and reported otherwise. Raises ``InputError`` if Spark would skip a CSV file as hidden, or if no header
    is found and ``may_be_empty`` is false.

    Column order may vary by file. See ``conform_to_schema`` for ``names`` and ``optional``. Large files are
    split across tasks unless they contain multiline values; set ``line_breaks`` to skip multiline detection.
    """
    paths = _resolve_input_paths(spark, path, pattern, recursive)
    expected_columns = [(names or {}).get(name, name) for name in schema.names]
    files_by_layout = _group_files_by_layout(
        _make_reader(spark, pattern).text(paths), expected_columns, line_breaks
    )
    dfs = []
    for (header, multi_line), files in files_by_layout.items():
        reader = (
            _make_reader(spark, pattern)
            .options(**READ_OPTIONS, multiLine=multi_line)
            .schema(_parse_header_schema(header))
        )
        raw_df = reader.csv(
            paths
            if len(files_by_layout) == 1
            else [escape_glob(unquote(file)) for file in files]
        )
        dfs.append(
            conform_to_schema(raw_df, schema, names, optional, origin=unquote(files[0]))
        )
    if not dfs and not may_be_empty:
        raise InputError(f"{path} has no header")
    return union_all(dfs) if dfs else create_empty_df(spark, schema)


def _make_reader(spark: SparkSession, pattern: str) -> DataFrameReader:
    return spark.read.options(pathGlobFilter=pattern, recursiveFileLookup=True)


def _resolve_input_paths(
    spark: SparkSession, path: str, pattern: str, recursive: bool
) -> list[str]:
    """Return ``[path]``, or an explicit file list if any subdirectories must be excluded."""
    if not exists(spark, path):
        raise InputError(f"{path} does not exist")
    root, selected_files, skipped_folders, depth = (
        PurePosixPath(absolute_path(spark, path)),
        [],
        set(),
        1,
    )
    for file in _make_reader(spark, pattern).text(path).inputFiles():
        folders = (
            PurePosixPath(unquote(urlparse(file).path)).relative_to(root).parts[:-1]
        )
        if recursive or all("=" in folder for folder in folders):
            selected_files.append(escape_glob(unquote(file)))
            depth = max(depth, len(folders))
        else:
            skipped_folders.add(folders[0])

    glob_segments = ("*/" if recursive else "*=*/" for _ in range(depth))
    for folders in accumulate(glob_segments, initial=f"{escape_glob(path)}/"):
        if hidden_files := expand_glob(spark, folders + HIDDEN_CSV_GLOB):
            raise InputError(
                f"Spark cannot read {hidden_files[0]}; give it a name that does not begin with _ or ."
            )
    if not skipped_folders:
        return [path]
    message = f"{path} has files in subfolders that are not read unless asked for: {', '.join(sorted(skipped_folders)[:10])}"
    if not selected_files:
        raise InputError(message)
    log.warning(message)
    return selected_files


def _parse_header_schema(header: str) -> StructType:
    """Parse a header into an all-string schema, replacing blank or duplicate names with ``_<index>``."""
    names = [name.strip() for name in next(csv.reader([header]))]
    lower_names = [name.lower() for name in names]
    unique_names = (
        name if name and lower_names.index(name.lower()) == i else f"_{i}"
        for i, name in enumerate(names)
    )
    return StructType([StructField(name, TEXT) for name in unique_names])


def _group_files_by_layout(
    text_df: DataFrame, expected_columns: Sequence[str], line_breaks: bool | None
) -> dict[tuple[str, bool], list[str]]:
    """Group files by header and by whether they contain multiline records, in one distributed pass.

    Collects one row per file to the driver, which is no more than Spark's own file listing holds.
    """
    line = F.col("value")
    is_first_block = F.col("_metadata.file_block_start") == 0
    lines_df = text_df.where("trim(value) != ''")
    if line_breaks is None:
        is_multiline = line.contains('"') & ~line.rlike(COMPLETE_RECORD_PATTERN)
    else:
        lines_df = lines_df.where(is_first_block)
        is_multiline = F.lit(line_breaks)

    # Group lines containing no expected column name under one key, so each file aggregates to only a few rows.
    has_column_name = reduce(or_, (line.contains(name) for name in expected_columns))
    header = (
        F.when(is_first_block & has_column_name, line)
        .otherwise("other columns")
        .alias("header")
    )
    line_id = F.when(is_first_block, F.monotonically_increasing_id()).alias("number")
    files_df = (
        lines_df.select(
            "_metadata.file_path", header, line_id, is_multiline.alias("unfinished")
        )
        .groupBy("file_path", "header")
        .agg(F.min("number").alias("number"), F.max("unfinished").alias("unfinished"))
        .groupBy("file_path")
        .agg(
            F.min_by("header", "number").alias("header"),
            F.max("unfinished").alias("unfinished"),
        )
    )
    files_by_layout: dict[tuple[str, bool], list[str]] = {}
    for row in sorted(files_df.collect()):
        files_by_layout.setdefault((row.header, row.unfinished), []).append(
            row.file_path
        )
    return files_by_layout


def read_written_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read files written by ``csv_writer``. The layout is known, so header detection is skipped."""
    string_schema = StructType([StructField(field.name, TEXT) for field in schema])
    raw_df = (
        spark.read.options(**READ_OPTIONS, multiLine=True)
        .schema(string_schema)
        .csv(folder)
    )
    return raw_df.select(*(F.col(field.name).cast(field.dataType) for field in schema))


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a CSV writer that includes a header and formats timestamps as ``yyyy-MM-dd HH:mm:ss``."""
    timestamp_columns = {
        field.name: format_timestamp(field.name)
        for field in df.schema
        if field.dataType == TIME
    }
    return (
        df.withColumns(timestamp_columns).write.format("csv").options(**WRITE_OPTIONS)
    )


def write_report(
    df: DataFrame, output_folder: str, name: str, sort_columns: Sequence[Column | str]
) -> DataFrame:
    """Write a summary (e.g. by district) as a single sorted CSV file under ``output_folder/name`` and return it."""
    report_df = checkpoint(df).frame
    csv_writer(report_df.coalesce(1).sortWithinPartitions(*sort_columns)).mode(
        "overwrite"
    ).save(f"{output_folder}/{name}")
    return report_df


def write_sorted_csv_parts(
    data: DataFrame | Checkpoint,
    output_folder: str,
    name: str,
    sort_columns: Sequence[Column | str],
) -> DataFrame:
    """Write a potentially large result as CSV part files, globally sorted in filename order, and return it."""
    output_df = (data if isinstance(data, Checkpoint) else checkpoint(data)).frame
    csv_writer(output_df.orderBy(*sort_columns)).mode("overwrite").save(
        f"{output_folder}/{name}"
    )
    return output_df
