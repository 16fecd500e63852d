"""File system operations not provided by Spark's readers and writers. They work on any Hadoop file system."""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from rideshed.execution import create_empty_df

VERSION_PATTERN = re.compile(r"v(\d+)")


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path without its scheme or host."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().getPath()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def expand_glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, including those that Spark's readers treat as hidden."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    ]


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def read_parquet_folders(
    spark: SparkSession, folders: list[str], schema: StructType
) -> DataFrame:
    """Recursively read Parquet files under ``folders``. Return an empty DataFrame if the list is empty."""
    if not folders:
        return create_empty_df(spark, schema)
    return (
        spark.read.schema(schema)
        .option("recursiveFileLookup", "true")
        .parquet(*folders)
    )


class VersionedFolder:
    """A directory of immutable, numbered versions. A version is complete once it has a ``_SUCCESS`` marker.

    Each write creates a new version instead of overwriting, so a failed job cannot corrupt existing data.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def _numbers(self) -> list[int]:
        matches = (
            VERSION_PATTERN.fullmatch(name)
            for name in list_folder(self._spark, self._folder)
        )
        return sorted((int(match[1]) for match in matches if match), reverse=True)

    def _path(self, version: int) -> str:
        return f"{self._folder}/v{version:06d}"

    def complete(self) -> Iterator[str]:
        """Return the paths of the complete versions, newest first."""
        paths = map(self._path, self._numbers())
        return (path for path in paths if exists(self._spark, f"{path}/_SUCCESS"))

    def read_all(self, schema: StructType) -> DataFrame:
        """Read all complete versions into a single DataFrame."""
        return read_parquet_folders(self._spark, list(self.complete()), schema)

    def add(self, writer: DataFrameWriter) -> str:
        """Write the next version as Parquet and return its path."""
        path = self._path(max(self._numbers(), default=0) + 1)
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(path)
        return path
