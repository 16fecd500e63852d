"""Helpers for checkpointing with size metrics and running independent Spark jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from rideshed.session import make_scratch_path, get_shared_folder

BROADCAST_LIMIT_SETTING = "spark.rideshed.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 96 * 1024 * 1024


@dataclass(frozen=True)
class Checkpoint:
    """A DataFrame materialized in the shared folder, with the metrics observed during the write."""

    frame: DataFrame
    rows: int
    size_bytes: int
    metrics: dict[str, Any]

    @property
    def is_small(self) -> bool:
        threshold = self.frame.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_BYTES)
        )
        return self.size_bytes <= int(threshold)

    def for_join(self) -> DataFrame:
        """Return the DataFrame with a broadcast hint if its measured size allows, otherwise a sort-merge hint."""
        return self.frame.hint("broadcast" if self.is_small else "merge")

    def reduced_to(self, frame: DataFrame) -> Checkpoint:
        """Wrap a subset or aggregate of this checkpoint, reusing the measured size as an upper bound."""
        return replace(self, frame=frame)


def checkpoint(frame: DataFrame, **metrics: str) -> Checkpoint:
    """Materialize ``frame`` and truncate its lineage with a reliable checkpoint that survives executor loss.

    ``metrics`` are SQL aggregate expressions evaluated in the same pass, so an iterative algorithm can
    check for convergence without running another job.
    """
    get_shared_folder(frame.sparkSession)
    return _measured(frame, metrics, lambda observed_df: observed_df.checkpoint())


def checkpoint_as_table(frame: DataFrame, **metrics: str) -> Checkpoint:
    """Like ``checkpoint``, but backed by a Parquet table, for iterative algorithms that self-join their state.

    A regular checkpoint retains the plan's size estimate. Each self-join squares that estimate, until
    the multiplication alone stalls the query planner.
    """
    spark = frame.sparkSession
    path = make_scratch_path(frame.sparkSession, "table")

    def write_and_read(observed_df: DataFrame) -> DataFrame:
        observed_df.write.parquet(path)
        return spark.read.schema(frame.schema).parquet(path)

    return _measured(frame, metrics, write_and_read)


def _measured(
    frame: DataFrame, metrics: dict[str, str], store: Callable[[DataFrame], DataFrame]
) -> Checkpoint:
    row_size_sql = " + ".join(
        [
            "8L",
            *(
                _byte_size_sql(_quote_identifier(field.name), field.dataType)
                for field in frame.schema
            ),
        ]
    )
    metric_exprs = {
        "n_rows": "count(*)",
        "n_bytes": f"coalesce(sum({row_size_sql}), 0)",
        **metrics,
    }
    observation = Observation()
    observed_df = frame.observe(
        observation, *(F.expr(f"{sql} AS {name}") for name, sql in metric_exprs.items())
    )
    materialized_df = store(observed_df)
    metric_values = dict(observation.get)
    return Checkpoint(
        materialized_df,
        metric_values.pop("n_rows"),
        metric_values.pop("n_bytes"),
        metric_values,
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _byte_size_sql(value_sql: str, kind: DataType, depth: int = 0) -> str:
    """Build a SQL expression that estimates a value's in-row size in bytes, including nested values."""
    if isinstance(kind, (StringType, BinaryType)):
        return f"coalesce(octet_length({value_sql}) + 12L, 8L)"
    if isinstance(kind, StructType):
        field_sizes = (
            _byte_size_sql(
                f"{value_sql}.{_quote_identifier(field.name)}", field.dataType, depth
            )
            for field in kind
        )
        return " + ".join(["16L", *field_sizes])
    if isinstance(kind, ArrayType):
        acc, item = f"total{depth}", f"item{depth}"
        merge_sql = f"({acc}, {item}) -> {acc} + {_byte_size_sql(item, kind.elementType, depth + 1)}"
        return f"coalesce(aggregate({value_sql}, 24L, {merge_sql}), 8L)"
    if isinstance(kind, MapType):
        keys_size_sql = _byte_size_sql(
            f"map_keys({value_sql})", ArrayType(kind.keyType), depth
        )
        return f"{keys_size_sql} + {_byte_size_sql(f'map_values({value_sql})', ArrayType(kind.valueType), depth)}"
    return "8L"


def will_be_broadcast(frame: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within Spark's auto-broadcast join threshold."""
    threshold = frame.sparkSession._jconf.autoBroadcastJoinThreshold()
    return (
        int(str(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def get_task_count(spark: SparkSession, rows: int, rows_per_task: int) -> int:
    """Return the number of tasks needed for ``rows``, with the default parallelism as a minimum."""
    return max(spark.sparkContext.defaultParallelism, -(-rows // rows_per_task))


def spread(
    frame: DataFrame, keys: list[str], rows: int, rows_per_task: int
) -> DataFrame:
    """Repartition by ``keys`` before a step with high row fan-out.

    Adaptive query execution sizes tasks by their input, which would leave such a step with too little parallelism.
    """
    return frame.repartition(
        get_task_count(frame.sparkSession, rows, rows_per_task), *keys
    )


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs concurrently and return their results in submission order."""
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def create_local_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow so that reading it starts no Python workers."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return (
        spark.createDataFrame(pa.Table.from_pylist(records), schema)
        if records
        else create_empty_df(spark, schema)
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(1)
        .select(
            *(F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
        )
        .limit(0)
    )
