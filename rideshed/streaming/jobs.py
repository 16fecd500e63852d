"""Streaming jobs. Each consumes a ``Inbox``, writes to its own directory and can be read at any time."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rideshed.execution import checkpoint, create_empty_df, run_concurrently
from rideshed.functions.numbers import safe_divide
from rideshed.functions.times import parse_departure
from rideshed.operators.bundles import in_key_ranges
from rideshed.operators.dwellings import district_homes, district_totals
from rideshed.operators.lookups import join_lookup
from rideshed.operators.od_lines import is_valid_line, filter_valid_lines
from rideshed.operators.service_area import match_lines_to_scenarios
from rideshed.plans.deliveries import BestMatrix, ServiceAreaStore
from rideshed.settings import THRESHOLD_MINUTES
from rideshed.sources.files import exists
from rideshed.sources.schemas import (
    DOUBLE,
    LONG,
    OD_LINES,
    TEXT,
    TIME,
    TYPED_OD_LINES,
    columns,
)
from rideshed.sources.sharded_table import ROWS_PER_SHARD, ShardedTable
from rideshed.streaming.inbox import Inbox

BATCH_RANGE_EXPR = "pmod(batch_id DIV 64, 4096)"
STORED_LINES = columns(TYPED_OD_LINES, batch_range=LONG)
LINE_ORDER = (
    "batch_range",
    "batch_id",
    "origin_oid",
    "meshblock_id",
    "centre_name",
    "stop_id",
)
MESHBLOCK_ACCESS = columns(meshblock_id=TEXT, label=TEXT, waiting_minutes=DOUBLE)
DISTRICT_ACCESS = columns(
    district=TEXT,
    label=TEXT,
    waiting_minutes=DOUBLE,
    dwelling_with_access=LONG,
    total_dwelling=LONG,
    access_percentage=DOUBLE,
)
PROGRESS_COUNTS = columns(
    window_start=TIME,
    origin_oid=LONG,
    batch_id=LONG,
    lot=LONG,
    n_lines=LONG,
    n_faulty=LONG,
)
PROGRESS = columns(
    window_start=TIME, n_lines=LONG, n_faulty=LONG, n_origins=LONG, n_batches=LONG
)


class StreamJob(ABC):
    """Base class for jobs that update a stored result after each micro-batch of OD lines."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(self, source: Inbox) -> StreamingQuery:
        return source.follow(self.apply_lot, self.folder)

    @abstractmethod
    def apply_lot(self, lines_df: DataFrame, micro_batch_id: int) -> None:
        """Merge one micro-batch into the stored result. Must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current result."""


class LineLoader(StreamJob):
    """Appends valid, deduplicated OD lines to ``lines`` and writes invalid ones to ``quarantine``.

    A redelivered line keeps its solver ``batch_id``. The table is partitioned by batch ID range, and each
    micro-batch is deduplicated only against stored lines with matching batch IDs.
    """

    def apply_lot(self, lines_df: DataFrame, micro_batch_id: int) -> None:
        with_range_df = lines_df.withColumn("batch_range", F.expr(BATCH_RANGE_EXPR))
        valid_df = filter_valid_lines(with_range_df).select(*STORED_LINES.names)
        existing_df = self.stored_batches(lines_df)
        combined_df = valid_df.withColumn("is_new", F.lit(True)).unionByName(
            existing_df.withColumn("is_new", F.lit(False))
        )
        partitioned_df = in_key_ranges(
            combined_df,
            LINE_ORDER,
            lines_df.count() + existing_df.count(),
            alike=["is_new"],
        )
        new_df = (
            partitioned_df.groupBy(*valid_df.columns)
            .agg(F.bool_and("is_new").alias("is_new"))
            .filter("is_new")
            .drop("is_new")
        )
        invalid_df = lines_df.filter(~is_valid_line(parse_departure("time_of_day")))
        run_concurrently(
            self.spark,
            lambda: new_df.write.parquet(
                f"{self.folder}/lines", "append", partitionBy="batch_range"
            ),
            lambda: invalid_df.write.parquet(
                f"{self.folder}/quarantine/lot={micro_batch_id}", "overwrite"
            ),
        )

    def stored_batches(self, lines_df: DataFrame) -> DataFrame:
        """Return stored lines with the batch IDs in ``lines_df``. Literal bounds let the scan prune other files."""
        batch_ids = checkpoint(lines_df.select("batch_id").distinct())
        bounds_df = batch_ids.frame.selectExpr(
            f"collect_set({BATCH_RANGE_EXPR})", "min(batch_id)", "max(batch_id)"
        )
        batch_ranges, min_batch_id, max_batch_id = bounds_df.first()
        pruning_filter = F.col("batch_range").isin(batch_ranges) & F.col(
            "batch_id"
        ).between(min_batch_id, max_batch_id)
        existing_df = self._read("lines", STORED_LINES).filter(pruning_filter)
        return join_lookup(existing_df, batch_ids, ["batch_id"], "left_semi").select(
            *STORED_LINES.names
        )

    def _read(self, name: str, schema: StructType) -> DataFrame:
        path = f"{self.folder}/{name}"
        if not exists(self.spark, path):
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(path).select(*schema.names)

    def read(self) -> DataFrame:
        return self._read("lines", TYPED_OD_LINES)

    def quarantined(self) -> DataFrame:
        """Return the quarantined lines in their raw form."""
        return self._read("quarantine", OD_LINES)


class BestMatrixJob(StreamJob):
    """Maintains the OD line with the shortest travel time per meshblock, centre and departure."""

    def __init__(
        self, spark: SparkSession, folder: str, rows_per_shard: int = ROWS_PER_SHARD
    ):
        super().__init__(spark, folder)
        self._matrix = BestMatrix(spark, f"{folder}/matrix", rows_per_shard)

    def apply_lot(self, lines_df: DataFrame, micro_batch_id: int) -> None:
        self._matrix.apply(lines_df)

    def read(self) -> DataFrame:
        return self._matrix.read()


class ServiceAreaJob(StreamJob):
    """Maintains service areas for all OD lines processed so far."""

    def __init__(
        self,
        folder: str,
        centres: DataFrame,
        scenarios: DataFrame,
        threshold_minutes: float = THRESHOLD_MINUTES,
        rows_per_shard: int = ROWS_PER_SHARD,
    ):
        super().__init__(centres.sparkSession, folder)
        self._store = ServiceAreaStore(
            folder, centres, scenarios, threshold_minutes, rows_per_shard
        )

    def apply_lot(self, lines_df: DataFrame, micro_batch_id: int) -> None:
        self._store.apply(lines_df)

    def read(self) -> DataFrame:
        return self._store.read()


class DistrictAccessJob(StreamJob):
    """Publishes each district's share of dwellings with access to any listed centre.

    A meshblock never loses access, so the only state is the set of meshblocks that have it. Each micro-batch
    updates only the districts that contain its meshblocks.
    """

    def __init__(
        self,
        folder: str,
        centres: DataFrame,
        scenarios: DataFrame,
        meshblocks: DataFrame,
        threshold_minutes: float = THRESHOLD_MINUTES,
        rows_per_shard: int = ROWS_PER_SHARD,
    ):
        super().__init__(centres.sparkSession, folder)
        self._settings = (centres, scenarios, threshold_minutes)
        self._meshblocks = meshblocks
        self._access = ShardedTable(
            self.spark,
            f"{folder}/access",
            MESHBLOCK_ACCESS,
            ["meshblock_id"],
            rows_per_shard,
        )
        self._report = ShardedTable(
            self.spark,
            f"{folder}/report",
            DISTRICT_ACCESS,
            ["district"],
            rows_per_shard,
        )

    def apply_lot(self, lines_df: DataFrame, micro_batch_id: int) -> None:
        access_updates = checkpoint(
            match_lines_to_scenarios(lines_df, *self._settings)
            .select(*MESHBLOCK_ACCESS.names)
            .distinct()
        )
        self._access.merge(
            access_updates.frame,
            lambda existing_df, new_df: existing_df.unionByName(new_df).distinct(),
        )
        affected_df = join_lookup(
            district_homes(self._meshblocks),
            access_updates,
            ["meshblock_id"],
            "left_semi",
        )
        affected_districts = checkpoint(affected_df.select("district").distinct())
        meshblocks = join_lookup(
            self._meshblocks, affected_districts, ["district"], "left_semi"
        )
        dwellings = checkpoint(district_homes(meshblocks))
        self._report.replace(
            affected_districts,
            self._access.lookup(dwellings)
            .join(dwellings.for_join(), "meshblock_id")
            .groupBy("district", "label", "waiting_minutes")
            .agg(F.sum("dwellings").alias("dwelling_with_access"))
            .join(district_totals(meshblocks), "district")
            .withColumn(
                "access_percentage",
                safe_divide("dwelling_with_access", "total_dwelling"),
            ),
        )

    def read(self) -> DataFrame:
        return self._report.read()


class SolverProgressJob(StreamJob):
    """Counts lines, invalid lines, origins and solver batches per clock hour of ``solved_at``.

    Counts per hour, origin and solver batch are stored with their micro-batch ID (the ``lot`` column),
    so a replayed micro-batch replaces its own counts instead of double counting.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rows_per_shard: int = ROWS_PER_SHARD
    ):
        super().__init__(spark, folder)
        self._tallies = ShardedTable(
            spark,
            f"{folder}/tallies",
            PROGRESS_COUNTS,
            ["window_start"],
            rows_per_shard,
        )
        self._progress = ShardedTable(
            spark, f"{folder}/progress", PROGRESS, ["window_start"], rows_per_shard
        )

    def apply_lot(self, lines_df: DataFrame, micro_batch_id: int) -> None:
        window_start = F.expr(
            "CAST(date(solved_at) AS TIMESTAMP_NTZ) + hour(solved_at) * INTERVAL 1 HOUR"
        )
        is_invalid = ~is_valid_line(parse_departure("time_of_day"))
        counts_df = checkpoint(
            lines_df.groupBy(
                window_start.alias("window_start"), "origin_oid", "batch_id"
            )
            .agg(
                F.count("*").alias("n_lines"), F.count_if(is_invalid).alias("n_faulty")
            )
            .withColumn("lot", F.lit(micro_batch_id).cast("long"))
        ).frame
        self._tallies.merge(
            counts_df,
            lambda existing_df, new_df: existing_df.filter(
                F.col("lot") != micro_batch_id
            ).unionByName(new_df),
        )
        affected_windows = checkpoint(counts_df.select("window_start").distinct())
        self._progress.replace(
            affected_windows,
            self._tallies.lookup(affected_windows)
            .groupBy("window_start")
            .agg(
                F.sum("n_lines").alias("n_lines"),
                F.sum("n_faulty").alias("n_faulty"),
                F.count_distinct("origin_oid").alias("n_origins"),
                F.count_distinct("batch_id").alias("n_batches"),
            ),
        )

    def read(self) -> DataFrame:
        return self._progress.read()
