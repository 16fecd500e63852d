"""Streaming file source for a landing directory of solver OD lines."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rideshed.sources.csv_files import READ_OPTIONS
from rideshed.sources.schemas import OD_LINES


@dataclass(frozen=True)
class Inbox:
    """Streams raw OD lines from Parquet files or CSV files with headers, found recursively under ``folder``.

    ``files_per_lot`` limits the files per micro-batch. Without a trigger ``interval`` such as ``"5 minutes"``,
    the stream processes all available files and then stops. If there are no multiline values,
    ``line_breaks=False`` lets Spark split large CSV files across tasks.
    """

    spark: SparkSession
    folder: str
    file_format: str = "parquet"
    files_per_lot: int = 1000
    interval: str | None = None
    line_breaks: bool = True

    def lines(self) -> DataFrame:
        reader = self.spark.readStream.format(self.file_format).schema(OD_LINES)
        if self.file_format == "csv":
            reader = reader.options(
                **READ_OPTIONS, multiLine=self.line_breaks, enforceSchema=False
            )
        # By default Spark ignores files over a week older than the newest; raise maxFileAge to accept late files.
        options = {
            "recursiveFileLookup": True,
            "maxFilesPerTrigger": self.files_per_lot,
            "maxFileAge": "36500d",
        }
        return reader.options(**options).load(self.folder)

    def follow(
        self, process_batch: Callable[[DataFrame, int], object], output_folder: str
    ) -> StreamingQuery:
        """Start a query that calls ``process_batch`` with each micro-batch and its ID, resuming from any checkpoint.

        Spark replays the last micro-batch after a failure, so ``process_batch`` must be idempotent.
        There is no watermark: state is kept in the stored tables, and late data is never dropped.
        """
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = self.lines().writeStream.foreachBatch(process_batch).trigger(**trigger)
        return writer.option("checkpointLocation", f"{output_folder}/stream").start()
