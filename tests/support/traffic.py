"""Measure shuffle write size in a local Spark session."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import suppress
from pathlib import Path

from pyspark.sql import SparkSession


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the shuffle bytes written by ``action``. Files are polled while it runs because Spark soon deletes them."""
    local_dirs = list(
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def get_shuffle_file_sizes() -> dict[Path, int]:
        sizes = {}
        for file in (
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        ):
            with suppress(FileNotFoundError):
                sizes[file] = file.stat().st_size
        return sizes

    initial_sizes, observed_sizes = get_shuffle_file_sizes(), {}
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(action)
        while wait([future], 0.05).not_done:
            observed_sizes |= get_shuffle_file_sizes()
        future.result()
    return sum(
        size
        for file, size in (observed_sizes | get_shuffle_file_sizes()).items()
        if file not in initial_sizes
    )
