"""Running totals that use range partitioning to scale to groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rideshed.execution import checkpoint
from rideshed.operators.lookups import join_lookup


def with_running_total(
    df: DataFrame,
    output_col: str,
    value_col: str,
    order_by: Sequence[str | Column],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col``, the inclusive cumulative sum of the integer ``value_col`` per group, sorted by ``order_by``.

    Rows are range partitioned, so a large group spans many partitions. Each partition is summed independently,
    then offset by the total of the preceding partitions. ``keys`` must not be null.
    """
    partitioned = checkpoint(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    ).frame
    totals = partitioned.groupBy(*keys, "_range").agg(F.sum(value_col).alias("_total"))
    cumulative_total = F.sum("_total").over(Window.partitionBy(*keys).orderBy("_range"))
    offsets = checkpoint(
        totals.select(
            *keys, "_range", (cumulative_total - F.col("_total")).alias("_start")
        )
    )

    window = (
        Window.partitionBy(*keys, "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    summed = join_lookup(
        partitioned.withColumn(output_col, F.sum(value_col).over(window)),
        offsets,
        [*keys, "_range"],
    )
    return summed.select(
        *df.columns, (F.col("_start") + F.col(output_col)).alias(output_col)
    )
