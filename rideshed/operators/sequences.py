"""Row numbers and running aggregates that avoid processing a large group in a single task."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rideshed.execution import checkpoint, create_local_df
from rideshed.sources.schemas import LONG, columns

# ``monotonically_increasing_id`` stores the row index in these low bits and the partition ID in the upper bits.
ROW_BITS = 33
OFFSET_SCHEMA = columns(_part=LONG, _offset=LONG)
BLOCK_LENGTH = 65_536

RunningAggregates = Mapping[str, tuple[Callable[[Column], Column], Column]]


def with_row_numbers(frame: DataFrame, output_col: str, first: int = 1) -> DataFrame:
    """Add consecutive row numbers, starting at ``first``, in the DataFrame's current order.

    Rows are numbered within each partition and checkpointed so that task retries cannot change the
    numbering. Only the per-partition row counts are collected to the driver to compute offsets.
    """
    indexed = checkpoint(
        frame.withColumn("_mark", F.monotonically_increasing_id())
    ).frame
    indexed = indexed.withColumn("_part", F.shiftright("_mark", ROW_BITS))
    sizes = dict(sorted(indexed.groupBy("_part").count().collect()))
    offsets = create_local_df(
        frame.sparkSession,
        zip(sizes, accumulate(sizes.values(), initial=first)),
        OFFSET_SCHEMA,
    )
    row_number = F.expr(f"_offset + _mark % {2**ROW_BITS}")
    return indexed.join(F.broadcast(offsets), "_part").select(
        *frame.columns, row_number.alias(output_col)
    )


def with_running_aggregates(
    frame: DataFrame,
    keys: list[str],
    position_col: str,
    before: RunningAggregates | None = None,
    after: RunningAggregates | None = None,
    block_length: int = BLOCK_LENGTH,
) -> DataFrame:
    """Add aggregates over the rows strictly preceding or strictly following each row in its group.

    ``before`` and ``after`` map an output column to ``(F.min, F.max or F.sum, value)``. ``position_col``
    is an integer column that is unique within a group. Groups are split into blocks by position. Each
    block is its own window partition, with the other blocks' aggregates added as first and last rows.
    """
    specs = {name: (*spec, F.asc) for name, spec in (before or {}).items()}
    specs |= {name: (*spec, F.desc) for name, spec in (after or {}).items()}

    def apply_windows(
        df: DataFrame, partition_cols: list[str], order_col: str
    ) -> DataFrame:
        window = Window.partitionBy(*partition_cols).rowsBetween(
            Window.unboundedPreceding, -1
        )
        return df.withColumns(
            {
                name: agg_fn(name).over(window.orderBy(sort_fn(order_col)))
                for name, (agg_fn, _, sort_fn) in specs.items()
            }
        )

    values = frame.withColumns({name: value for name, (_, value, _) in specs.items()})
    checkpointed = checkpoint(
        values, span=f"coalesce(bigint(max({position_col})) - min({position_col}), 0)"
    )
    if checkpointed.metrics["span"] < block_length:
        return apply_windows(checkpointed.frame, keys, position_col)

    rows = checkpointed.frame.selectExpr(
        "*",
        f"floor({position_col} / {block_length}) AS _block",
        f"pmod({position_col}, {block_length}) AS _place",
    )
    totals = rows.groupBy(*keys, "_block").agg(
        *(agg_fn(name).alias(name) for name, (agg_fn, _, _) in specs.items())
    )
    boundary_rows = apply_windows(totals, keys, "_block").withColumn(
        "_place", F.expr(f"explode(array(-1, {block_length}))")
    )
    windowed = apply_windows(
        rows.unionByName(boundary_rows, allowMissingColumns=True),
        [*keys, "_block"],
        "_place",
    )
    return windowed.filter(f"_place BETWEEN 0 AND {block_length - 1}").drop(
        "_block", "_place"
    )
