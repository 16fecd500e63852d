"""Spatial features for linear models, aggregated from the training examples around each point."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rideshed.operators.lookups import join_lookup

CELL_SIZES_M = (300, 900, 2700)
SUM_COLUMNS = ("n", "label_sum", "remoteness_sum")


def _with_grid_cells(points: DataFrame) -> DataFrame:
    exploded = points.withColumn("side_m", F.explode(F.lit(list(CELL_SIZES_M))))
    return exploded.selectExpr(
        "*", "floor(x / side_m) AS grid_x", "floor(y / side_m) AS grid_y"
    )


def neighbourhood_sums(examples: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count the examples and sum ``label`` and ``remoteness`` over each grid cell's 3 x 3 neighbourhood."""
    cell_keys = [*by, "side_m", "grid_x", "grid_y"]
    sums = (
        _with_grid_cells(examples)
        .groupBy(*cell_keys)
        .agg(F.count("*"), F.sum("label"), F.sum("remoteness"))
    )
    sums = sums.toDF(*cell_keys, *SUM_COLUMNS)
    for axis in ("grid_x", "grid_y"):
        sums = sums.withColumn(
            axis,
            F.expr(f"explode(array(try_add({axis}, -1), {axis}, try_add({axis}, 1)))"),
        )
    return sums.groupBy(*cell_keys).agg(
        *(F.sum(name).alias(name) for name in SUM_COLUMNS)
    )


def with_features(
    points: DataFrame, sums: DataFrame, by: Sequence[str], leave_out_self: bool = False
) -> DataFrame:
    """Add a ``features`` array to distinct points that have ``x``, ``y`` and ``remoteness``.

    For each cell size, a linear combination of the features can express the neighbours' mean residual
    from a remoteness-only fit, with shrinkage for small samples. Set ``leave_out_self`` for training
    examples to prevent target leakage from their own labels.
    """
    self_terms = dict(
        zip(SUM_COLUMNS, ("1", "label", "remoteness") if leave_out_self else "000")
    )
    features = ["remoteness", "ln(1 + remoteness)"]
    for cell_size_m in CELL_SIZES_M:
        n, label_sum, remoteness_sum = (
            f"(coalesce(max(if(side_m = {cell_size_m}, {name}, NULL)), 0) - {self_terms[name]})"
            for name in SUM_COLUMNS
        )
        features += [
            f"{term} / ({n} + 1)"
            for term in (n, label_sum, remoteness_sum, f"{n} * remoteness")
        ]
    rounded_features = ", ".join(f"round(double({feature}), 6)" for feature in features)
    return (
        join_lookup(
            _with_grid_cells(points), sums, [*by, "side_m", "grid_x", "grid_y"], "left"
        )
        .groupBy(*points.columns)
        .agg(F.expr(f"array({rounded_features}) AS features"))
    )
