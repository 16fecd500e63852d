"""Planar geometry on projected coordinates, in metres."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def grid_cell(cell_size_m: float, x: str = "x", y: str = "y") -> dict[str, Column]:
    """Return the ``grid_x`` and ``grid_y`` indices of the regular grid cell containing a point."""
    return {
        "grid_x": F.expr(f"floor({x} / {cell_size_m}D)"),
        "grid_y": F.expr(f"floor({y} / {cell_size_m}D)"),
    }


def z_order(cell_size_m: float) -> Column:
    """Return the Z-order (Morton) index of a point's grid cell, which largely preserves spatial locality."""
    # Parsing a binary string as base 4 spreads out its bits, so the two axes can be interleaved.
    x, y = (
        F.conv(F.bin(F.pmod(cell, F.lit(2**30))), 4, 10).cast("long")
        for cell in grid_cell(cell_size_m).values()
    )
    return x + 2 * y


def length(dx: str, dy: str) -> Column:
    """Return the Euclidean length of a vector whose components are SQL expressions."""
    return F.expr(f"sqrt(({dx}) * ({dx}) + ({dy}) * ({dy}))")
