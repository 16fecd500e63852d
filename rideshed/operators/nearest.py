"""Exact nearest-neighbour joins, and snapping points to the walking network."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rideshed.execution import Checkpoint, checkpoint
from rideshed.functions.geometry import grid_cell, length
from rideshed.functions.numbers import finite, is_finite
from rideshed.operators.lookups import join_lookup

CELL_KEY = ["grid_x", "grid_y"]
MAX_SITES_PER_CELL = 64
SUBDIVISION = 4
MIN_CELL_SIZE_M = 2.0**-20


def nearest_sites(
    points: DataFrame,
    sites: DataFrame,
    max_distance_m: float | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the nearest ``site`` and its ``distance_m`` for each distinct ``x``, ``y`` in ``points``.

    Ties go to the smallest ``site``. Only sites that match the point on the ``by`` columns are
    considered. Points with no site at all, or none within ``max_distance_m``, are omitted.

    Points and sites are equi-joined on grid cells. While any cell is too dense, the grid is
    refined, and each point keeps only the subcells that could contain its nearest site. This keeps
    the work per point small regardless of site density or distance.
    """
    bounds = {
        f"{agg}_{axis}": f"coalesce({agg}(site_{axis}), 0)"
        for agg in ("min", "max")
        for axis in "xy"
    }
    unique_sites = checkpoint(
        sites.filter(is_finite("x", "y"))
        .groupBy(*by, F.col("x").alias("site_x"), F.col("y").alias("site_y"))
        .agg(F.min("site").alias("site")),
        **bounds,
    )
    points = points.filter(is_finite("x", "y")).select(*by, "x", "y").distinct()
    cell_size_m, candidates = _get_initial_cells(
        points, unique_sites.metrics, max_distance_m
    )
    while (
        cell_size_m > MIN_CELL_SIZE_M
        and unique_sites.rows > MAX_SITES_PER_CELL
        and _has_dense_cell(unique_sites.frame, cell_size_m, by)
    ):
        candidates = checkpoint(
            _refine_cells(candidates, unique_sites, cell_size_m, by)
        ).frame
        cell_size_m /= SUBDIVISION

    pairs = candidates.join(
        unique_sites.for_join().withColumns(_site_cell(cell_size_m)), [*by, *CELL_KEY]
    )
    pairs = pairs.withColumn("distance_m", length("x - site_x", "y - site_y"))
    if max_distance_m is not None:
        pairs = pairs.filter(F.col("distance_m") <= max_distance_m)
    return (
        pairs.groupBy("x", "y", *by)
        .agg(F.expr("min(struct(distance_m, site)) AS best"))
        .select(*by, "x", "y", "best.site", "best.distance_m")
    )


def _site_cell(cell_size_m: float) -> dict[str, Column]:
    return grid_cell(cell_size_m, "site_x", "site_y")


def _get_initial_cells(
    points: DataFrame, bounds: dict, max_distance_m: float | None
) -> tuple[float, DataFrame]:
    """Pair each point with the grid cells (at most nine) that cover its search area.

    Cell sizes are powers of two, so that the grids of all levels nest without rounding errors.
    """
    if max_distance_m is None:
        radius = max(
            bounds[f"max_{axis}"] / 2 - bounds[f"min_{axis}"] / 2 for axis in "xy"
        )
        spans = {
            axis: (f"{bounds[f'min_{axis}']}D", f"{bounds[f'max_{axis}']}D")
            for axis in "xy"
        }
    else:
        radius = max_distance_m + MIN_CELL_SIZE_M
        spans = {axis: (f"{axis} - {radius}D", f"{axis} + {radius}D") for axis in "xy"}
    cell_size_m = 2.0 ** math.ceil(math.log2(max(radius, 1.0)))
    for axis, (low, high) in spans.items():
        cells_expr = f"explode(sequence(floor(({low}) / {cell_size_m}D), floor(({high}) / {cell_size_m}D)))"
        points = points.withColumn(f"grid_{axis}", F.expr(cells_expr))
    return cell_size_m, points


def _has_dense_cell(sites: DataFrame, cell_size_m: float, by: Sequence[str]) -> bool:
    counts = sites.withColumns(_site_cell(cell_size_m)).groupBy(*by, *CELL_KEY).count()
    return not counts.filter(f"count > {MAX_SITES_PER_CELL}").isEmpty()


def _refine_cells(
    candidates: DataFrame, sites: Checkpoint, cell_size_m: float, by: Sequence[str]
) -> DataFrame:
    """Split cells into non-empty subcells, pruning those whose minimum distance exceeds another's maximum."""
    subcell = _site_cell(cell_size_m / SUBDIVISION)
    bounding_boxes = (
        sites.frame.withColumns(
            {
                **_site_cell(cell_size_m),
                "sub_x": subcell["grid_x"],
                "sub_y": subcell["grid_y"],
            }
        )
        .groupBy(*by, *CELL_KEY, "sub_x", "sub_y")
        .agg(
            F.min("site_x").alias("west"),
            F.max("site_x").alias("east"),
            F.min("site_y").alias("south"),
            F.max("site_y").alias("north"),
        )
    )
    lower_bound = length(
        "greatest(west - x, x - east, 0)", "greatest(south - y, y - north, 0)"
    )
    upper_bound = length(
        "greatest(x - west, east - x)", "greatest(y - south, north - y)"
    )
    return (
        candidates.join(sites.reduced_to(bounding_boxes).for_join(), [*by, *CELL_KEY])
        .withColumn("bound", F.min(upper_bound).over(Window.partitionBy("x", "y", *by)))
        .filter(lower_bound <= F.col("bound"))
        .selectExpr(*by, "x", "y", "sub_x AS grid_x", "sub_y AS grid_y")
    )


def nearest_nodes(
    points: DataFrame, nodes: DataFrame, tolerance_m: float
) -> Checkpoint:
    """Return the nearest ``node_id`` and ``distance_m`` for each distinct ``x``, ``y`` with a node within tolerance."""
    nearest_df = nearest_sites(
        points, nodes.withColumnRenamed("node_id", "site"), tolerance_m
    )
    return checkpoint(nearest_df.withColumnRenamed("site", "node_id"))


def snap_points(points: DataFrame, nodes: DataFrame, tolerance_m: float) -> DataFrame:
    """Add the nearest ``node_id`` to each point, dropping points with no node within tolerance."""
    return join_lookup(points, nearest_nodes(points, nodes, tolerance_m), ["x", "y"])


def snap_to_network(
    origins: DataFrame, destinations: DataFrame, nodes: DataFrame, tolerance_m: float
) -> DataFrame:
    """Return every origin and distinct destination with its nearest node, or null if none is within tolerance."""
    coordinates = [finite("x"), finite("y")]
    points = origins.select(
        F.lit("origin").alias("role"),
        F.col("oid").cast("string").alias("point_id"),
        *coordinates,
    )
    stops = destinations.select(
        F.lit("destination").alias("role"),
        F.col("stop_id").alias("point_id"),
        *coordinates,
    )
    points = points.unionByName(stops.distinct())
    return join_lookup(
        points, nearest_nodes(points, nodes, tolerance_m), ["x", "y"], "left"
    ).select("role", "point_id", "x", "y", "node_id", "distance_m")
