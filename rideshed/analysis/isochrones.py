"""Isochrones of travel time from the whole network to each centre, as grid cells and polygons."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import datetime

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rideshed.execution import checkpoint
from rideshed.functions.geometry import grid_cell
from rideshed.operators.components import connected_components, assign_component_ids
from rideshed.operators.router import Router
from rideshed.settings import PEAK_DEPARTURE, DEFAULT_ROUTING, Period, Routing
from rideshed.sources.tables import Network

BANDS = (10, 20, 30)
CELL_SIZE_M = 500.0

# East, north, west and south: each is a left turn from the one before.
HEADINGS = ((1, 0), (0, 1), (-1, 0), (0, -1))


def isochrone_grid(
    destinations: DataFrame,
    network: Network,
    start: datetime = PEAK_DEPARTURE,
    routing: Routing = DEFAULT_ROUTING,
    bands: Sequence[int] = BANDS,
    cell_size_m: float = CELL_SIZE_M,
) -> DataFrame:
    """Count nodes within the cutoff per centre and grid cell, with the minimum time and smallest band containing it."""
    router = Router.prepare(None, destinations, network, Period(start), routing)
    connections = router.search_centres()
    nodes = network.nodes.withColumns(grid_cell(cell_size_m)).selectExpr(
        "node_id AS to_node", "grid_x", "grid_y"
    )
    cells = (
        connections.from_first_departure(None)
        .repartition("to_node")
        .groupBy("to_node", "target")
        .agg(F.min("travel_s").alias("travel_s"))
        .join(checkpoint(nodes).for_join(), "to_node")
        .groupBy(F.col("target").alias("rank"), "grid_x", "grid_y")
        .agg(F.count("*").alias("n_nodes"), F.expr("min(travel_s) / 60D AS min_time"))
    )
    band = F.coalesce(
        *(F.when(F.col("min_time") <= minutes, minutes) for minutes in sorted(bands))
    )
    return connections.targets.named(cells).select(
        "centre_name", "grid_x", "grid_y", "n_nodes", "min_time", band.alias("band")
    )


def isochrone_outlines(
    grid: DataFrame, bands: Sequence[int] = BANDS, cell_size_m: float = CELL_SIZE_M
) -> DataFrame:
    """Dissolve an ``isochrone_grid`` into polygons covering the area within ``minutes`` of each centre.

    Returns one row per connected component of cells, with its ``outline`` as a valid WKT polygon,
    including holes. Larger bands contain the smaller ones. To limit row size, only one component's
    corners are collected into a row, never its cells or cell sides, nor all components of a centre.
    """
    band_keys = ["centre_name", "minutes"]
    # A strip is a contiguous west-to-east run of cells. Building components from strips keeps the graph much smaller.
    partition_clause = "PARTITION BY centre_name, minutes, grid_y"
    cells = checkpoint(
        grid.repartition("centre_name", "grid_y")
        .withColumn("minutes", F.explode(F.lit(sorted(set(bands)))))
        .where("min_time <= minutes")
        .select(
            *band_keys,
            "grid_x",
            "grid_y",
            F.monotonically_increasing_id().alias("square"),
        )
        .selectExpr(
            "*",
            f"grid_x - row_number() OVER ({partition_clause} ORDER BY grid_x) AS stretch",
        )
        .selectExpr(
            *band_keys,
            "grid_x",
            "grid_y",
            f"min(square) OVER ({partition_clause}, stretch) AS strip",
        )
    ).frame

    # Sides are oriented anticlockwise around their cell. A side shared by two cells is interior to a component.
    corners = "stack(4, 0, 0, 0, 1, 0, 1, 1, 0, 2, 1, 2, 1, 1, 1, 2, 3, 0, 1, 0, 1) AS (heading, dx, dy, mid_x, mid_y)"
    sides = checkpoint(
        cells.selectExpr("*", corners)
        .groupBy(
            *band_keys,
            F.expr("2 * grid_x + mid_x AS middle_x"),
            F.expr("2 * grid_y + mid_y AS middle_y"),
        )
        .agg(
            F.min("strip").alias("src"),
            F.max("strip").alias("dst"),
            F.expr("count(*) = 1 AS is_outer"),
            F.expr("array(min(grid_x + dx), min(grid_y + dy), min(heading)) AS side"),
        )
        .where("is_outer OR src != dst")
        .drop("middle_x", "middle_y")
    ).frame
    group_keys = [*band_keys, "component_id", "n_squares"]
    outer_sides = (
        assign_component_ids(
            cells.select("strip"), "strip", connected_components(sides)
        )
        .distinct()
        .withColumnRenamed("component_size", "n_squares")
        .join(
            sides.where("is_outer").selectExpr(*band_keys, "src AS strip", "side"),
            "strip",
        )
    )
    boundaries = (
        _merge_collinear_edges(outer_sides, group_keys)
        .groupBy(*group_keys)
        .agg(F.collect_list("edge").alias("boundary"))
    )
    return boundaries.select(
        *band_keys,
        "n_squares",
        (F.col("n_squares") * (cell_size_m / 1000) ** 2).alias("area_km2"),
        _make_polygon_tracer(cell_size_m)("boundary").alias("outline"),
    )


def _merge_collinear_edges(sides: DataFrame, group_keys: list[str]) -> DataFrame:
    """Merge adjacent collinear cell sides ``[x, y, heading]`` into edges ``[x, y, heading, length]``."""
    projected = sides.selectExpr(
        "*",
        "side[2] AS heading",
        "if(heading % 2 = 0, side[1], side[0]) AS line",
        "if(heading % 2 = 0, side[0], side[1]) * if(heading < 2, 1, -1) AS along",
    )
    run_id_expr = "along - row_number() OVER (PARTITION BY component_id, heading, line ORDER BY along) AS stretch"
    runs = projected.selectExpr("*", run_id_expr).groupBy(
        *group_keys, "heading", "line", "stretch"
    )
    return runs.agg(F.expr("array_append(min_by(side, along), count(*)) AS edge"))


def _make_polygon_tracer(cell_size_m: float):
    """Return a pandas UDF that converts a component's boundary edges (one per vertex) to a WKT polygon."""
    headings = HEADINGS

    def trace_ring(start_edge: tuple, lengths: dict, unvisited: set) -> Iterator[str]:
        x, y, heading = start_edge
        while (x, y, heading) in unvisited:
            unvisited.remove((x, y, heading))
            length = lengths[x, y, heading]
            x, y = x + length * headings[heading][0], y + length * headings[heading][1]
            # Turn right where two cells touch at a corner to avoid ring self-intersections.
            heading = next(
                turned
                for turned in ((heading - 1) % 4, (heading + 1) % 4)
                if (x, y, turned) in lengths
            )
            yield f"{x * cell_size_m:.15g} {y * cell_size_m:.15g}"

    def to_wkt(boundary) -> str:
        lengths = {tuple(edge[:3].tolist()): int(edge[3]) for edge in boundary}
        unvisited = set(lengths)
        # The smallest vertex lies on the exterior ring, so sorting puts that ring first.
        rings = [
            list(trace_ring(edge, lengths, unvisited))
            for edge in sorted(lengths)
            if edge in unvisited
        ]
        return f"POLYGON ({', '.join('(' + ', '.join([ring[-1], *ring]) + ')' for ring in rings)})"

    @F.pandas_udf("string")
    def trace_polygons(boundaries: pd.Series) -> pd.Series:
        return boundaries.map(to_wkt)

    return trace_polygons
