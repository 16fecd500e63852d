"""Spatial analysis of access coverage and unserved areas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rideshed.analysis.access import Access
from rideshed.execution import checkpoint
from rideshed.functions.geometry import grid_cell
from rideshed.functions.numbers import is_finite, safe_divide
from rideshed.operators.components import connected_components, assign_component_ids
from rideshed.operators.dwellings import meshblock_dwellings, with_dwellings
from rideshed.operators.lookups import flag_matching_keys, join_lookup
from rideshed.operators.nearest import nearest_sites
from rideshed.operators.od_lines import filter_listed_centres

# Offsets to grid cells up to two steps away, keeping only one of each symmetric pair.
NEIGHBOUR_CELL_OFFSETS = [
    (dx, dy) for dx in range(3) for dy in range(-2, 3) if (dx, dy) > (0, 0)
]


def meshblock_positions(origins: DataFrame) -> DataFrame:
    """Return ``x`` and ``y`` per non-null meshblock ID, from its lowest-``oid`` origin with finite coordinates."""
    return (
        origins.filter(F.isnotnull("meshblock_id") & is_finite("x", "y"))
        .groupBy("meshblock_id")
        .agg(F.expr("min(struct(oid, x, y)) AS origin"))
        .select("meshblock_id", "origin.x", "origin.y")
    )


def access_grid(
    access: Access, origins: DataFrame, meshblocks: DataFrame, side_m: float = 1000.0
) -> DataFrame:
    """Aggregate meshblock counts, dwellings and the share of dwellings with access by grid cell."""
    flagged_positions = flag_matching_keys(
        meshblock_positions(origins), "meshblock_id", access.served_meshblocks, "served"
    )
    return (
        with_dwellings(flagged_positions, meshblocks)
        .withColumns(grid_cell(side_m))
        .groupBy("grid_x", "grid_y")
        .agg(
            F.count("*").alias("n_meshblocks"),
            F.sum("dwellings").alias("total_dwelling"),
            F.expr("sum(if(served, dwellings, 0)) AS dwelling_with_access"),
        )
        .withColumn(
            "access_share", safe_divide("dwelling_with_access", "total_dwelling")
        )
    )


def unserved_meshblocks(
    access: Access,
    meshblocks: DataFrame,
    origins: DataFrame,
    destinations: DataFrame,
    centres: DataFrame,
) -> DataFrame:
    """Return unserved meshblocks with the likely ``reason`` and the nearest listed centre by Euclidean distance."""
    unserved = checkpoint(
        meshblock_dwellings(meshblocks).join(
            access.served_meshblocks, "meshblock_id", "left_anti"
        )
    )
    unserved_origins = join_lookup(origins, unserved, ["meshblock_id"], "left_semi")
    centre_stops = filter_listed_centres(
        destinations.withColumnRenamed("centrename", "centre_name"), centres
    )
    nearest = checkpoint(
        nearest_sites(
            unserved_origins, centre_stops.withColumnRenamed("centre_name", "site")
        )
    )
    diagnostics = (
        join_lookup(unserved_origins, nearest, ["x", "y"], "left")
        .groupBy("meshblock_id")
        .agg(
            F.when(F.bool_or(is_finite("x", "y")), "out_of_reach")
            .otherwise("no_coordinates")
            .alias("reason"),
            F.expr("min(if(site IS NULL, NULL, struct(distance_m, site))) AS closest"),
        )
    )
    return (
        unserved.frame.join(diagnostics, "meshblock_id", "left")
        .fillna({"reason": "no_origin"})
        .selectExpr(
            "meshblock_id",
            "dwellings",
            "reason",
            "closest.site AS closest_centre",
            "closest.distance_m",
        )
    )


def cluster_points(points: DataFrame, key: str, radius_m: float) -> DataFrame:
    """Add ``component_id`` and ``component_size`` by transitively connecting points within ``radius_m``.

    Any two points in a grid cell of side ``0.7 * radius_m`` are within the radius, so the graph uses cells
    as vertices. Two cells share an edge if a point in one has its nearest neighbour in the other within the radius.
    """
    cell_coords = grid_cell(0.7 * radius_m)

    def build_cell_key(dx: int = 0, dy: int = 0) -> Column:
        return F.concat_ws(
            " ",
            F.try_add(cell_coords["grid_x"], F.lit(dx)),
            F.try_add(cell_coords["grid_y"], F.lit(dy)),
        )

    gridded_points = checkpoint(points.withColumn("square", build_cell_key())).frame
    query_points = gridded_points.withColumn(
        "square",
        F.explode(
            F.array(*(build_cell_key(*offset) for offset in NEIGHBOUR_CELL_OFFSETS))
        ),
    )
    query_points = join_lookup(
        query_points,
        gridded_points.select("square").distinct(),
        ["square"],
        "left_semi",
    )
    neighbours = nearest_sites(
        query_points,
        gridded_points.withColumn("site", F.lit(0)),
        radius_m,
        by=["square"],
    )
    edges = neighbours.select(
        build_cell_key().alias("src"), F.col("square").alias("dst")
    )
    labelled_points = assign_component_ids(
        gridded_points, key, connected_components(edges), vertex="square"
    )
    return labelled_points.select(*points.columns, "component_id", "component_size")


def unserved_clusters(
    access: Access, origins: DataFrame, meshblocks: DataFrame, radius_m: float = 800.0
) -> DataFrame:
    """Cluster neighbouring meshblocks without access and sum the dwellings in each cluster."""
    unserved = meshblock_positions(origins).join(
        access.served_meshblocks, "meshblock_id", "left_anti"
    )
    clustered = cluster_points(
        with_dwellings(unserved, meshblocks), "meshblock_id", radius_m
    )
    cluster_totals = clustered.groupBy("component_id").agg(
        F.sum("dwellings").alias("cluster_dwellings")
    )
    return join_lookup(clustered, cluster_totals, ["component_id"]).selectExpr(
        "meshblock_id",
        "component_id AS cluster_id",
        "component_size AS cluster_size",
        "cluster_dwellings",
    )
