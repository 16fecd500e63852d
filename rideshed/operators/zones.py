"""Spatial partitioning of searches by start node.

A *zone* is a partition of nearby start nodes. Each zone's task receives the subgraph reachable from
those nodes once and runs all their searches locally. This avoids shuffling search labels, which far
outnumber the edges a search uses. Results do not depend on the partitioning.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rideshed.execution import (
    Checkpoint,
    checkpoint,
    checkpoint_as_table,
    get_task_count,
    union_all,
)
from rideshed.functions.batches import deserialize_batches, to_parcels
from rideshed.functions.geometry import z_order
from rideshed.functions.numbers import is_finite

NODES_PER_ZONE = 60_000
PATCHES_PER_ZONE = 8
MAP_SQUARE_M = 64.0
# Limit start nodes without coordinates: each is hashed to a zone and adds its whole reachable subgraph to it.
MOST_UNPLACED_SHARE = 0.02
WHOLE_NETWORK_BYTES = 32 * 1024 * 1024


def can_broadcast(*tables: Checkpoint) -> bool:
    """Return whether the tables are small enough that broadcasting is cheaper than filtering them per zone."""
    return (
        all(table.is_small for table in tables)
        and sum(table.size_bytes for table in tables) <= WHOLE_NETWORK_BYTES
    )


@dataclass(frozen=True)
class Zones:
    """A partitioning into ``count`` zones of similar size. ``members`` maps each start ``node_id`` to its ``zone``.

    ``on_foot`` holds the nodes reachable by walking from each zone. If unset, every zone receives all footpaths.
    """

    count: int
    members: Checkpoint
    on_foot: Checkpoint | None = None

    @classmethod
    def around(
        cls,
        start_nodes: DataFrame,
        footpaths: Checkpoint,
        nodes: DataFrame | None = None,
    ) -> Zones:
        """Partition the ``node_id`` values of ``start_nodes`` by their ``x`` and ``y`` coordinates in ``nodes``.

        If too many coordinates are missing, fall back to footpath connectivity, which requires many shuffles.
        """
        starts = checkpoint(start_nodes.select("node_id").distinct())
        count = get_task_count(
            start_nodes.sparkSession, footpaths.rows + starts.rows, NODES_PER_ZONE
        )
        if nodes is not None and not can_broadcast(footpaths):
            curve_positions = _with_curve_position(starts, nodes)
            if (
                curve_positions.metrics["n_unplaced"]
                <= MOST_UNPLACED_SHARE * starts.rows
            ):
                return cls(count, _split_curve_into_zones(curve_positions.frame, count))
        node_cells = starts.frame.selectExpr(
            "node_id", "xxhash64(node_id) AS cell", "'' AS address"
        )
        # An address has two hex digits per level, coarsest first: enough to distinguish cells with the same parent.
        levels = (
            [] if can_broadcast(footpaths) else list(_coarsen_cells(footpaths, count))
        )
        for level, (parents, _) in enumerate(levels):
            node_cells = (
                node_cells.join(parents, "cell", "left")
                .withColumn("cell", F.coalesce("parent", "cell"))
                .selectExpr(
                    "node_id",
                    "cell",
                    f"right(hex(hash(cell, {level})), 2) || address AS address",
                )
            )
        # Splitting a patch leaves small fragments in both zones, so only split patches larger than a third of a zone.
        depth = 1 + sum(n_cells <= PATCHES_PER_ZONE * count for _, n_cells in levels)
        node_cells = node_cells.selectExpr(
            "node_id",
            f"left(address, {2 * depth}) AS patch",
            "address || node_id AS within",
        )
        if levels:
            node_cells = node_cells.join(node_cells.groupBy("patch").count(), "patch")
            node_cells = node_cells.withColumn(
                "within",
                F.expr(f"if(count > {starts.rows // (3 * count)}, within, '')"),
            )
        partitioned = node_cells.repartitionByRange(count, "patch", "within")
        return cls(
            count,
            checkpoint(
                partitioned.select("node_id", F.spark_partition_id().alias("zone"))
            ),
        )

    def supply(self, df: DataFrame, reachable: Checkpoint | None) -> DataFrame:
        """Replicate each row to every ``zone`` that has its ``node`` in ``reachable``, or to all zones if that is None.

        Rows with a ``walk_s`` column go only to zones with at least that much time remaining at the node.
        """
        if reachable is None:
            return df.withColumn(
                "zone", F.expr(f"explode(sequence(0, {self.count - 1}))")
            )
        within_budget = "walk_s <= spare_s" if "walk_s" in df.columns else "true"
        return (
            df.join(reachable.for_join(), "node").where(within_budget).drop("spare_s")
        )

    def run(
        self,
        func: Callable[..., Iterator[pa.RecordBatch]],
        schema: StructType,
        **tables: DataFrame,
    ) -> DataFrame:
        """Call ``func`` in one task per ``zone``, passing that zone's rows from each table as keyword arguments.

        Many rows are replicated across zones, so they are shuffled as compressed batches.
        """
        arrow_schemas = {
            name: to_arrow_schema(df.drop("zone").schema.toNullable())
            for name, df in tables.items()
        }

        def run_zone(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            payloads = defaultdict(list)
            for row in chain.from_iterable(batch.to_pylist() for batch in batches):
                payloads[row["table"]].append(row["parcel"])
            if payloads:
                yield from func(
                    **{
                        name: deserialize_batches(payloads[name], arrow_schema)
                        for name, arrow_schema in arrow_schemas.items()
                    }
                )

        serialized = union_all(
            df.mapInArrow(
                partial(to_parcels, "zone"), "zone int, parcel binary"
            ).withColumn("table", F.lit(name))
            for name, df in tables.items()
        )
        return serialized.repartitionById(self.count, "zone").mapInArrow(
            run_zone, schema.toNullable()
        )


def _with_curve_position(starts: Checkpoint, nodes: DataFrame) -> Checkpoint:
    """Return one row per start node with its Z-order index in ``place``, or null if it has no coordinates."""
    located_nodes = nodes.where(is_finite("x", "y")).join(
        starts.for_join(), "node_id", "left_semi"
    )
    curve_positions = located_nodes.select(
        "node_id", z_order(MAP_SQUARE_M).alias("place")
    )
    by_node = curve_positions.unionByName(
        starts.frame, allowMissingColumns=True
    ).groupBy("node_id")
    return checkpoint(
        by_node.agg(F.min("place").alias("place")), n_unplaced="count_if(place IS NULL)"
    )


def _split_curve_into_zones(starts: DataFrame, count: int) -> Checkpoint:
    """Range-partition start nodes by Z-order index into ``count`` zones of similar size."""
    partitioned = starts.where("place IS NOT NULL").repartitionByRange(
        count, "place", "node_id"
    )
    unlocated_nodes = starts.where("place IS NULL").selectExpr(
        "node_id", f"pmod(hash(node_id), {count}) AS zone"
    )
    return checkpoint(
        partitioned.select("node_id", F.spark_partition_id().alias("zone")).union(
            unlocated_nodes
        )
    )


def _coarsen_cells(
    footpaths: Checkpoint, n_zones: int
) -> Iterator[tuple[DataFrame, int]]:
    """Coarsen the footpath graph, yielding the ``cell``-to-``parent`` mapping and cell count at each level.

    Cells grow from single nodes to several zones. Cell IDs are hashes, and cells merge by the smallest ID in
    their neighbourhood, so each level is a few times smaller than the last, regardless of node IDs or row order.
    The coarsest levels keep a zone's cells adjacent, which shortens the boundary that its searches cross.
    """
    cells = footpaths.frame.selectExpr(
        "xxhash64(tail) AS cell", "transform(steps.head, id -> xxhash64(id)) AS around"
    )
    n_cells = footpaths.rows
    while True:
        cells = cells.withColumn(
            "parent", F.expr("xxhash64(least(cell, array_min(around)))")
        )
        parents = cells.select("cell", "parent")
        yield parents, n_cells
        if n_cells <= n_zones // 2:
            return
        coarsened = checkpoint_as_table(
            cells.selectExpr("explode(around) AS cell", "parent AS neighbour")
            .join(parents, "cell")
            .where("parent != neighbour")
            .groupBy(F.col("parent").alias("cell"))
            .agg(F.collect_set("neighbour").alias("around"))
        )
        cells, n_cells = coarsened.frame, coarsened.rows
