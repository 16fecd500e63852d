"""Group destination points into targets for a backward search."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rideshed.execution import Checkpoint, checkpoint
from rideshed.functions.geometry import grid_cell
from rideshed.operators.lookups import join_lookup
from rideshed.operators.sequences import ROW_BITS

# A target's destinations are searched together within grid cells of this size. This avoids skew by
# splitting a geographically widespread target into many normal-sized searches.
SEARCH_CELL_SIZE_M = 8000.0

# Ranks fit in this many bits, so a travel time and a rank can be packed into one long.
RANK_BITS = 43


@dataclass(frozen=True)
class Targets:
    """Destination points grouped by the ``keys`` columns.

    ``points`` assigns each point a ``rank`` in tie-breaking order; ``starts`` seeds the search.
    A ``target`` is identified by its smallest rank. Two key columns also constrain the search: journeys
    must arrive by ``deadline_s``, and may not use trip runs whose tag equals ``without``.
    """

    keys: list[str]
    points: Checkpoint
    starts: DataFrame
    everywhere: bool

    @classmethod
    def group(
        cls,
        destinations: DataFrame,
        keys: Sequence[str],
        ties: Sequence[str] = (),
        everywhere: bool = False,
    ) -> Targets:
        """Group snapped destinations by ``keys``, using the ``ties`` columns to break travel time ties.

        With ``everywhere``, a widespread target such as "any centre" is searched as a single source,
        so nearer points prune the journeys to farther ones.
        """
        sort_cols = [*keys, *ties, "node_id", "grid_x", "grid_y"]
        num_partitions = min(
            2 ** (RANK_BITS - ROW_BITS),
            destinations.sparkSession.sparkContext.defaultParallelism,
        )
        points = checkpoint(
            destinations.withColumns(grid_cell(SEARCH_CELL_SIZE_M))
            .select(*sort_cols)
            .distinct()
            .repartitionByRange(num_partitions, *sort_cols)
            .sortWithinPartitions(*sort_cols)
            .withColumn("rank", F.monotonically_increasing_id())
        )
        constraint_exprs = {
            "without": "without",
            "deadline_s": "-deadline_s AS start_s",
        }
        nodes = points.frame.groupBy(
            F.struct(*keys or [F.lit(0)]).alias("key"),
            "node_id",
            *(
                F.expr(constraint_exprs[name])
                for name in keys
                if name in constraint_exprs
            ),
        ).agg(
            F.min("rank").alias("rank"),
            F.min("grid_x").alias("grid_x"),
            F.min("grid_y").alias("grid_y"),
        )
        if keys:
            target_ids = nodes.groupBy("key").agg(F.min("rank").alias("target"))
            nodes = join_lookup(nodes, points.reduced_to(target_ids), ["key"])
        else:
            nodes = nodes.withColumn("target", F.expr("0L"))
        min_rank_in_cell = F.min("rank").over(
            Window.partitionBy("target", "grid_x", "grid_y")
        )
        source = F.col("target") if everywhere else min_rank_in_cell
        starts = nodes.withColumn("source", source).drop("key", "grid_x", "grid_y")
        return cls([*keys, *ties], points, checkpoint(starts).for_join(), everywhere)

    def named(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        """Replace each row's ``rank`` with the matching destination's key columns and any ``extra_cols``."""
        lookup = self.points.reduced_to(
            self.points.frame.select("rank", *self.keys, *extra_cols)
        )
        return join_lookup(df, lookup, ["rank"]).drop("rank")
