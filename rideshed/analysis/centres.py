"""Reports on centres and their catchments (the meshblocks that can reach them)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rideshed.analysis.access import Access
from rideshed.execution import checkpoint, create_local_df
from rideshed.functions.numbers import is_finite
from rideshed.operators.dwellings import with_dwellings
from rideshed.operators.lookups import join_lookup
from rideshed.operators.od_lines import (
    get_fastest_lines,
    listed_centres,
    parse_departures,
)
from rideshed.operators.service_area import PAIR_KEY, match_lines_to_scenarios
from rideshed.settings import THRESHOLD_MINUTES
from rideshed.sources.schemas import INT, LONG, SCENARIOS, TEXT, columns

CENTRES_PER_BLOCK = 256
PICKS = columns(
    pick_no=INT, centre_name=TEXT, added_dwellings=LONG, covered_dwellings=LONG
)


def centre_catchments(
    access: Access, centres: DataFrame, meshblocks: DataFrame
) -> DataFrame:
    """For each listed centre, count the dwellings that reach it, reach it fastest, and reach no other centre."""
    pairs = checkpoint(with_dwellings(access.fastest(*PAIR_KEY), meshblocks)).frame
    totals = pairs.groupBy("centre_name").agg(
        F.count("*").alias("n_meshblocks"), F.sum("dwellings").alias("dwellings")
    )
    nearest = (
        pairs.groupBy("meshblock_id", "dwellings")
        .agg(
            F.expr(
                "min(struct(total_minutes, centre_name)).centre_name AS centre_name"
            ),
            F.count("*").alias("choices"),
        )
        .groupBy("centre_name")
        .agg(
            F.sum("dwellings").alias("nearest_dwellings"),
            F.expr("sum(if(choices = 1, dwellings, 0)) AS exclusive_dwellings"),
        )
    )
    return (
        listed_centres(centres)
        .join(totals, "centre_name", "left")
        .join(nearest, "centre_name", "left")
        .fillna(0)
    )


def catchment_overlap(
    access: Access, meshblocks: DataFrame, centres_per_block: int = CENTRES_PER_BLOCK
) -> DataFrame:
    """Return pairs of centres with overlapping catchments, with their shared dwellings and Jaccard index.

    The self-join only pairs centres that share a meshblock. To limit skew, the join key is salted
    for meshblocks that reach many centres, which spreads their rows across tasks.
    """
    catchments = checkpoint(access.catchments).frame
    block_counts = catchments.groupBy("meshblock_id").count().filter("count > 1")
    block_counts = block_counts.selectExpr(
        "meshblock_id", f"ceil(count / {centres_per_block}) AS n_blocks"
    )
    shared = catchments.join(block_counts, "meshblock_id")
    left = with_dwellings(shared, meshblocks).selectExpr(
        "meshblock_id",
        "centre_name AS centre_a",
        "dwellings",
        "explode(sequence(0, n_blocks - 1)) AS block",
    )
    right = shared.selectExpr(
        "meshblock_id",
        "centre_name AS centre_b",
        "pmod(hash(centre_name), n_blocks) AS block",
    )
    catchment_sizes = catchments.groupBy("centre_name").count()
    return (
        left.join(right, ["meshblock_id", "block"])
        .filter("centre_a < centre_b")
        .groupBy("centre_a", "centre_b")
        .agg(
            F.count("*").alias("shared_meshblocks"),
            F.sum("dwellings").alias("shared_dwellings"),
        )
        .join(catchment_sizes.toDF("centre_a", "size_a"), "centre_a")
        .join(catchment_sizes.toDF("centre_b", "size_b"), "centre_b")
        .withColumn(
            "jaccard",
            F.expr("shared_meshblocks / (size_a + size_b - shared_meshblocks)"),
        )
        .select(
            "centre_a", "centre_b", "shared_meshblocks", "shared_dwellings", "jaccard"
        )
    )


def gateway_stops(access: Access) -> DataFrame:
    """Aggregate the fastest lines by centre and stop: cell count and share, distinct meshblocks and mean time."""
    stop_stats = checkpoint(
        get_fastest_lines(access.lines)
        .filter("stop_id IS NOT NULL")
        .groupBy("centre_name", "stop_id")
        .agg(
            F.count("*").alias("n_cells"),
            F.count_distinct("meshblock_id").alias("n_meshblocks"),
            F.avg("total_minutes").alias("mean_minutes"),
        )
    ).frame
    centre_totals = stop_stats.groupBy("centre_name").agg(
        F.sum("n_cells").alias("centre_cells")
    )
    with_totals = join_lookup(stop_stats, centre_totals, ["centre_name"])
    return with_totals.selectExpr(
        *stop_stats.columns, "n_cells / centre_cells AS centre_share"
    )


def greedy_centre_cover(
    access: Access, meshblocks: DataFrame, n_picks: int = 10
) -> DataFrame:
    """Greedily select the centres that add the most uncovered dwellings, breaking ties by ascending name.

    Each iteration runs a distributed aggregation and collects only the top row to the driver.
    """
    pairs = checkpoint(
        with_dwellings(access.catchments, meshblocks).filter("dwellings > 0")
    )
    picks = []
    selected_names = []
    covered_dwellings = 0
    while len(picks) < n_picks:
        covered = pairs.for_join().filter(F.col("centre_name").isin(selected_names))
        best = (
            pairs.frame.join(covered, "meshblock_id", "left_anti")
            .groupBy("centre_name")
            .agg(F.sum("dwellings").alias("added"))
            .orderBy(F.desc("added"), "centre_name")
            .first()
        )
        if best is None:
            break
        selected_names.append(best.centre_name)
        covered_dwellings += best.added
        picks.append(
            (len(selected_names), best.centre_name, best.added, covered_dwellings)
        )
    return create_local_df(meshblocks.sparkSession, picks, PICKS)


def approx_catchment_sizes(
    lines: DataFrame,
    centres: DataFrame,
    scenarios: DataFrame,
    threshold_minutes: float = THRESHOLD_MINUTES,
    relative_error: float = 0.02,
) -> DataFrame:
    """Count matching lines and estimate distinct meshblocks with HyperLogLog, per centre and scenario.

    Only one fixed-size sketch per group and task is shuffled.
    """
    return (
        match_lines_to_scenarios(lines, centres, scenarios, threshold_minutes)
        .groupBy("centre_name", *SCENARIOS.names)
        .agg(
            F.count("*").alias("n_lines"),
            F.approx_count_distinct("meshblock_id", relative_error).alias(
                "approx_meshblocks"
            ),
        )
    )


def approx_time_quantiles(
    lines: DataFrame, percents: Sequence[int] = (50, 90, 99), accuracy: int = 2000
) -> DataFrame:
    """Summarise solver travel times per centre and date. Quantile rank error is at most 1/``accuracy``."""
    quantiles = F.percentile_approx(
        "total_minutes", [percent / 100 for percent in percents], accuracy
    )
    return (
        parse_departures(lines.filter(is_finite("total_minutes")))
        .dropna(subset=["centre_name", "time_of_day"])
        .groupBy("centre_name", F.expr("date(time_of_day) AS travel_date"))
        .agg(
            F.count("*").alias("n_lines"),
            F.min("total_minutes").alias("min_time"),
            F.max("total_minutes").alias("max_time"),
            quantiles.alias("quantiles"),
        )
        .withColumns(
            {f"p{percent}": F.col("quantiles")[i] for i, percent in enumerate(percents)}
        )
        .drop("quantiles")
    )
