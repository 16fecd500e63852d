"""Reports at meshblock or (meshblock, centre) grain.

Windows over slots are partitioned by meshblock or pair, so the period length bounds the partition size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rideshed.analysis.access import Access
from rideshed.functions.times import slot_time
from rideshed.operators.dwellings import meshblock_dwellings
from rideshed.operators.service_area import PAIR_KEY


def nearest_centres(access: Access, top: int = 3) -> DataFrame:
    """Return each meshblock's ``top`` centres by travel time, breaking ties by most served departures, then name."""
    rank_window = Window.partitionBy("meshblock_id").orderBy(
        "min_time", F.desc("n"), "centre_name"
    )
    return (
        access.pair_times.withColumn("centre_rank", F.row_number().over(rank_window))
        .filter(F.col("centre_rank") <= top)
        .select(
            "meshblock_id", "centre_rank", "centre_name", "min_time", "mean_time", "n"
        )
    )


def travel_time_percentiles(
    access: Access, percents: Sequence[int] = (10, 50, 90)
) -> DataFrame:
    """Compute nearest-rank percentiles over all departures, or null where the rank falls on an unserved one."""
    ranks = {
        percent: max(-(-percent * access.period.n_slots // 100), 1)
        for percent in percents
    }
    return (
        access.cells.groupBy(*PAIR_KEY)
        .agg(
            F.count("*").alias("n"),
            F.sort_array(F.collect_list("total_minutes")).alias("times"),
        )
        .select(
            *PAIR_KEY,
            "n",
            *(
                F.get("times", rank - 1).alias(f"p{percent}")
                for percent, rank in ranks.items()
            ),
        )
    )


def access_gaps(access: Access) -> DataFrame:
    """Find runs of consecutive departures with no reachable centre, for meshblocks served at least once."""
    n_slots = access.period.n_slots
    over_clause = "OVER (PARTITION BY meshblock_id ORDER BY slot)"
    with_next = access.served_slots.selectExpr(
        "*",
        f"lag(slot) {over_clause} IS NULL AS is_first",
        f"lead(slot, 1, {n_slots}) {over_clause} AS next_slot",
    )
    return (
        with_next.selectExpr(
            "*",
            "stack(2, slot + 1, next_slot - 1, if(is_first, 0, NULL), slot - 1) AS (low, high)",
        )
        .filter("low <= high")
        .select(
            "meshblock_id",
            slot_time(access.period, "low").alias("gap_start"),
            slot_time(access.period, "high").alias("gap_end"),
            F.expr("bigint(high - low + 1) AS n_departures"),
            F.expr(f"low = 0 OR high = {n_slots - 1} AS at_edge"),
        )
    )


def inconsistent_times(access: Access, slack_s: int = 1) -> DataFrame:
    """Find cells that are ``too_slow`` or ``missing`` compared with waiting for the next departure."""
    step_s = access.period.step_s
    over_clause = "OVER (PARTITION BY meshblock_id, centre_name ORDER BY slot)"
    with_previous = access.cells.selectExpr(
        *PAIR_KEY,
        "slot - 1 AS earlier_slot",
        f"if(lag(slot) {over_clause} = slot - 1, lag(total_minutes) {over_clause}, NULL) AS earlier_minutes",
        "total_minutes AS next_minutes",
    )
    too_slow = (
        F.col("earlier_minutes") - F.col("next_minutes") > (step_s + slack_s) / 60
    )
    missing = F.isnull("earlier_minutes") & (
        F.col("next_minutes") <= access.threshold_minutes - step_s / 60
    )
    return with_previous.filter(
        (F.col("earlier_slot") >= 0) & (too_slow | missing)
    ).select(
        *PAIR_KEY,
        slot_time(access.period, "earlier_slot").alias("time_of_day"),
        F.when(missing, "missing").otherwise("too_slow").alias("problem"),
        F.col("earlier_minutes").alias("total_minutes"),
        "next_minutes",
    )


def compare_periods(
    before: Access, after: Access, names: tuple[str, str] = ("before", "after")
) -> DataFrame:
    """Compare two periods per pair: departure count (``n_<name>``), minimum time (``min_<name>``) and ``change``."""
    cells = before.cells.withColumn("side", F.lit(0)).union(
        after.cells.withColumn("side", F.lit(1))
    )
    minutes = {
        name: F.when(F.col("side") == side, F.col("total_minutes"))
        for side, name in enumerate(names)
    }
    n_before, n_after = map(F.count, minutes.values())
    change = (
        F.when(n_after == 0, "lost")
        .when(n_before == 0, "gained")
        .when(n_after < n_before, "fewer")
        .when(n_after > n_before, "more")
    )
    return cells.groupBy(*PAIR_KEY).agg(
        *(F.count(value).alias(f"n_{name}") for name, value in minutes.items()),
        *(F.min(value).alias(f"min_{name}") for name, value in minutes.items()),
        change.otherwise("same").alias("change"),
    )


def gravity_access(
    access: Access, meshblocks: DataFrame, half_life_minutes: float = 10.0
) -> DataFrame:
    """Compute each meshblock's mean gravity score per departure, weighting cells by exponential travel time decay."""
    weight = F.pow(0.5, F.col("total_minutes") / half_life_minutes)
    scores = (
        access.cells.groupBy(*PAIR_KEY)
        .agg(F.sum(weight).alias("weight"))
        .groupBy("meshblock_id")
        .agg(
            (F.sum("weight") / access.period.n_slots).alias("score"),
            F.count("*").alias("n_centres"),
        )
    )
    return (
        meshblock_dwellings(meshblocks)
        .select("meshblock_id")
        .join(scores, "meshblock_id", "left")
        .fillna(0)
    )
