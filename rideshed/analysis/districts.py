"""District-level reports, weighted by dwelling count."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rideshed.analysis.access import Access
from rideshed.functions.numbers import safe_divide, total
from rideshed.functions.times import explode_slots, slot_time
from rideshed.operators.dwellings import district_homes, district_totals
from rideshed.operators.lookups import join_lookup
from rideshed.operators.sequences import with_row_numbers
from rideshed.operators.service_area import PAIR_KEY
from rideshed.operators.summary import get_group_members
from rideshed.settings import CENTRE_TYPES, CentreGroup

# Measured in slots (one minute each by default).
COMMON_HEADWAYS = (2, 3, 4, 5, 6, 8, 10, 12, 15, 20, 30, 40, 60)


def _with_access_share(df: DataFrame, *keys: Column | str) -> DataFrame:
    access_share = safe_divide("dwelling_with_access", "total_dwelling").alias(
        "access_share"
    )
    return df.select(
        "district", *keys, "dwelling_with_access", "total_dwelling", access_share
    )


def _histogram(
    df: DataFrame, value_col: str, meshblocks: DataFrame, default: int | None = 0
) -> DataFrame:
    """Sum ``dwellings`` and ``n_rows`` by district and the per-meshblock column ``value_col``."""
    return (
        district_homes(meshblocks)
        .join(df, "meshblock_id", "left")
        .groupBy("district", F.coalesce(value_col, F.lit(default)).alias(value_col))
        .agg(F.sum("dwellings").alias("dwellings"), F.sum("n_rows").alias("n_rows"))
    )


def _access_shares_by_level(
    histogram: DataFrame, level_col: str, levels: Sequence[int], predicate: str
) -> DataFrame:
    totals = (
        histogram.withColumn(level_col, F.explode(F.lit(sorted(set(levels)))))
        .groupBy("district", level_col)
        .agg(
            F.expr(f"sum(if({predicate}, dwellings, 0)) AS dwelling_with_access"),
            F.sum("dwellings").alias("total_dwelling"),
        )
    )
    return _with_access_share(totals, level_col)


def access_by_minute(access: Access, meshblocks: DataFrame) -> DataFrame:
    """Return the share of dwellings with access per district and departure slot."""
    served = (
        access.served_slots.join(district_homes(meshblocks), "meshblock_id")
        .groupBy("district", "slot")
        .agg(F.sum("dwellings").alias("dwelling_with_access"))
    )
    district_slots = district_totals(meshblocks).withColumn(
        "slot", explode_slots(access.period)
    )
    filled = district_slots.join(served, ["district", "slot"], "left").fillna(0)
    return _with_access_share(filled, slot_time(access.period).alias("time_of_day"))


def access_curve(access: Access, meshblocks: DataFrame) -> DataFrame:
    """Return each district's share of dwellings with access for every whole-minute budget up to the threshold."""
    budget_df = access.fastest("meshblock_id").selectExpr(
        "meshblock_id", "ceil(greatest(total_minutes, 0)) AS needed"
    )
    histogram = _histogram(budget_df, "needed", meshblocks, default=None)
    budgets = range(1, math.floor(access.threshold_minutes) + 1)
    return _access_shares_by_level(
        histogram, "budget_minutes", budgets, "needed <= budget_minutes"
    )


def access_reliability(access: Access, meshblocks: DataFrame) -> DataFrame:
    """Return each district's share of dwellings served for at least one, 25%, 50%, 75% and 100% of departures."""
    levels = [
        1,
        *(math.ceil(access.period.n_slots * quarters / 4) for quarters in (1, 2, 3, 4)),
    ]
    histogram = _histogram(access.departure_counts, "n_departures", meshblocks)
    return _access_shares_by_level(
        histogram, "min_departures", levels, "n_departures >= min_departures"
    )


def rolling_window_access(
    access: Access, meshblocks: DataFrame, span_slots: int = 15
) -> DataFrame:
    """Count dwellings served in any slot, and in every slot, of each rolling window of ``span_slots`` + 1 slots.

    To avoid double counting, a meshblock contributes only through its first served slot in each window.
    """
    last_start = access.period.n_slots - 1 - span_slots
    if span_slots < 0 or last_start < 0:
        raise ValueError("the window does not fit in the period")
    over_clause = "OVER (PARTITION BY meshblock_id ORDER BY slot)"
    served = (
        access.served_slots.selectExpr(
            "*",
            f"greatest(lag(slot, 1, -1) {over_clause} + 1, slot - {span_slots}) AS earliest",
            f"lead(slot, {span_slots}) {over_clause} = slot + {span_slots} AS unbroken",
        )
        .join(district_homes(meshblocks), "meshblock_id")
        .selectExpr("*", "explode(sequence(earliest, slot)) AS start")
        .groupBy("district", "start")
        .agg(
            F.sum("dwellings").alias("dwelling_sometimes"),
            F.expr(
                "sum(if(unbroken AND start = slot, dwellings, 0)) AS dwelling_always"
            ),
        )
    )
    return (
        district_totals(meshblocks)
        .selectExpr("*", f"explode(sequence(0, {last_start})) AS start")
        .join(served, ["district", "start"], "left")
        .fillna(0)
        .withColumn("window_start", slot_time(access.period, "start"))
        .select(
            "district",
            "window_start",
            "dwelling_sometimes",
            "dwelling_always",
            "total_dwelling",
        )
    )


def centre_choice(access: Access, meshblocks: DataFrame) -> DataFrame:
    """Return the distribution of each district's dwellings by number of reachable centres."""
    centre_counts = access.catchments.groupBy("meshblock_id").agg(
        F.count("*").alias("n_centres")
    )
    district_total = F.sum("dwellings").over(Window.partitionBy("district"))
    return _histogram(centre_counts, "n_centres", meshblocks).select(
        "district",
        "n_centres",
        "n_rows",
        "dwellings",
        safe_divide("dwellings", district_total).alias("district_share"),
    )


def access_inequality(access: Access, meshblocks: DataFrame) -> DataFrame:
    """Compute the dwelling-weighted mean and Gini coefficient of served departures per district.

    The sum of pairwise differences is derived from a histogram: each value is weighted by the
    cumulative weight below it minus the cumulative weight above it.
    """
    histogram = _histogram(
        access.departure_counts, "n_departures", meshblocks.filter("dwelling > 0")
    )
    district_window = Window.partitionBy("district")
    cumulative_dwellings = F.sum("dwellings").over(
        district_window.orderBy("n_departures")
    )
    weight_diff = (
        2 * cumulative_dwellings
        - F.col("dwellings")
        - F.sum("dwellings").over(district_window)
    )
    return (
        histogram.withColumns(
            {"balance": weight_diff, "mass": F.expr("double(dwellings) * n_departures")}
        )
        .groupBy("district")
        .agg(
            F.sum("dwellings").alias("total_dwelling"),
            F.expr("sum(mass) / sum(dwellings) AS mean_departures"),
            F.expr(
                "try_divide(sum(mass * balance), sum(mass) * sum(dwellings)) AS gini"
            ),
        )
    )


def district_centre_times(access: Access, meshblocks: DataFrame) -> DataFrame:
    """Compute dwelling-weighted averages of the minimum and mean travel time per district and centre."""
    return (
        access.pair_times.join(district_homes(meshblocks), "meshblock_id")
        .groupBy("district", "centre_name")
        .agg(
            F.sum("dwellings").alias("dwellings"),
            F.expr(
                "try_divide(sum(dwellings * min_time), sum(dwellings)) AS best_minutes"
            ),
            F.expr(
                "try_divide(sum(dwellings * mean_time), sum(dwellings)) AS usual_minutes"
            ),
        )
    )


def district_scorecard(
    access: Access,
    centres: DataFrame,
    meshblocks: DataFrame,
    centre_types: Sequence[CentreGroup] = CENTRE_TYPES[:2],
    waiting_minutes: int = 3,
) -> DataFrame:
    """Rank districts by share of dwellings with access to any centre, and report the share per centre type."""
    conditions = {
        f"{group.name.lower()}_share": F.col("centre_type") == group.name
        for group in centre_types
    }
    conditions["any_share"] = F.lit(True)
    conditions[f"any_share_wait{waiting_minutes}"] = (
        F.col("total_minutes") <= access.threshold_minutes - waiting_minutes
    )
    access_flags = (
        join_lookup(
            access.fastest(*PAIR_KEY),
            get_group_members(centres, centre_types),
            ["centre_name"],
            "left",
        )
        .groupBy("meshblock_id")
        .agg(
            *(
                F.bool_or(condition).alias(name)
                for name, condition in conditions.items()
            )
        )
    )
    shares = [
        safe_divide(
            total(F.when(F.col(name), F.col("dwellings"))), F.sum("dwellings")
        ).alias(name)
        for name in conditions
    ]
    scores = (
        district_homes(meshblocks)
        .join(access_flags, "meshblock_id", "left")
        .groupBy("district")
        .agg(F.sum("dwellings").alias("total_dwelling"), *shares)
    )
    numbered = with_row_numbers(
        scores.orderBy(F.desc_nulls_last("any_share"), "district"), "place"
    )
    ranks = numbered.groupBy("any_share").agg(F.min("place").alias("district_rank"))
    return join_lookup(numbered, ranks, ["any_share"], "left").select(
        *scores.columns, "district_rank"
    )


def stratified_slot_sample(n_slots: int, sample_size: int) -> list[int]:
    """Select one slot from each of ``sample_size`` equal strata, avoiding aliasing with the timetable.

    Access varies periodically with service headways. Slots are chosen so that sinusoids at common headways,
    and their harmonics, have approximately the same mean over the sample as over all slots.
    """
    strata = np.array_split(np.arange(n_slots), min(sample_size, n_slots))
    phases = 2j * np.pi * np.arange(n_slots)[:, None] / np.array(COMMON_HEADWAYS)
    sinusoids = np.hstack(
        [np.exp(phases * harmonic) / harmonic for harmonic in (1, 2, 3)]
    )
    sinusoids -= sinusoids.mean(axis=0)
    sample = [int(stratum[len(stratum) // 2]) for stratum in strata]
    for i, stratum in 5 * list(enumerate(strata)):
        residual = sinusoids[sample].sum(axis=0) - sinusoids[sample[i]]
        sample[i] = int(
            stratum[
                np.linalg.norm(residual + sinusoids[stratum], axis=1).round(9).argmin()
            ]
        )
    return sample


def sampled_access_share(
    access: Access, meshblocks: DataFrame, sample_size: int = 30
) -> DataFrame:
    """Estimate each district's mean share of dwellings with access from a deterministic sample of departures."""
    slots = stratified_slot_sample(access.period.n_slots, sample_size)
    sample = replace(access, lines=access.lines.filter(F.col("slot").isin(slots)))
    return (
        _histogram(sample.departure_counts, "n_departures", meshblocks)
        .groupBy("district")
        .agg(
            F.sum("dwellings").alias("total_dwelling"),
            F.expr(
                f"try_divide(sum(dwellings * n_departures), {len(slots)} * sum(dwellings)) AS approx_share"
            ),
        )
        .withColumn(
            "sampled_departures",
            F.transform(F.lit(slots), lambda slot: slot_time(access.period, slot)),
        )
    )
