"""Travel times to centres by mode, ride count and departure time, and reconciliation with an external solver."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rideshed.execution import checkpoint_as_table, run_concurrently, spread, union_all
from rideshed.operators.od_lines import filter_lines_on_grid
from rideshed.operators.router import Router
from rideshed.operators.service_area import PAIR_KEY, within_budget
from rideshed.operators.targets import Targets
from rideshed.settings import (
    MORNING_PEAK,
    PEAK_DEPARTURE,
    DEFAULT_ROUTING,
    TRAVEL_MODES,
    Period,
    Routing,
    travel_mode,
)
from rideshed.sources.tables import Network

# Bin the range join by departure slot to avoid comparing each of a pair's intervals with all its solver times.
SLOTS_PER_BAND = 32
INTERVALS_PER_TASK = 500_000


def _times_by_rides(router: Router, max_rides: int | None = None) -> DataFrame:
    """Return the minimum travel time per meshblock, centre and ``n_rides`` for the period's first departure."""
    connections = router.search_centres(max_rides)
    min_times = (
        connections.from_first_departure(router.meshblock_nodes)
        .groupBy("meshblock_id", F.col("target").alias("rank"), "n_rides")
        .agg(F.expr("min(travel_s) / 60D AS total_minutes"))
    )
    return connections.targets.named(min_times)


def times_by_ride_limit(
    origins: DataFrame,
    destinations: DataFrame,
    network: Network,
    start: datetime = PEAK_DEPARTURE,
    routing: Routing = DEFAULT_ROUTING,
    max_rides: int = 3,
) -> DataFrame:
    """Return the minimum travel time per meshblock and centre for each ride limit from 0 to ``max_rides``."""
    if max_rides < 1:
        raise ValueError("compare with at least one ride")
    router = Router.prepare(origins, destinations, network, Period(start), routing)
    return (
        _times_by_rides(router, max_rides)
        .selectExpr("*", f"explode(sequence(n_rides, {max_rides})) AS max_rides")
        .groupBy(*PAIR_KEY, "max_rides")
        .agg(F.min("total_minutes").alias("total_minutes"))
    )


def travel_mode_times(
    origins: DataFrame,
    destinations: DataFrame,
    network: Network,
    mode_names: Sequence[str] = tuple(TRAVEL_MODES),
    start: datetime = PEAK_DEPARTURE,
    routing: Routing = DEFAULT_ROUTING,
) -> DataFrame:
    """Return the minimum travel time per meshblock and centre for each mode in ``mode_names``.

    All modes share the snapped points, timetable and zones, and modes with the same walking speed share
    one search. An unknown mode name raises ``ValueError``.
    """
    modes = [travel_mode(name) for name in mode_names]
    if not modes:
        raise ValueError("name at least one travel mode")
    speeds = sorted({mode.walk_mps for mode in modes})
    least_restrictive_mode = replace(
        max(modes, key=lambda mode: mode.rides), walk_mps=speeds[-1]
    )
    router = Router.prepare(
        origins,
        destinations,
        network,
        Period(start),
        replace(routing, mode=least_restrictive_mode),
    )

    def compute_times_at_speed(walk_mps: float) -> DataFrame:
        matching_modes = [mode for mode in modes if mode.walk_mps == walk_mps]
        times = _times_by_rides(
            router
            if walk_mps == speeds[-1]
            else router.slowed_to(walk_mps, network.walk_edges)
        )
        eligible_modes = F.array(
            *(
                F.when(F.lit(mode.rides) | (F.col("n_rides") == 0), mode.name)
                for mode in matching_modes
            )
        )
        return times.withColumn(
            "travel_mode", F.explode(F.array_compact(eligible_modes))
        )

    times = union_all(
        run_concurrently(
            origins.sparkSession,
            *(partial(compute_times_at_speed, speed) for speed in speeds),
        )
    )
    return times.groupBy("travel_mode", *PAIR_KEY).agg(
        F.min("total_minutes").alias("total_minutes")
    )


def fastest_centre(
    origins: DataFrame,
    destinations: DataFrame,
    network: Network,
    period: Period,
    routing: Routing = DEFAULT_ROUTING,
) -> DataFrame:
    """Return the centre with the minimum travel time per meshblock and departure.

    Ties are broken by ascending centre name. The period may span midnight.
    """
    router = Router.prepare(origins, destinations, network, period, routing)
    connections = router.search(
        Targets.group(router.centre_stops, [], ties=["centre_name"], everywhere=True)
    )
    times = connections.by_departure(router.meshblock_nodes)
    return times.select("meshblock_id", "time_of_day", "centre_name", "total_minutes")


def solver_reconciliation(
    origins: DataFrame,
    destinations: DataFrame,
    network: Network,
    od_lines: DataFrame,
    period: Period = MORNING_PEAK,
    routing: Routing = DEFAULT_ROUTING,
) -> DataFrame:
    """Reconcile the router's travel time matrix with an external solver's.

    For each centre, count the cells present in both matrices or in only one, and compute the mean
    absolute difference in minutes over the matched cells.
    """
    router = Router.prepare(origins, destinations, network, period, routing)
    intervals = checkpoint_as_table(
        router.search_centres().spells(router.meshblock_nodes).drop("stop_id")
    )
    bands = F.expr(
        f"explode(sequence(first_slot DIV {SLOTS_PER_BAND}, last_slot DIV {SLOTS_PER_BAND}))"
    )
    banded_intervals = spread(
        intervals.frame.withColumn("band", bands),
        [*PAIR_KEY, "band"],
        intervals.rows,
        INTERVALS_PER_TASK,
    )
    solver_times = (
        filter_lines_on_grid(od_lines, period)
        .filter(within_budget(routing.cutoff_minutes))
        .groupBy(*PAIR_KEY, "slot")
        .agg(F.min("total_minutes").alias("delivered"))
        .withColumn("band", F.expr(f"slot DIV {SLOTS_PER_BAND}"))
    )
    join_conditions = [
        solver_times[name] == banded_intervals[name] for name in (*PAIR_KEY, "band")
    ]
    join_conditions.append(F.expr("slot BETWEEN first_slot AND last_slot"))
    abs_diff = F.expr(
        f"abs(coalesce(walk_s, arrive_s - slot * {period.step_s}L) / 60D - delivered) AS gap"
    )
    cell_diffs = solver_times.join(banded_intervals, join_conditions, "left").select(
        solver_times["centre_name"], "delivered", abs_diff
    )
    routed_counts = intervals.frame.selectExpr(
        "centre_name", "last_slot - first_slot + 1 AS n_routed"
    )
    return (
        cell_diffs.unionByName(routed_counts, allowMissingColumns=True)
        .groupBy("centre_name")
        .agg(
            F.expr("count(gap) AS n_both"),
            F.expr("coalesce(sum(n_routed), 0) - count(gap) AS n_routed_only"),
            F.expr("count(delivered) - count(gap) AS n_delivered_only"),
            F.expr("avg(gap) AS mean_abs_diff"),
        )
    )
