"""Expected results for each routing query, computed by brute-force search."""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import defaultdict
from statistics import fmean

from rideshed.queries.definitions import DEPARTURES_CTE, FASTEST_CTE, build_sql
from tests.support.compare import run_sql
from tests.support.exhaustive import (
    EIGHT_O_CLOCK,
    PEAK_STARTS,
    BruteForceRouter,
    RoutingRules,
    seconds_to_datetime,
    min_by_key,
)


def travel_time_matrix(
    router: BruteForceRouter,
    starts=PEAK_STARTS,
    rules: RoutingRules = RoutingRules(),
    homes=None,
):
    for start in starts:
        for (meshblock, centre), (seconds, stop) in router.fastest(
            start, rules, homes
        ).items():
            yield meshblock, centre, stop, seconds_to_datetime(start), seconds / 60


def od_cost_lines(router: BruteForceRouter):
    for start in PEAK_STARTS:
        lines = min_by_key(
            (
                (
                    origin["oid"],
                    origin["meshblock_id"],
                    stop["centrename"],
                    stop["stop_id"],
                ),
                seconds,
            )
            for origin, stop, seconds, _ in router.journeys(start)
        )
        yield from (
            (*line, seconds_to_datetime(start), seconds / 60)
            for line, seconds in lines.items()
        )


def solve_diagnostics(router: BruteForceRouter):
    for origin in router.origins:
        located = origin["node"] is not None
        failed = [
            start
            for start in PEAK_STARTS
            if not (located and any(router.journeys(start, homes=[origin])))
        ]
        if failed:
            yield "origin", str(origin["oid"]), (
                "no_result" if located else "not_located"
            ), len(failed), seconds_to_datetime(failed[0])
    for stop_id in {
        stop["stop_id"] for stop in router.destinations if stop["node"] is None
    }:
        yield "destination", stop_id, "not_located", None, None


def arrive_by_matrix(router: BruteForceRouter):
    for meshblock in {origin["meshblock_id"] for origin in router.homes}:
        origins = [
            origin for origin in router.homes if origin["meshblock_id"] == meshblock
        ]
        for deadline in (8 * 3600, 8 * 3600 + 1800, 9 * 3600):
            for pair in router.fastest(deadline - 1800, homes=origins):

                def arrives_by_deadline(budget_s: int) -> bool:
                    return (
                        router.fastest(deadline - budget_s, homes=origins).get(
                            pair, [math.inf]
                        )[0]
                        <= budget_s
                    )

                min_budget_s = bisect_left(range(1801), True, key=arrives_by_deadline)
                yield *pair, seconds_to_datetime(deadline), seconds_to_datetime(
                    deadline - min_budget_s
                ), min_budget_s / 60


def earliest_arrival(router: BruteForceRouter):
    for from_stop in router.stops:
        for to_stop, [(time_s, n_rides), *_] in router.search(
            from_stop, EIGHT_O_CLOCK
        ).items():
            if to_stop != from_stop and to_stop in router.stops:
                yield from_stop, to_stop, seconds_to_datetime(
                    time_s
                ), time_s - EIGHT_O_CLOCK, n_rides


def journey_profiles(router: BruteForceRouter):
    rides = router.rides(RoutingRules())
    for from_stop in router.stops:
        best_arrivals = {}
        for dep_s in sorted(
            {ride.dep_s for ride in rides[from_stop] if 25200 <= ride.dep_s <= 34200},
            reverse=True,
        ):
            boardable = [ride for ride in rides[from_stop] if ride.dep_s == dep_s]
            arrivals = router.explore(
                [(ride.arr_s, 1, ride.to_stop) for ride in boardable],
                dep_s + 1800,
                RoutingRules(),
            )
            boardable += [
                ride
                for node, times in arrivals.items()
                for ride in rides[node]
                if ride.dep_s >= times[0][0]
            ]
            for to_stop, arr_s in min_by_key(
                (ride.to_stop, ride.arr_s) for ride in boardable
            ).items():
                if (
                    to_stop != from_stop
                    and arr_s <= dep_s + 1800
                    and arr_s < best_arrivals.get(to_stop, math.inf)
                ):
                    best_arrivals[to_stop] = arr_s
                    yield from_stop, to_stop, dep_s, arr_s


def meshblocks_reached(
    router: BruteForceRouter, node: str, rules: RoutingRules = RoutingRules()
) -> set[str]:
    arrivals = router.search(node, EIGHT_O_CLOCK, rules)
    return {
        origin["meshblock_id"] for origin in router.homes if origin["node"] in arrivals
    }


def reachable_dwellings(router: BruteForceRouter):
    reachable = defaultdict(set)
    for origin in router.homes:
        reachable[origin["meshblock_id"]] |= meshblocks_reached(router, origin["node"])
    return [
        (meshblock, len(ids), router.dwellings(ids))
        for meshblock, ids in reachable.items()
    ]


def travel_mode_times(router: BruteForceRouter):
    for mode, rules in {
        "transit": RoutingRules(),
        "slow_transit": RoutingRules(speed=0.75),
        "walk": RoutingRules(on_foot=True),
    }.items():
        yield from (
            (mode, *pair, best[0] / 60)
            for pair, best in router.fastest(EIGHT_O_CLOCK, rules).items()
        )


def times_by_ride_limit(router: BruteForceRouter):
    for limit in range(4):
        yield from (
            (*pair, limit, best[0] / 60)
            for pair, best in router.fastest(EIGHT_O_CLOCK, max_rides=limit).items()
        )


def all_day_access(router: BruteForceRouter):
    for start in range(5 * 3600, 26 * 3600 + 1, 1800):
        nearest = min_by_key(
            (meshblock, (best[0], centre))
            for (meshblock, centre), best in router.fastest(start).items()
        )
        yield from (
            (meshblock, seconds_to_datetime(start), centre, seconds / 60)
            for meshblock, (seconds, centre) in nearest.items()
        )


def solver_reconciliation(router: BruteForceRouter):
    cells_sql = "SELECT * EXCLUDE (n_lines) FROM fastest WHERE total_minutes <= 30 AND time_of_day IN (FROM departures)"
    routed, delivered = (
        {
            (centre, meshblock, time): minutes
            for meshblock, centre, _, time, minutes in rows
        }
        for rows in (
            travel_time_matrix(router),
            run_sql(build_sql(FASTEST_CTE, DEPARTURES_CTE, cells_sql), router.folder),
        )
    )
    for centre in {key[0] for key in routed | delivered}:
        routed_keys, delivered_keys = (
            {key for key in side if key[0] == centre} for side in (routed, delivered)
        )
        diffs = [
            abs(routed[key] - delivered[key]) for key in routed_keys & delivered_keys
        ]
        yield centre, len(diffs), len(routed_keys - delivered_keys), len(
            delivered_keys - routed_keys
        ), (fmean(diffs) if diffs else None)


def rail_closure_impact(router: BruteForceRouter):
    baseline = defaultdict(list)
    with_closure = defaultdict(list)
    for times, rules in (
        (baseline, RoutingRules()),
        (with_closure, RoutingRules(closed_type=2)),
    ):
        for meshblock, centre, _, _, minutes in travel_time_matrix(router, rules=rules):
            times[meshblock, centre].append(minutes)
    for pair, times_before in baseline.items():
        times_after = with_closure[pair]
        if (len(times_before), min(times_before)) != (
            len(times_after),
            min(times_after, default=None),
        ):
            yield *pair, len(times_before), len(times_after), min(times_before), min(
                times_after, default=None
            )


def extra_service_impact(router: BruteForceRouter):
    served = [
        [
            {meshblock for meshblock, _ in router.fastest(start, rules)}
            for start in PEAK_STARTS
        ]
        for rules in (RoutingRules(), RoutingRules(extra_buses=True))
    ]
    for district in {row["district"] for row in router.table("meshblocks")} - {None}:
        district_rows = (
            row for row in router.table("meshblocks") if row["district"] == district
        )
        dwellings = [(row["mb_code16"], row["dwelling"] or 0) for row in district_rows]
        means = [
            fmean(
                sum(count for code, count in dwellings if code in ids)
                for ids in by_start
            )
            for by_start in served
        ]
        yield district, sum(count for _, count in dwellings), *means


def route_criticality(router: BruteForceRouter):
    baseline_pairs = set(router.fastest(EIGHT_O_CLOCK))
    for route in {trip["route_id"] for trip in router.table("trips")}:
        remaining_pairs = set(
            router.fastest(EIGHT_O_CLOCK, RoutingRules(closed_route=route))
        )
        disconnected = {meshblock for meshblock, _ in baseline_pairs} - {
            meshblock for meshblock, _ in remaining_pairs
        }
        yield route, len(baseline_pairs - remaining_pairs), len(
            disconnected
        ), router.dwellings(disconnected)


def isochrone_grid(router: BruteForceRouter):
    times = defaultdict(list)
    for node in router.table("nodes"):
        origins = [{"meshblock_id": None, "node": node["node_id"]}]
        for (_, centre), (seconds, _) in router.fastest(
            EIGHT_O_CLOCK, homes=origins
        ).items():
            times[
                centre, math.floor(node["x"] / 500), math.floor(node["y"] / 500)
            ].append(seconds / 60)
    for cell_key, minutes in times.items():
        yield *cell_key, len(minutes), min(minutes), next(
            band for band in (10, 20, 30) if min(minutes) <= band
        )
