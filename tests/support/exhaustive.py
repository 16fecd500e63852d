"""Brute-force reference router: one Dijkstra search over all edges and rides per start. Uses no rideshed code."""

from __future__ import annotations

import heapq
import math
import re
from collections import defaultdict, namedtuple
from datetime import datetime, timedelta
from functools import cache, cached_property
from itertools import combinations
from typing import NamedTuple

import pyarrow.parquet as pq

MIDNIGHT = datetime(2019, 11, 4)
EIGHT_O_CLOCK = 8 * 3600
PEAK_STARTS = range(7 * 3600, 9 * 3600 + 1, 60)
WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)

Ride = namedtuple("Ride", "trip_id route_id route_type from_stop to_stop dep_s arr_s")


class RoutingRules(NamedTuple):
    speed: float = 1.25
    cutoff_s: int = 1800
    closed_type: int | None = None
    closed_route: str | None = None
    extra_buses: bool = False
    on_foot: bool = False


def seconds_to_datetime(seconds: int) -> datetime:
    return MIDNIGHT + timedelta(seconds=seconds)


def _all_finite(*numbers) -> bool:
    return all(number is not None and math.isfinite(number) for number in numbers)


def _parse_gtfs_time(text: str | None) -> int | None:
    match = re.fullmatch(r"(\d\d?):([0-5]\d):([0-5]\d)", text or "", re.ASCII)
    return (
        int(match[1]) * 3600 + int(match[2]) * 60 + int(match[3])
        if match and int(match[1]) < 48
        else None
    )


def _parse_gtfs_date(text: str) -> datetime | None:
    try:
        return datetime.strptime(text, "%Y%m%d") if len(text) == 8 else None
    except ValueError:
        return None


class BruteForceRouter:
    def __init__(self, folder: str):
        self.folder = folder
        self.table = cache(
            lambda name: pq.read_table(f"{folder}/{name}.parquet").to_pylist()
        )
        self.edges, self.rides, self.search = (
            cache(self._edges),
            cache(self._rides),
            cache(self._search),
        )

    def snap(self, point: dict) -> str | None:
        if not _all_finite(point["x"], point["y"]):
            return None
        coords = (point["x"], point["y"])
        distances = [
            (math.dist(coords, (node["x"], node["y"])), node["node_id"])
            for node in self.table("nodes")
        ]
        return min(distances)[1] if distances and min(distances)[0] <= 500 else None

    @cached_property
    def origins(self) -> list[dict]:
        return [{**point, "node": self.snap(point)} for point in self.table("origins")]

    @cached_property
    def destinations(self) -> list[dict]:
        return [
            {**point, "node": self.snap(point)} for point in self.table("destinations")
        ]

    @cached_property
    def homes(self) -> list[dict]:
        return [
            point
            for point in self.origins
            if None not in (point["node"], point["meshblock_id"])
        ]

    @cached_property
    def centre_stops(self) -> list[dict]:
        return [
            point
            for point in self.destinations
            if None not in (point["node"], point["centrename"])
        ]

    @cached_property
    def stops(self) -> set[str]:
        return {stop_time["stop_id"] for stop_time in self.table("stop_times")}

    def dwellings(self, meshblock_ids) -> int:
        return sum(
            row["dwelling"] or 0
            for row in self.table("meshblocks")
            if row["mb_code16"] in meshblock_ids
        )

    def _edges(self, speed: float) -> dict[str, list[tuple[str, int]]]:
        edges = defaultdict(list)
        for edge in self.table("walk_edges"):
            if _all_finite(edge["length_m"]) and edge["length_m"] >= 0:
                edges[edge["from_node"]].append(
                    (edge["to_node"], math.ceil(edge["length_m"] / speed))
                )
        return edges

    def _services_on(self, day: datetime) -> set[str]:
        active_services = set()
        for row in self.table("calendar"):
            start_date = _parse_gtfs_date(row["start_date"])
            end_date = _parse_gtfs_date(row["end_date"])
            if (
                start_date
                and end_date
                and start_date <= day <= end_date
                and row[WEEKDAYS[day.weekday()]] == 1
            ):
                active_services.add(row["service_id"])
        exceptions = [
            row
            for row in self.table("calendar_dates")
            if _parse_gtfs_date(row["service_date"]) == day
        ]
        active_services |= {
            row["service_id"] for row in exceptions if row["exception_type"] == 1
        }
        return active_services - {
            row["service_id"] for row in exceptions if row["exception_type"] == 2
        }

    @cached_property
    def all_rides(self) -> list[Ride]:
        stop_times_by_trip = defaultdict(dict)
        for row in self.table("stop_times"):
            stop_time = (
                row["stop_id"],
                _parse_gtfs_time(row["arrival_time"]),
                _parse_gtfs_time(row["departure_time"]),
            )
            stop_times_by_trip[row["trip_id"]][row["stop_sequence"]] = stop_time
        rides = []
        for offset_s in (-86400, 0, 86400):
            services = self._services_on(seconds_to_datetime(offset_s))
            for trip in (
                trip for trip in self.table("trips") if trip["service_id"] in services
            ):
                stop_times = [
                    stop_time
                    for _, stop_time in sorted(
                        stop_times_by_trip[trip["trip_id"]].items()
                    )
                ]
                for (from_stop, _, dep_s), (to_stop, arr_s, _) in combinations(
                    stop_times, 2
                ):
                    if _all_finite(dep_s, arr_s) and dep_s <= arr_s:
                        trip_fields = (
                            trip["trip_id"],
                            trip["route_id"],
                            trip["route_type"],
                        )
                        rides.append(
                            Ride(
                                *trip_fields,
                                from_stop,
                                to_stop,
                                dep_s + offset_s,
                                arr_s + offset_s,
                            )
                        )
        return rides

    def _rides(self, rules: RoutingRules) -> dict[str, list[Ride]]:
        by_stop = defaultdict(list)
        for ride in [] if rules.on_foot else self.all_rides:
            if (
                ride.route_type != rules.closed_type
                and ride.route_id != rules.closed_route
            ):
                by_stop[ride.from_stop].append(ride)
            if rules.extra_buses and ride.route_type == 3:
                by_stop[ride.from_stop].append(
                    ride._replace(dep_s=ride.dep_s + 420, arr_s=ride.arr_s + 420)
                )
        return by_stop

    def explore(
        self, queue: list[tuple], until_s: int, rules: RoutingRules
    ) -> dict[str, list[tuple[int, int]]]:
        """Search from (time, rides, node) states and return each node's Pareto-optimal (time, rides), earliest first."""
        edges = self.edges(rules.speed)
        rides = self.rides(rules)
        arrivals = {}
        heapq.heapify(queue)
        while queue:
            time_s, n_rides, node = heapq.heappop(queue)
            if time_s > until_s or (
                node in arrivals and arrivals[node][-1][1] <= n_rides
            ):
                continue
            arrivals.setdefault(node, []).append((time_s, n_rides))
            for neighbour, walk_s in edges.get(node, ()):
                heapq.heappush(queue, (time_s + walk_s, n_rides, neighbour))
            for ride in rides.get(node, ()):
                if time_s <= ride.dep_s and ride.arr_s <= until_s:
                    heapq.heappush(queue, (ride.arr_s, n_rides + 1, ride.to_stop))
        return arrivals

    def _search(
        self, node: str, start_s: int, rules: RoutingRules = RoutingRules()
    ) -> dict[str, list[tuple[int, int]]]:
        return self.explore([(start_s, 0, node)], start_s + rules.cutoff_s, rules)

    def journeys(
        self,
        start_s: int,
        rules: RoutingRules = RoutingRules(),
        homes: list[dict] | None = None,
    ):
        """Yield (origin, destination, seconds, rides) for each Pareto-optimal journey starting at ``start_s``."""
        for origin in self.homes if homes is None else homes:
            arrivals = self.search(origin["node"], start_s, rules)
            for stop in self.centre_stops:
                for time_s, n_rides in arrivals.get(stop["node"], ()):
                    yield origin, stop, time_s - start_s, n_rides

    def fastest(
        self,
        start_s: int,
        rules: RoutingRules = RoutingRules(),
        homes: list | None = None,
        max_rides=math.inf,
    ) -> dict:
        """Return the (seconds, stop_id) of the fastest journey for each (meshblock, centre) pair."""
        return min_by_key(
            ((origin["meshblock_id"], stop["centrename"]), (seconds, stop["stop_id"]))
            for origin, stop, seconds, n_rides in self.journeys(start_s, rules, homes)
            if n_rides <= max_rides
        )


def min_by_key(pairs) -> dict:
    """Return the minimum value for each key."""
    minimums = {}
    for key, value in pairs:
        minimums[key] = min(minimums.get(key, value), value)
    return minimums


def transitive_closure(edges: list[tuple]) -> dict:
    """Map each vertex to the set of vertices reachable from it along directed edges, including itself."""
    neighbours = {vertex: set() for edge in edges for vertex in edge}
    for src, dst in edges:
        neighbours[src].add(dst)
    reachable = {}
    for vertex in neighbours:
        reachable[vertex], frontier = set(), {vertex}
        while frontier:
            reachable[vertex] |= frontier
            frontier = set().union(*map(neighbours.get, frontier)) - reachable[vertex]
    return reachable
