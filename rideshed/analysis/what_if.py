"""What-if analysis of how timetable changes affect access.

Variants share one prepared network and one search: each stop event has a tag, and each variant is a
search target whose ``without`` column names the tag to exclude.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rideshed.execution import checkpoint_as_table
from rideshed.functions.geometry import grid_cell
from rideshed.operators.dwellings import district_homes, with_dwellings
from rideshed.operators.router import Router
from rideshed.operators.service_area import PAIR_KEY
from rideshed.operators.targets import SEARCH_CELL_SIZE_M, Targets
from rideshed.operators.timetable import get_stop_events_for_period
from rideshed.settings import (
    MORNING_PEAK,
    PEAK_DEPARTURE,
    DEFAULT_ROUTING,
    Period,
    Routing,
)
from rideshed.sources.tables import Network

# GTFS route types.
RAIL, BUS = 2, 3


def _compare_with_and_without_tag(
    router: Router, tag: str, keys: list[str]
) -> DataFrame:
    """Compare access with and without the stop events tagged ``tag``.

    Return the served departure count (``n_*``) and minimum travel minutes (``min_*``) per meshblock and ``keys``.
    """
    variants = router.centre_stops.withColumn(
        "without", F.explode(F.array(F.lit(None), F.lit(tag)))
    )
    targets = Targets.group(variants, [*keys, "without"], everywhere=not keys)
    intervals = router.search(targets).spells(router.meshblock_nodes)
    min_travel_sql = f"coalesce(walk_s, arrive_s - last_slot * {router.period.step_s})"
    agg_exprs = []
    for variant, condition in (
        ("with", "without IS NULL"),
        ("without", "without IS NOT NULL"),
    ):
        agg_exprs.append(
            F.expr(
                f"sum(if({condition}, last_slot - first_slot + 1, 0)) AS n_{variant}"
            )
        )
        agg_exprs.append(
            F.expr(
                f"min(if({condition}, {min_travel_sql}, NULL)) / 60D AS min_{variant}"
            )
        )
    return intervals.groupBy("meshblock_id", *keys).agg(*agg_exprs)


def closure_impact(
    origins: DataFrame,
    destinations: DataFrame,
    network: Network,
    route_type: int = RAIL,
    period: Period = MORNING_PEAK,
    routing: Routing = DEFAULT_ROUTING,
) -> DataFrame:
    """Return the meshblock-centre pairs with fewer departures or longer travel times if a route type is removed."""
    stop_events = get_stop_events_for_period(network.feed, period, routing).withColumn(
        "tag", F.col("route_type").cast("string")
    )
    router = Router.prepare(
        origins, destinations, network, period, routing, stop_events
    )
    return (
        _compare_with_and_without_tag(router, str(route_type), ["centre_name"])
        .filter("n_with != n_without OR min_with != min_without")
        .selectExpr(
            *PAIR_KEY,
            "n_with AS n_before",
            "n_without AS n_after",
            "min_with AS min_before",
            "min_without AS min_after",
        )
    )


def extra_service_impact(
    origins: DataFrame,
    destinations: DataFrame,
    network: Network,
    meshblocks: DataFrame,
    route_type: int = BUS,
    delay_s: int = 420,
    period: Period = MORNING_PEAK,
    routing: Routing = DEFAULT_ROUTING,
) -> DataFrame:
    """Compare each district's dwellings with access before and after doubling service on a route type.

    Counts are averaged over departures. The proposed timetable repeats every trip of that type ``delay_s`` later.
    """
    if delay_s < 0:
        raise ValueError("the extra trips run after the existing ones")
    baseline_events = get_stop_events_for_period(
        network.feed, period, routing, earlier_s=delay_s
    )
    tags = F.expr(
        f"explode(if(route_type = {route_type}, array('given', 'extra'), array('given')))"
    )
    shifted_times = {
        name: F.expr(f"{name} + if(tag = 'extra', {delay_s}, 0)")
        for name in ("arr_s", "dep_s")
    }
    proposed_events = baseline_events.withColumn("tag", tags).withColumns(shifted_times)
    comparison = _compare_with_and_without_tag(
        Router.prepare(
            origins, destinations, network, period, routing, proposed_events
        ),
        "extra",
        [],
    )
    return (
        district_homes(meshblocks)
        .join(comparison, "meshblock_id", "left")
        .groupBy("district")
        .agg(
            F.sum("dwellings").alias("total_dwelling"),
            F.expr(
                f"sum(dwellings * coalesce(n_without, 0)) / {period.n_slots} AS mean_before"
            ),
            F.expr(
                f"sum(dwellings * coalesce(n_with, 0)) / {period.n_slots} AS mean_after"
            ),
        )
    )


def route_criticality(
    origins: DataFrame,
    destinations: DataFrame,
    network: Network,
    meshblocks: DataFrame,
    start: datetime = PEAK_DEPARTURE,
    routing: Routing = DEFAULT_ROUTING,
) -> DataFrame:
    """For each route, count the pairs, meshblocks and dwellings that lose access if only that route is removed.

    A *link* connects a meshblock to a centre's stops in one search grid cell. Given one known journey for
    a link, only removing a route on that journey can break it. The second search is therefore limited to
    those routes and stops, so its cost does not grow with the number of unrelated routes.
    """
    period = Period(start)
    stop_events = get_stop_events_for_period(network.feed, period, routing).withColumn(
        "tag", F.col("route_id")
    )
    router = Router.prepare(
        origins, destinations, network, period, routing, stop_events
    )
    target_keys = ["centre_name", "square", "deadline_s"]
    stops = router.centre_stops.withColumns(
        {
            "square": F.concat_ws(" ", *grid_cell(SEARCH_CELL_SIZE_M).values()),
            "deadline_s": F.lit(period.first_s + routing.cutoff_s).cast("long"),
        }
    )

    baseline = router.search(Targets.group(stops, target_keys), trace=True)
    routes_used = F.expr(
        "array_distinct(min(struct(n_rides, rides.route_id AS routes)).routes) AS routes"
    )
    journeys = baseline.meeting_deadlines(router.meshblock_nodes).groupBy(
        "meshblock_id", F.col("target").alias("rank")
    )
    links = checkpoint_as_table(baseline.targets.named(journeys.agg(routes_used))).frame
    candidate_links = links.select(
        "meshblock_id", *target_keys, F.explode("routes").alias("without")
    )

    variants = stops.join(candidate_links.drop("meshblock_id").distinct(), target_keys)
    rerouted = router.search(Targets.group(variants, [*target_keys, "without"]))
    reachable_links = (
        rerouted.meeting_deadlines(router.meshblock_nodes)
        .selectExpr("meshblock_id", "target AS rank")
        .distinct()
    )
    broken_links = candidate_links.join(
        rerouted.targets.named(checkpoint_as_table(reachable_links).frame),
        candidate_links.columns,
        "left_anti",
    )

    links_per_pair = links.groupBy(*PAIR_KEY).count()
    pairs_per_meshblock = links_per_pair.groupBy("meshblock_id").agg(
        F.count("*").alias("n_pairs")
    )
    losses_per_route = (
        broken_links.groupBy(*PAIR_KEY, F.col("without").alias("route_id"))
        .count()
        .join(links_per_pair, [*PAIR_KEY, "count"], "left_semi")
        .groupBy("meshblock_id", "route_id")
        .agg(F.count("*").alias("n_lost"))
        .join(with_dwellings(pairs_per_meshblock, meshblocks), "meshblock_id")
        .groupBy("route_id")
        .agg(
            F.sum("n_lost").alias("lost_pairs"),
            F.expr("count_if(n_lost = n_pairs) AS lost_meshblocks"),
            F.expr("sum(if(n_lost = n_pairs, dwellings, 0)) AS lost_dwellings"),
        )
    )
    return (
        network.feed.trips.select("route_id")
        .distinct()
        .join(losses_per_route, "route_id", "left")
        .fillna(0)
    )
