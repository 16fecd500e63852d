"""Leg-by-leg itineraries of the fastest journeys, and the resulting load on route segments and footpaths."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rideshed.execution import checkpoint
from rideshed.operators.dwellings import district_homes, with_dwellings
from rideshed.operators.router import Router
from rideshed.operators.sequences import with_running_aggregates
from rideshed.operators.service_area import PAIR_KEY
from rideshed.operators.walking import compute_edge_walk_times, expand_walks_to_edges
from rideshed.settings import PEAK_DEPARTURE, DEFAULT_ROUTING, Period, Routing
from rideshed.sources.tables import Network

LOAD_COLUMNS = ("n_journeys", "dwellings", "nearest_dwellings")

# The backward search returns rides from last to first. Each ride is reversed and includes the walk that follows it.
RIDES_IN_TRAVEL_ORDER = """
    transform(reverse(coalesce(rides, array())), ride -> struct(
        ride.trip_id AS trip_id, ride.route_id AS route_id, ride.walk_s AS then_walk_s,
        ride.to_stop AS from_stop, -ride.to_seq AS from_sequence, -ride.arr_s AS dep_s,
        ride.from_stop AS to_stop, -ride.from_seq AS to_sequence, -ride.dep_s AS arr_s))
"""


def _fastest_journeys(router: Router) -> DataFrame:
    """Return the fastest journey's ``rides`` and ``legs`` per meshblock and centre, breaking ties by fewest rides."""
    start_s = router.period.first_s
    connections = router.search_centres(trace=True)
    candidates = connections.from_first_departure(
        router.meshblock_nodes.withColumn("origin_node", F.col("node_id"))
    )
    sort_keys = "travel_s, n_rides, origin_node != node_id AS moves, -leave_s AS latest"
    best = (
        connections.targets.named(candidates, "node_id")
        .groupBy(*PAIR_KEY)
        .agg(
            F.expr(
                f"min(struct({sort_keys}, leave_s, origin_node, node_id, rides)) AS best"
            )
        )
        .select(*PAIR_KEY, "best.*")
    )

    def build_leg_expr(
        trip_id: str, from_node: str, to_node: str, dep_s: str, arr_s: str
    ) -> str:
        fields = {
            "trip_id": trip_id,
            "from_node": from_node,
            "to_node": to_node,
            "dep_s": dep_s,
            "arr_s": arr_s,
        }
        return f"struct({', '.join(f'{value} AS {name}' for name, value in fields.items())})"

    def build_walk_expr(
        from_node: str, next_ride_index: str, dep_s: str, walk_s: str
    ) -> str:
        to_node = f"coalesce(get(rides, {next_ride_index}).from_stop, node_id)"
        return build_leg_expr(
            "string(NULL)", from_node, to_node, dep_s, f"{dep_s} + {walk_s}"
        )

    first_walk = build_walk_expr(
        "origin_node",
        "0",
        f"{start_s}L",
        "coalesce(get(rides, 0).dep_s - leave_s, travel_s)",
    )
    ride = build_leg_expr(
        "ride.trip_id", "ride.from_stop", "ride.to_stop", "ride.dep_s", "ride.arr_s"
    )
    next_walk = build_walk_expr(
        "ride.to_stop", "place + 1", "ride.arr_s", "ride.then_walk_s"
    )
    legs = f"concat(array({first_walk}), flatten(transform(rides, (ride, place) -> array({ride}, {next_walk}))))"
    return (
        best.withColumn("rides", F.expr(RIDES_IN_TRAVEL_ORDER))
        .withColumn(
            "legs",
            F.expr(
                f"filter({legs}, leg -> leg.trip_id IS NOT NULL OR leg.from_node != leg.to_node)"
            ),
        )
        .selectExpr(
            *PAIR_KEY, "travel_s / 60D AS total_minutes", "n_rides", "legs", "rides"
        )
    )


def journey_itineraries(
    origins: DataFrame,
    destinations: DataFrame,
    network: Network,
    start: datetime = PEAK_DEPARTURE,
    routing: Routing = DEFAULT_ROUTING,
) -> DataFrame:
    """Return one fastest journey from each meshblock to each centre, with its ``legs`` in travel order.

    Legs with a null ``trip_id`` are walks and start as early as possible. Leg times are seconds since midnight.
    """
    return _fastest_journeys(
        Router.prepare(origins, destinations, network, Period(start), routing)
    ).drop("rides")


def journey_time_breakdown(itineraries: DataFrame, meshblocks: DataFrame) -> DataFrame:
    """Break down travel time to the nearest centre, averaged over each district's dwellings with access.

    The walk, wait and ride times show whether a district would benefit most from closer stops,
    more frequent trips or faster ones.
    """

    def sum_leg_seconds(null_check: str) -> str:
        return f"aggregate(legs, 0L, (sum, leg) -> sum + if(leg.trip_id {null_check}, leg.arr_s - leg.dep_s, 0))"

    metrics = f"{sum_leg_seconds('IS NULL')} AS walk_s, {sum_leg_seconds('IS NOT NULL')} AS ride_s, n_rides"
    means = {
        "walk_minutes": "walk_s / 60",
        "wait_minutes": "(round(total_minutes * 60) - walk_s - ride_s) / 60",
        "ride_minutes": "ride_s / 60",
        "mean_rides": "n_rides",
    }
    return (
        itineraries.groupBy("meshblock_id")
        .agg(F.expr(f"min(struct(total_minutes, centre_name, {metrics})) AS quickest"))
        .select("meshblock_id", "quickest.*")
        .join(district_homes(meshblocks), "meshblock_id")
        .groupBy("district")
        .agg(
            F.sum("dwellings").alias("dwelling_with_access"),
            *(
                F.expr(f"try_divide(sum(dwellings * {expr}), sum(dwellings)) AS {name}")
                for name, expr in means.items()
            ),
        )
    )


def segment_loads(
    origins: DataFrame,
    destinations: DataFrame,
    network: Network,
    meshblocks: DataFrame,
    start: datetime = PEAK_DEPARTURE,
    routing: Routing = DEFAULT_ROUTING,
) -> DataFrame:
    """Compute the load on each stop-to-stop route segment and each directed footpath.

    Each meshblock is assigned one fastest journey to each centre within the cutoff. ``n_journeys`` and
    ``dwellings`` are summed over all journeys that use a segment. ``nearest_dwellings`` includes only
    the journey to each meshblock's nearest centre by travel time, so each dwelling is counted once.
    """
    router = Router.prepare(origins, destinations, network, Period(start), routing)
    journeys = checkpoint(with_dwellings(_fastest_journeys(router), meshblocks)).frame
    nearest = journeys.groupBy("meshblock_id").agg(
        F.expr("min(struct(total_minutes, centre_name)) AS quickest")
    )
    journeys = journeys.join(nearest, "meshblock_id").selectExpr(
        "*",
        "1 AS n_journeys",
        "if(centre_name = quickest.centre_name, dwellings, 0) AS nearest_dwellings",
    )

    def sum_loads(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy(*keys).agg(
            *(F.sum(load_col).alias(load_col) for load_col in LOAD_COLUMNS)
        )

    rides = sum_loads(
        journeys.select(*LOAD_COLUMNS, F.inline("rides")),
        "trip_id",
        "route_id",
        "from_sequence",
        "to_sequence",
    )
    stop_times = network.feed.stop_times.join(rides, "trip_id", "left_semi").select(
        "trip_id", "stop_sequence", "stop_id"
    )
    prev_stop_agg = {"previous": (F.max, F.struct("stop_sequence", "stop_id"))}
    ride_segments = (
        rides.join(
            with_running_aggregates(
                stop_times.distinct(),
                ["trip_id"],
                "stop_sequence",
                before=prev_stop_agg,
            ),
            "trip_id",
        )
        .filter("stop_sequence > from_sequence AND stop_sequence <= to_sequence")
        .selectExpr(
            "'ride' AS kind",
            "route_id",
            "previous.stop_id AS from_node",
            "stop_id AS to_node",
            *LOAD_COLUMNS,
        )
    )
    walks = sum_loads(
        journeys.select(*LOAD_COLUMNS, F.inline("legs")).filter("trip_id IS NULL"),
        "from_node",
        "to_node",
    )
    edges = compute_edge_walk_times(network.walk_edges, routing.mode.walk_mps)
    walk_segments = expand_walks_to_edges(
        checkpoint(walks).frame, edges, routing.cutoff_s, router.graph.zones
    )
    walk_segments = walk_segments.withColumn("kind", F.lit("walk"))
    return sum_loads(
        ride_segments.unionByName(walk_segments, allowMissingColumns=True),
        "kind",
        "route_id",
        "from_node",
        "to_node",
    )
