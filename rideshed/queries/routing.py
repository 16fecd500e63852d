"""Journey routing queries. The tests compare their results with an exhaustive search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rideshed.analysis import isochrones, itineraries, reach, travel_times, what_if
from rideshed.operators import matrix
from rideshed.session import make_scratch_path
from rideshed.settings import Period
from rideshed.sources.csv_files import write_sorted_csv_parts
from rideshed.sources.tables import StudyData

PEAK_BOARDINGS = Period("2019-11-04 07:00", "2019-11-04 09:30")
PEAK_DEADLINES = Period("2019-11-04 08:00", "2019-11-04 09:00", step_s=1800)
WHOLE_DAY = Period("2019-11-04 05:00", "2019-11-05 02:00", step_s=1800)


def od_cost_lines(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute the travel time from every origin point to every centre stop at each minute of the morning peak."""
    data = StudyData(spark, data_folder)
    return matrix.od_cost_lines(data.origins, data.destinations, data.network)


def solve_diagnostics(spark: SparkSession, data_folder: str) -> DataFrame:
    """Write the rejects table: points that cannot be located, and origins with departures that reach no centre."""
    data = StudyData(spark, data_folder)
    rejects = matrix.solve_diagnostics(data.origins, data.destinations, data.network)
    return write_sorted_csv_parts(
        rejects,
        make_scratch_path(spark, "diagnostics"),
        "rejects",
        ["role", "point_id"],
    )


def arrive_by_matrix(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute the latest departure from each meshblock that reaches each centre by 08:00, 08:30 and 09:00."""
    data = StudyData(spark, data_folder)
    return matrix.arrive_by_matrix(
        data.origins, data.destinations, data.network, PEAK_DEADLINES
    )


def earliest_arrival(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute the earliest arrival time for every pair of stops, departing at 08:00."""
    data = StudyData(spark, data_folder)
    return reach.earliest_arrival(data.walk_edges, data.feed)


def journey_profiles(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return all Pareto-optimal journeys between stops with a first boarding between 07:00 and 09:30."""
    data = StudyData(spark, data_folder)
    return reach.journey_profiles(data.walk_edges, data.feed, PEAK_BOARDINGS)


def reachable_dwellings(spark: SparkSession, data_folder: str) -> DataFrame:
    """Count the dwellings reachable within 30 minutes of each meshblock, departing at 08:00."""
    data = StudyData(spark, data_folder)
    return reach.reachable_dwellings(data.origins, data.meshblocks, data.network)


def approx_stop_reach(spark: SparkSession, data_folder: str) -> DataFrame:
    """Estimate the number of meshblocks reachable within 45 minutes of each stop, departing at 08:00."""
    data = StudyData(spark, data_folder)
    return reach.approx_stop_reach(data.origins, data.network)


def travel_mode_times(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute travel times to centres by transit, by transit for slow walkers, and on foot, departing at 08:00."""
    data = StudyData(spark, data_folder)
    return travel_times.travel_mode_times(data.origins, data.destinations, data.network)


def times_by_ride_limit(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute travel times to centres using at most 0, 1, 2 and 3 transit legs, departing at 08:00."""
    data = StudyData(spark, data_folder)
    return travel_times.times_by_ride_limit(
        data.origins, data.destinations, data.network
    )


def all_day_access(spark: SparkSession, data_folder: str) -> DataFrame:
    """Find each meshblock's nearest centre by travel time every 30 minutes from 05:00 to 02:00 the next day."""
    data = StudyData(spark, data_folder)
    return travel_times.fastest_centre(
        data.origins, data.destinations, data.network, WHOLE_DAY
    )


def solver_reconciliation(spark: SparkSession, data_folder: str) -> DataFrame:
    """Reconcile the routed matrix with the delivered OD lines for each centre."""
    data = StudyData(spark, data_folder)
    return travel_times.solver_reconciliation(
        data.origins, data.destinations, data.network, data.od_lines
    )


def rail_closure_impact(spark: SparkSession, data_folder: str) -> DataFrame:
    """Find the meshblock and centre pairs whose access worsens without rail service."""
    data = StudyData(spark, data_folder)
    return what_if.closure_impact(
        data.origins, data.destinations, data.network, what_if.RAIL
    )


def extra_service_impact(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compare each district's access before and after duplicating every bus trip seven minutes later."""
    data = StudyData(spark, data_folder)
    return what_if.extra_service_impact(
        data.origins, data.destinations, data.network, data.meshblocks
    )


def route_criticality(spark: SparkSession, data_folder: str) -> DataFrame:
    """Measure the access lost by removing each route individually, for an 08:00 departure."""
    data = StudyData(spark, data_folder)
    return what_if.route_criticality(
        data.origins, data.destinations, data.network, data.meshblocks
    )


def journey_itineraries(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the legs of one fastest journey from each meshblock to each centre, departing at 08:00."""
    data = StudyData(spark, data_folder)
    return itineraries.journey_itineraries(
        data.origins, data.destinations, data.network
    )


def journey_time_breakdown(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute dwelling-weighted walk, wait and ride minutes per district to the fastest centre, departing at 08:00."""
    meshblocks = StudyData(spark, data_folder).meshblocks
    return itineraries.journey_time_breakdown(
        journey_itineraries(spark, data_folder), meshblocks
    )


def segment_loads(spark: SparkSession, data_folder: str) -> DataFrame:
    """Count the dwellings whose fastest journeys use each route segment and footpath, departing at 08:00."""
    data = StudyData(spark, data_folder)
    return itineraries.segment_loads(
        data.origins, data.destinations, data.network, data.meshblocks
    )


def isochrone_grid(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute travel times to each centre on a 500 m grid covering the network, departing at 08:00."""
    data = StudyData(spark, data_folder)
    return isochrones.isochrone_grid(data.destinations, data.network)


def isochrone_outlines(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each centre's 10, 20 and 30 minute isochrones as WKT polygons."""
    return isochrones.isochrone_outlines(isochrone_grid(spark, data_folder))
