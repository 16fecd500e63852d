"""Unit tests for the aggregation rules of service areas and the access summary."""

from datetime import datetime

import pytest

from rideshed import CentreGroup, access_summary, service_area
from rideshed.sources.schemas import CENTRES, MATRIX_FILE, MESHBLOCKS, SCENARIOS
from tests.support.compare import assert_rows_equal, create_df


def at_hour(hour: int, day: int = 4) -> datetime:
    return datetime(2019, 11, day, hour)


@pytest.fixture
def areas_of(spark):
    def compute(
        travel_times: list[tuple[str, float]], scenarios: list[tuple], **options
    ):
        matrix = create_df(
            spark, MATRIX_FILE, [("M", "Alpha", "S", *row) for row in travel_times]
        )
        centres = create_df(spark, CENTRES, [("Alpha", "Metro"), ("Alpha", "Metro")])
        areas = service_area(
            matrix, centres, create_df(spark, SCENARIOS, scenarios), **options
        )
        return areas.select("label", "waiting_minutes", "n", "max_time", "min_time")

    return compute


@pytest.fixture
def summary_of(spark):
    def compute(
        reachable_pairs: list[tuple[str, str]],
        meshblocks: list[tuple],
        centre_groups=(CentreGroup("Any"),),
    ):
        schema = "meshblock_id string, centre_name string, label string, waiting_minutes double"
        areas = create_df(
            spark, schema, [(*pair, "07:00-09:00", 0.0) for pair in reachable_pairs]
        )
        centres = create_df(
            spark,
            CENTRES,
            [("Alpha", "metro"), ("Beta", "Non-Strategic"), ("Gamma", None)],
        )
        summary = access_summary(
            areas,
            centres,
            create_df(spark, MESHBLOCKS, meshblocks),
            centre_groups,
            "Region",
        )
        return summary.drop("label", "waiting_minutes", "is_region")

    return compute


def test_boundary_departure_counts_in_both_windows(areas_of):
    areas = areas_of(
        [("2019-11-04 8:00", 10.0)],
        [(at_hour(7), at_hour(8), 0.0), (at_hour(8), at_hour(9), 0.0)],
    )
    assert_rows_equal(
        areas, [("07:00-08:00", 0, 1, 10, 10), ("08:00-09:00", 0, 1, 10, 10)]
    )


def test_waiting_time_lowers_threshold_without_changing_travel_times(areas_of):
    travel_times = [
        ("2019-11-04 07:01", 27.0),
        ("2019-11-04 07:02", 30.0),
        ("2019-11-04 07:03", 30.5),
    ]
    areas = areas_of(
        travel_times, [(at_hour(7), at_hour(9), 0.0), (at_hour(7), at_hour(9), 3.0)]
    )
    assert_rows_equal(
        areas, [("07:00-09:00", 0, 2, 30, 27), ("07:00-09:00", 3, 1, 27, 27)]
    )


def test_deduplicates_departures_across_timestamp_formats_keeping_min_time(areas_of):
    areas = areas_of(
        [("2019-11-04 7:05", 12.0), ("2019-11-04 07:05:00", 20.0)],
        [(at_hour(7), at_hour(9), 0.0)],
    )
    assert_rows_equal(areas, [("07:00-09:00", 0, 1, 12, 12)])


def test_supports_overnight_window_and_custom_threshold(areas_of):
    travel_times = [("2019-11-04 23:30", 40.0), ("2019-11-05 0:30", 45.0)]
    areas = areas_of(
        travel_times, [(at_hour(23), at_hour(1, day=5), 0.0)], threshold_minutes=45
    )
    assert_rows_equal(areas, [("23:00-01:00", 0, 2, 45, 40)])


def test_dwellings_count_once_per_meshblock_row_regardless_of_centre_count(summary_of):
    summary = summary_of(
        [("1", "Alpha"), ("1", "Beta")],
        [("1", "North", 5), ("1", "North", 5), ("2", "West", 30)],
    )
    assert_rows_equal(
        summary, [("North", "Any", 10, 10, 1.0), ("Region", "Any", 10, 40, 0.25)]
    )


def test_meshblock_with_null_district_counts_only_towards_regional_access(summary_of):
    assert_rows_equal(
        summary_of([("1", "Alpha")], [("1", None, 8), ("2", "West", 4)]),
        [("Region", "Any", 8, 4, 2.0)],
    )


def test_share_is_null_without_dwellings(summary_of):
    summary = summary_of([("1", "Alpha")], [("1", "North", None)])
    assert_rows_equal(
        summary, [("North", "Any", 0, 0, None), ("Region", "Any", 0, 0, None)]
    )


def test_centre_groups_match_case_sensitive_substrings_and_unmatched_groups_are_omitted(
    summary_of,
):
    centre_groups = [
        CentreGroup("Metro", pattern="Metro"),
        CentreGroup("Strategic", pattern="Strategic"),
    ]
    summary = summary_of(
        [("1", "Alpha"), ("1", "Beta"), ("1", "Gamma")],
        [("1", "North", 2)],
        centre_groups,
    )
    assert_rows_equal(summary.select("centre_type").distinct(), [("Strategic",)])
