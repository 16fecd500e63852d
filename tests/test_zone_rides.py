"""Tests for zone-partitioned journey search, where each zone receives only its subset of the timetable."""

from datetime import date

import pytest

from rideshed.operators import journeys
from rideshed.operators.transit_graph import index_stop_events
from rideshed.queries.catalog import QUERIES
from tests.support import expected_routing
from tests.support.compare import assert_rows_equal, create_df


@pytest.mark.parametrize("name", ["journey_profiles", "reachable_dwellings"])
def test_journeys_match_exhaustive_search_without_checkpointing_labels(
    spark, messy_folder, exhaustive, checkpoints, monkeypatch, name
):
    monkeypatch.setattr(journeys, "FEW_LABELS", 0)
    assert_rows_equal(
        QUERIES[name](spark, messy_folder), getattr(expected_routing, name)(exhaustive)
    )
    checkpointed_columns = {
        column for table in checkpoints for column in table.frame.columns
    }
    assert "state" in checkpointed_columns and "at_s" not in checkpointed_columns


def test_hop_times_are_lower_bounds_when_stop_times_are_non_monotonic(spark):
    # The second stop time in this synthetic trip is deliberately wrong: A to C takes 100 seconds, not 800 or more.
    stop_times = {"A": 100, "B": 900, "C": 200, "D": 1000}
    rows = [
        ("T", date(2019, 11, 4), "R", seq, stop, t, t)
        for seq, (stop, t) in enumerate(stop_times.items())
    ]
    trip_schema = "trip_id string, service_date date, route_id string"
    stop_events = index_stop_events(
        create_df(
            spark,
            f"{trip_schema}, stop_sequence int, stop_id string, arr_s long, dep_s long",
            rows,
        )
    )
    hops = stop_events.frame.select("stop_id", "next_stop", "hop_s").dropna()
    assert_rows_equal(hops, [("A", "B", 100), ("B", "C", 0), ("C", "D", 100)])
