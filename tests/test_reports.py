"""Check each report against hand-computed results for nine synthetic OD lines and four departure times."""

import math
from datetime import datetime

import pytest

from rideshed import Access, Period, StudyData
from rideshed.analysis.districts import rolling_window_access
from rideshed.analysis.meshblocks import compare_periods
from rideshed.plans.reports import REPORTS, Study
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.parallel import run_selected_cases
from tests.support.towns import build_six_stop_town, write_town

TIMES = [datetime(2024, 3, 1, 6, minute) for minute in range(4)]
# Rows are (meshblock, centre, stop, departure minute, travel minutes). M1 has 10 of North's 50 dwellings, M2 has
# all 30 in South, M3 has all 60 in West, and M4 has no origin.
LINES = [
    ("M1", "Alpha", "S4", 0, 20),
    ("M1", "Alpha", "S6", 0, 25),
    ("M1", "Alpha", "S6", 1, 10),
    ("M1", "Beta", "S5", 3, 30),
    *(("M2", "Beta", "S5", minute, 28) for minute in range(4)),
    ("M3", "Alpha", "S4", 0, 31),
]


def build_expected_shares(levels, north, south) -> list[tuple]:
    """Build expected rows per district and level, given the levels at which M1 (north) and M2 (south) are served."""
    districts = [
        ("North", 10, 50, north),
        ("South", 30, 30, south),
        ("West", 0, 60, ()),
    ]
    return [
        (
            name,
            level,
            dwellings * (level in served_levels),
            total,
            dwellings * (level in served_levels) / total,
        )
        for name, dwellings, total, served_levels in districts
        for level in levels
    ]


EXPECTED = {
    "nearest_centres": [
        ("M1", 1, "Alpha", 10, 15, 2),
        ("M1", 2, "Beta", 30, 30, 1),
        ("M2", 1, "Beta", 28, 28, 4),
    ],
    "travel_time_percentiles": [
        ("M1", "Alpha", 2, 10, 20, None),
        ("M1", "Beta", 1, 30, None, None),
        ("M2", "Beta", 4, 28, 28, 28),
    ],
    "access_gaps": [("M1", TIMES[2], TIMES[2], 1, False)],
    "matrix_consistency_audit": [("M1", "Alpha", TIMES[0], "too_slow", 20, 10)],
    "gravity_access": [
        ("M1", (1 / 4 + 1 / 2 + 1 / 8) / 4, 2),
        ("M2", 0.5**2.8, 1),
        ("M3", 0, 0),
        ("M4", 0, 0),
    ],
    "access_grid": [(0, 0, 2, 70, 10, 1 / 7), (3, -1, 1, 30, 30, 1)],
    "unserved_meshblocks": [
        ("M3", 60, "out_of_reach", "Beta", math.hypot(3150, 2499)),
        ("M4", 40, "no_origin", None, None),
    ],
    "unserved_clusters": [("M3", "M3", 1, 60)],
    "access_by_minute": build_expected_shares(
        TIMES, north=[*TIMES[:2], TIMES[3]], south=TIMES
    ),
    "access_curve": build_expected_shares(
        range(1, 31), north=range(10, 31), south=range(28, 31)
    ),
    "access_reliability": build_expected_shares(
        [1, 2, 3, 4], north=[1, 2, 3], south=[1, 2, 3, 4]
    ),
    "district_scorecard": [
        ("South", 30, 1, 0, 1, 0, 1),
        ("North", 50, 0.2, 0.2, 0.2, 0.2, 2),
        ("West", 60, 0, 0, 0, 0, 3),
    ],
    "centre_choice": [
        ("North", 0, 1, 40, 0.8),
        ("North", 2, 1, 10, 0.2),
        ("South", 1, 1, 30, 1),
        ("West", 0, 1, 60, 1),
    ],
    "access_inequality": [
        ("North", 50, 0.6, 0.8),
        ("South", 30, 4, 0),
        ("West", 60, 0, None),
    ],
    "district_centre_times": [
        ("North", "Alpha", 10, 10, 15),
        ("North", "Beta", 10, 30, 30),
        ("South", "Beta", 30, 28, 28),
    ],
    "centre_catchments": [
        ("Alpha", 1, 10, 10, 0),
        ("Beta", 2, 40, 30, 30),
        ("King's Gate", 0, 0, 0, 0),
    ],
    "catchment_overlap": [("Alpha", "Beta", 1, 10, 0.5)],
    "gateway_stops": [
        ("Alpha", "S4", 1, 1, 20, 0.5),
        ("Alpha", "S6", 1, 1, 10, 0.5),
        ("Beta", "S5", 5, 2, 28.4, 1),
    ],
}


@pytest.fixture(scope="module")
def study(spark, tmp_path_factory) -> Study:
    lines = [
        (*key, str(TIMES[minute]), total_minutes, 1, 1, None)
        for *key, minute, total_minutes in LINES
    ]
    folder = write_town(
        tmp_path_factory.mktemp("reports"), **build_six_stop_town(), od_lines=lines
    )
    return Study(
        StudyData(spark, folder), f"{folder}/output", Period(TIMES[0], TIMES[-1])
    )


@pytest.fixture(scope="module")
def reported(request, study):
    return run_selected_cases(request, lambda name: collect_rows(REPORTS[name](study)))


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(reported, name):
    assert_rows_equal(reported[name].result(), EXPECTED[name])


def test_rolling_window_access_over_two_departures(study):
    north = [
        ("North", time, 10, always_served, 50)
        for time, always_served in zip(TIMES, (10, 0, 0))
    ]
    others = [
        row
        for time in TIMES[:3]
        for row in (("South", time, 30, 30, 30), ("West", time, 0, 0, 60))
    ]
    assert_rows_equal(
        rolling_window_access(study.access, study.data.meshblocks, span_slots=1),
        north + others,
    )


def test_compare_periods_on_first_and_second_half(study):
    halves = (
        Access.delivered(study.data, Period(*half)) for half in (TIMES[:2], TIMES[2:])
    )
    expected = [
        ("M1", "Alpha", 2, 0, 10, None, "lost"),
        ("M1", "Beta", 0, 1, None, 30, "gained"),
        ("M2", "Beta", 2, 2, 28, 28, "same"),
    ]
    assert_rows_equal(compare_periods(*halves), expected)
