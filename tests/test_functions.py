from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from rideshed import Period, Routing
from rideshed.functions import times
from rideshed.functions.counting import count_estimates, coupon
from rideshed.operators.od_lines import (
    departure_grid,
    filter_lines_on_grid,
    parse_departures,
)
from rideshed.settings import MORNING_PEAK, default_scenarios
from tests.support.compare import assert_rows_equal, create_df, collect_rows
from tests.support.towns import SCENARIOS


def assert_parses(spark, parse, expected: dict):
    df = create_df(spark, "text string", [(text,) for text in expected])
    assert dict(collect_rows(df.select("text", parse("text")))) == expected


def test_parse_departure(spark):
    invalid = [
        None,
        "",
        "2019-11-04",
        "2019-11-04 24:00",
        "2019-02-29 07:00",
        "2019-11-04 7:0",
        "2019-11-04 7:00\n",
    ]
    invalid += [
        " 2019-11-04 7:00",
        "2019-11-04T07:00",
        "2019-11-04 07:00:00.0",
        "2019-11-04 07:00:60",
    ]
    valid = {
        "2019-11-04 7:00": datetime(2019, 11, 4, 7),
        "2020-02-29 23:59:59": datetime(2020, 2, 29, 23, 59, 59),
    }
    assert_parses(spark, times.parse_departure, valid | dict.fromkeys(invalid))


def test_parse_clock(spark):
    invalid = [
        None,
        "",
        "48:00:00",
        "7:00",
        "07:60:00",
        "007:00:00",
        "7:00:00\n",
        "-1:00:00",
        "７:00:00",
    ]
    valid = {"0:00:00": 0, "07:02:03": 25_323, "24:10:00": 87_000, "47:59:59": 172_799}
    assert_parses(spark, times.parse_clock, valid | dict.fromkeys(invalid))


def test_parse_feed_date(spark):
    expected = {"20191104": date(2019, 11, 4)} | dict.fromkeys(
        ["20191131", "2019114", "2019-11-04", ""]
    )
    assert_parses(spark, times.parse_feed_date, expected)


def test_departure_grid_keeps_times_in_session_timezone_dst_gap(spark):
    grid = departure_grid(
        spark, Period("2019-03-10 1:30", "2019-03-10 3:30", step_s=3600)
    )
    assert collect_rows(grid.select(times.format_clock("time_of_day"))) == [
        ("01:30",),
        ("02:30",),
        ("03:30",),
    ]


def test_grid_filter_matches_for_string_and_parsed_departures(messy):
    period = Period("2019-11-04 6:59", "2019-11-09 8:00", step_s=30)
    assert_rows_equal(
        filter_lines_on_grid(messy.od_lines, period),
        filter_lines_on_grid(parse_departures(messy.od_lines), period),
    )


@pytest.mark.parametrize("n_ids", [0, 1, 12, 900, 300_000])
def test_coupons_approximate_distinct_count(spark, n_ids):
    n_coupons = (
        spark.range(n_ids).select(F.count_distinct(coupon("id", 512))).first()[0]
    )
    assert dict(count_estimates(512))[n_coupons] == pytest.approx(n_ids, rel=0.1)


def test_period_bounds_are_inclusive():
    period = Period("2019-11-04 7:00", "2019-11-04 09:00:00")
    assert (period.n_slots, period.first_s, period.last_s) == (121, 25_200, 32_400)


def test_default_scenarios_cover_full_period_and_each_hour_with_two_wait_times():
    assert default_scenarios(MORNING_PEAK) == sorted(SCENARIOS[:6])


@pytest.mark.parametrize(
    "build",
    [
        lambda: Period("2019-11-04 9:00", "2019-11-04 7:00"),
        lambda: Period("2019-11-04 7:00", step_s=0),
        lambda: Routing(cutoff_minutes=-1),
        lambda: Routing(tolerance_m=float("nan")),
    ],
)
def test_invalid_settings_are_rejected(build):
    with pytest.raises(ValueError):
        build()
