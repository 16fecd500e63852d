"""Test sketches, sampled estimates and the greedy set cover against exact results."""

from bisect import bisect_left, bisect_right
from statistics import fmean

import pytest

from rideshed import Access
from rideshed.analysis import centres as centre_reports
from rideshed.analysis.districts import stratified_slot_sample
from rideshed.queries import centres, districts
from rideshed.queries.definitions import (
    CELLS_CTE,
    SCENARIO_PREDICATE,
    HOMES_CTE,
    LINES_CTE,
    WINDOWS_CTE,
    build_sql,
)
from tests.support.compare import (
    assert_matches_sql,
    assert_rows_equal,
    collect_rows,
    run_sql,
)


@pytest.fixture(params=["messy_folder", "medium_folder"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_catchment_sizes_are_within_tolerance(spark, folder):
    counts_sql = f"""
        SELECT centre_name, start_time, end_time, waiting_minutes, count(*), count(DISTINCT meshblock_id)
        FROM usable JOIN windows ON {SCENARIO_PREDICATE} WHERE centre_name IN (SELECT centrename FROM centres) GROUP BY ALL"""
    exact = {
        row[:5]: row[5]
        for row in run_sql(build_sql(LINES_CTE, WINDOWS_CTE, counts_sql), folder)
    }
    estimates = {
        row[:5]: row[5]
        for row in collect_rows(centres.approx_catchment_sizes(spark, folder))
    }
    assert estimates == pytest.approx(exact, rel=0.05, abs=2)


def test_approx_time_quantiles_are_within_rank_tolerance(spark, folder):
    times_sql = """
        SELECT centre_name, time_of_day::DATE, list(total_minutes ORDER BY total_minutes) FROM lines
        WHERE centre_name IS NOT NULL AND time_of_day IS NOT NULL AND total_minutes IS NOT NULL GROUP BY ALL"""
    exact = {
        row[:2]: row[2] for row in run_sql(build_sql(LINES_CTE, times_sql), folder)
    }
    actual = {
        row[:2]: row[2:]
        for row in collect_rows(centres.approx_time_quantiles(spark, folder))
    }
    assert actual.keys() == exact.keys()
    for key, minutes in exact.items():
        assert actual[key][:3] == (len(minutes), minutes[0], minutes[-1])
        for quantile, value in zip((0.5, 0.9, 0.99), actual[key][3:]):
            low_rank = bisect_left(minutes, value)
            high_rank = bisect_right(minutes, value)
            assert (
                low_rank < high_rank
                and low_rank / len(minutes) - 0.005
                <= quantile
                <= high_rank / len(minutes) + 0.005
            )


def test_sampled_share_is_exact_on_its_sample_and_close_in_large_districts(
    spark, folder
):
    by_minute = run_sql(districts.ACCESS_BY_MINUTE_SQL, folder)
    meshblock_counts = dict(
        run_sql(
            "SELECT district, count(*) FROM meshblocks WHERE district IS NOT NULL GROUP BY 1",
            folder,
        )
    )
    actual = collect_rows(districts.sampled_access_share(spark, folder))
    assert {row[0] for row in actual} == meshblock_counts.keys()
    for district, total_dwellings, estimate, sample in actual:
        shares = {row[1]: row[4] for row in by_minute if row[0] == district}
        assert len(sample) == 30 and sample == sorted(set(sample))
        assert estimate == (
            pytest.approx(fmean(shares[time] for time in sample))
            if total_dwellings
            else None
        )
        if meshblock_counts[district] >= 100:
            assert estimate == pytest.approx(fmean(shares.values()), abs=0.05)


@pytest.mark.parametrize("headway", [2, 4, 10, 12, 15, 20, 30, 60])
def test_stratified_sample_avoids_aliasing_with_headway(headway):
    for phase in range(headway):
        served = [(slot + phase) % headway < headway / 2 for slot in range(121)]
        assert fmean(
            served[slot] for slot in stratified_slot_sample(121, 30)
        ) == pytest.approx(fmean(served), abs=0.15)


def test_greedy_cover_matches_reference_implementation(spark, folder):
    dwellings = dict(run_sql(build_sql(HOMES_CTE, "FROM sizes"), folder))
    catchments = dict(
        run_sql(
            build_sql(
                CELLS_CTE,
                "SELECT centre_name, list(meshblock_id) FROM pairs GROUP BY 1",
            ),
            folder,
        )
    )
    expected, covered = [], 0
    for rank in range(1, 11):
        neg_gain, name = min(
            (-sum(dwellings.get(code, 0) for code in codes), name)
            for name, codes in catchments.items()
        )
        if neg_gain < 0:
            covered -= neg_gain
            expected.append((rank, name, -neg_gain, covered))
            dwellings |= dict.fromkeys(catchments[name], 0)
    assert_rows_equal(centres.greedy_centre_cover(spark, folder), expected)


def test_catchment_overlap_is_independent_of_block_size(messy):
    overlap_df = centre_reports.catchment_overlap(
        Access.delivered(messy), messy.meshblocks, centres_per_block=1
    )
    assert_matches_sql(overlap_df, centres.CATCHMENT_OVERLAP_SQL, messy.folder)
