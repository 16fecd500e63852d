"""Test that each query with a reference SQL definition returns the same result as that SQL."""

from functools import partial

import pytest

from rideshed.queries.catalog import QUERIES, get_reference_sql
from tests.support.compare import assert_matches_sql
from tests.support.parallel import run_selected_cases

QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]


def assert_matches_definition(spark, folder: str, name: str) -> None:
    assert_matches_sql(QUERIES[name](spark, folder), get_reference_sql(name), folder)


@pytest.fixture(scope="module")
def checks_on_faulty_rows(request, spark, messy_folder):
    return run_selected_cases(
        request, partial(assert_matches_definition, spark, messy_folder)
    )


@pytest.fixture(scope="module")
def checks_on_sample_data(request, spark, small_folder):
    return run_selected_cases(
        request, partial(assert_matches_definition, spark, small_folder)
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql_on_messy_data(checks_on_faulty_rows, name):
    checks_on_faulty_rows[name].result()


@pytest.mark.parametrize(
    "name",
    [
        name
        for name in QUERIES_WITH_SQL
        if not QUERIES[name].__module__.endswith("_steps")
    ],
)
def test_query_matches_reference_sql_on_sample_data(checks_on_sample_data, name):
    checks_on_sample_data[name].result()
