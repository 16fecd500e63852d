"""Tests for matrix and service area tables: loading, appending, merging and recovery after interruption."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from rideshed import service_area
from rideshed.operators.service_area import centre_service_area
from rideshed.queries.matrix_steps import filter_origin_range
from rideshed.sources.csv_files import csv_writer
from rideshed.sources.schemas import MATRIX, OD_LINES
from tests.support import towns
from tests.support.compare import assert_rows_equal, create_df

SEVEN = datetime(2019, 11, 4, 7)
NINE = datetime(2019, 11, 4, 9)


def make_od_line(
    meshblock_id: str,
    minute: int,
    total_minutes: float,
    solved_day: int = 11,
    oid: int = 1,
) -> tuple:
    return (
        meshblock_id,
        "King's Gate",
        "S",
        f"2019-11-04 7:{minute:02}",
        total_minutes,
        oid,
        1,
        datetime(2019, 11, solved_day),
    )


@pytest.fixture(scope="module")
def matrix_csv(messy, tmp_path_factory) -> str:
    output_dir = str(tmp_path_factory.mktemp("files") / "matrix")
    csv_writer(messy.od_lines.select(*MATRIX.names).repartition(3)).save(output_dir)
    return output_dir


def test_centre_lookup_handles_apostrophe_in_name_and_sorts_ids_as_strings(spark):
    od_lines = create_df(
        spark,
        OD_LINES,
        [
            make_od_line("9", 0, 5.0),
            make_od_line("10", 1, 6.0),
            make_od_line("10", 1, 27.0),
            make_od_line("8", 2, 27.5),
        ],
    )
    expected = [("10", "King's Gate", 2, 27, 6, 1), ("9", "King's Gate", 1, 5, 5, 2)]
    assert_rows_equal(
        centre_service_area(od_lines, "King's Gate", SEVEN, NINE, 27), expected
    )


def test_origin_range_includes_start_and_excludes_end(spark, tmp_path):
    input_dir = towns.write_town(
        tmp_path, origins=[(oid, "M", 0, 0) for oid in (0, 99, 100, 299, 300, 399)]
    )
    assert_rows_equal(
        filter_origin_range(spark, input_dir).select("oid"), [(100,), (299,)]
    )
