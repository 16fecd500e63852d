"""Tests for CSV I/O and study input imports. The malformed files are synthetic."""

from pathlib import Path

import pytest

from rideshed import StudyData, service_area
from rideshed.plans import imports
from rideshed.sources.csv_files import (
    InputError,
    csv_writer,
    read_csv,
    read_written_csv,
    write_sorted_csv_parts,
    write_report,
)
from rideshed.sources.schemas import CENTRES, MESHBLOCKS
from rideshed.sources.study_files import PointColumns, read_feed
from tests.support.compare import (
    assert_rows_equal,
    read_csv_rows,
    get_file_mtimes,
    create_df,
)
from tests.support.towns import EDGE_CASE_NAMES

FEED_FILES = {
    "routes.txt": "route_type,route_id,route_color\n2,R,red\n",
    "trips.txt": "\ufeffservice_id,trip_id,route_id\r\nWEEK,007,R\r\n",
    "stop_times.txt": (
        "stop_sequence,stop_id,trip_id,departure_time,arrival_time\n"
        "1,A,007,7:00:00,7:00:00\n2,A,007,,\n3,A,007,6:00:00,6:00:00\n4,A,007,soon,8:00:00\n5,B,007,,\n1,A,7,,\n"
    ),
    "calendar.txt": "service_id,monday,tuesday,wednesday,thursday,friday,saturday,sunday,start_date,end_date\n",
    "calendar_dates.txt": "service_id,date,exception_type\nWEEK,20191104,1\n",
}


def write_files(folder: Path, files: dict[str, str | None]) -> str:
    for name, text in files.items():
        if text is not None:
            (folder / name).parent.mkdir(parents=True, exist_ok=True)
            (folder / name).write_bytes(text.encode())
    return str(folder)


def test_csv_round_trip_preserves_strings(spark, tmp_path):
    values = [
        *EDGE_CASE_NAMES,
        "007",
        "7",
        "",
        None,
        " ",
        '"',
        '""',
        "\\",
        "\\n",
        "a\r\nb",
        "null",
        "NaN",
        "centrename",
    ]
    rows = [(value, other) for value in values for other in (value, None)]
    csv_writer(create_df(spark, CENTRES, rows)).save(str(tmp_path / "out"))
    assert_rows_equal(read_csv(spark, str(tmp_path / "out"), CENTRES), rows)
    assert_rows_equal(read_written_csv(spark, str(tmp_path / "out"), CENTRES), rows)


def test_read_csv_rejects_folder_with_mismatched_header(spark, tmp_path):
    folder = write_files(
        tmp_path,
        {"a.csv": "centrename,centretype\nA,Metro\n", "b.csv": "this,that\n1,2\n"},
    )
    with pytest.raises(InputError, match="lacks the column"):
        read_csv(spark, folder, CENTRES)


def test_read_csv_parses_integers_with_decimal_point(spark, tmp_path):
    folder = write_files(
        tmp_path,
        {"m.csv": "mb_code16,district,dwelling\n1,A,170.0\n2,A,100\n3,A,many\n"},
    )
    assert_rows_equal(
        read_csv(spark, folder, MESHBLOCKS).select("dwelling"),
        [(170,), (100,), (None,)],
    )


def make_matrix_csv(meshblock: str) -> str:
    return f"meshblock_id,centre_name,stop_id,time_of_day,total_minutes\n{meshblock},Alpha,S,2019-11-04 7:00,5\n"


def test_read_csv_splits_large_files_unless_multiline(spark, tmp_path):
    large_csv = "centrename,centretype\n" + '"Old ""Quay"", East",Metro\n' * 40_000
    folder = write_files(
        tmp_path,
        {"plain.csv": large_csv, "broken.csv": large_csv + '"two\nlines",Local\n'},
    )
    df = read_csv(spark, folder, CENTRES)
    assert df.rdd.getNumPartitions() > 3
    assert_rows_equal(
        df.groupBy("centrename").count(),
        [('Old "Quay", East', 80_000), ("two\nlines", 1)],
    )


def test_single_file_and_multipart_outputs_are_globally_sorted(spark, tmp_path):
    df = spark.range(60_000).selectExpr("sha2(string(id), 256) AS key")
    write_report(df, str(tmp_path), "report", ["key"])
    write_sorted_csv_parts(df, str(tmp_path), "listing", ["key"])
    assert (
        len(get_file_mtimes(tmp_path / "listing"))
        > 1
        == len(get_file_mtimes(tmp_path / "report"))
    )
    for name in ("report", "listing"):
        keys = [row["key"] for row in read_csv_rows(tmp_path / name)]
        assert len(keys) == 60_000 and keys == sorted(keys)


def test_gtfs_import_stores_feed_and_reports_invalid_stop_events(spark, tmp_path):
    nodes = create_df(spark, "node_id string", [("A",)])
    output_dir = tmp_path / "data"
    stop_events = imports.import_transit_feed(
        spark, write_files(tmp_path, FEED_FILES), nodes, str(output_dir)
    )
    data = StudyData(spark, str(output_dir))
    assert_rows_equal(data.trips, [("007", "R", "WEEK", None, 2, None)])
    assert_rows_equal(data.calendar_dates, [("WEEK", "20191104", 1)])
    assert_rows_equal(
        stop_events.filter("status = 'ok'"),
        [("007", 1, "A", "R", "WEEK", 25_200, 25_200, "ok")],
    )
    statuses = [row["status"] for row in read_csv_rows(output_dir / "faulty_calls")]
    assert statuses == [
        "untimed",
        "backwards",
        "bad_clock",
        "unknown_stop",
        "unknown_trip",
    ]


@pytest.mark.parametrize(
    ("damage", "message"),
    [
        ({"stop_times.txt": None}, "has no stop_times.txt"),
        ({"stop_times.txt": ""}, "has no header"),
        ({"trips.txt": "trip_id,route_id\n1,R\n"}, r"lacks the column\(s\) service_id"),
        ({"calendar.txt": None, "calendar_dates.txt": None}, "has no calendar"),
        ({"routes.txt": None}, r"lacks the column\(s\) route_type"),
    ],
)
def test_incomplete_feed_raises_descriptive_error(spark, tmp_path, damage, message):
    with pytest.raises(InputError, match=message):
        read_feed(spark, write_files(tmp_path, FEED_FILES | damage))


def test_read_feed_requires_only_one_calendar_file(spark, tmp_path):
    feed = read_feed(spark, write_files(tmp_path, FEED_FILES | {"calendar.txt": None}))
    assert feed.calendar.isEmpty() and feed.calendar_dates.count() == 1


def test_import_applies_point_column_mapping(spark, tmp_path):
    files = {
        "origins.csv": "y,x,code,oid\n2,1,01,1\n2,1,1,2\n,1,01,3\n2,1,,4\n",
        "destinations.csv": 'halt,place,x,y\n009," Quay, The ",3,4\n',
        "centres.csv": 'centrename,centretype\n" Quay, The ",Metro\n" Quay, The ",Local\n',
        "meshblocks.csv": "mb_code16,district,dwelling\n01,North,5\n",
    }
    columns = PointColumns(origin_name="code", centre_name="place", stop_id="halt")
    assert_rows_equal(
        imports.import_study_inputs(
            spark, write_files(tmp_path, files), str(tmp_path / "data"), columns
        ),
        [
            ("origin", "1", "01", 1, 2, "ok"),
            ("origin", "2", "1", 1, 2, "unlisted"),
            ("origin", "3", "01", 1, None, "no_coordinates"),
            ("origin", "4", None, 1, 2, "no_name"),
            ("destination", "009", " Quay, The ", 3, 4, "ok"),
        ],
    )
