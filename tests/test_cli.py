"""CLI tests for each pipeline stage, from CSV inputs to the summary."""

import csv

import pyarrow.parquet as pq
import pytest

from rideshed.cli import main
from rideshed.sources.schemas import STUDY_TABLES
from tests.support.compare import read_csv_rows
from tests.support.towns import build_six_stop_town, write_town


def run(*args) -> None:
    main([str(arg) for arg in args])


def test_commands_write_output_for_delivered_od_lines(
    spark, messy_folder, tmp_path, capsys
):
    od_lines_path = f"{messy_folder}/od_lines.parquet"
    run("validate", messy_folder, tmp_path / "checked")
    run("export", messy_folder, tmp_path / "files", "--range-width", 5000)
    run("append", tmp_path / "files", tmp_path / "table")
    run("upsert", od_lines_path, tmp_path / "solved")
    run("refresh", messy_folder, od_lines_path, tmp_path / "areas")
    run("query", messy_folder, tmp_path / "totals", "--name", "district_total")
    assert {"bad_time", "new"} <= {
        cell.strip() for cell in capsys.readouterr().out.split("|")
    }
    assert all(any(folder.rglob("part-*")) for folder in tmp_path.iterdir())


def test_report_accepts_custom_date_and_threshold(spark, tmp_path, capsys):
    od_lines = [
        (code, "Alpha", "S4", "2024-03-01 6:01", minutes, 1, 1, None)
        for code, minutes in (("M1", 35), ("M2", 45))
    ]
    folder = write_town(tmp_path, **{**build_six_stop_town(), "od_lines": od_lines})
    options = (
        "--start",
        "2024-03-01 6:00",
        "--end",
        "2024-03-01 6:03",
        "--threshold",
        40,
    )
    run("query", folder, tmp_path / "nearest", "--name", "nearest_centres", *options)
    assert pq.read_table(tmp_path / "nearest" / "result")[
        "meshblock_id"
    ].to_pylist() == ["M1"]
    run("query", folder, tmp_path / "scores", "--name", "district_scorecard", *options)
    assert (
        read_csv_rows(tmp_path / "scores" / "district_scorecard")[0]["district"]
        == "North"
    )
    with pytest.raises(SystemExit):
        run("query", folder, tmp_path / "totals", "--name", "district_total", *options)
    assert "applies only to" in capsys.readouterr().err


def test_missing_input_exits_with_error_message(spark, tmp_path, capsys):
    with pytest.raises(SystemExit) as exc_info:
        run("compact", tmp_path)
    assert (
        exc_info.value.code == 1
        and "there is no matrix table" in capsys.readouterr().err
    )
