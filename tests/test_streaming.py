"""Check that each streaming job matches its batch result despite late or duplicate OD lines and a crash."""

import re
from collections import defaultdict

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from rideshed import access_summary, service_area
from rideshed.cli import STREAM_JOBS
from rideshed.operators.od_lines import get_fastest_lines, filter_valid_lines
from rideshed.sources.csv_files import csv_writer
from rideshed.streaming.inbox import Inbox
from rideshed.streaming.jobs import DISTRICT_ACCESS, BestMatrixJob, LineLoader
from tests.support.compare import assert_rows_equal


def district_access(data):
    summary = access_summary(
        service_area(data.od_lines, data.centres, data.scenarios),
        data.centres,
        data.meshblocks,
    )
    return summary.filter("centre_type = 'Any' AND NOT is_region").select(
        *DISTRICT_ACCESS.names
    )


def progress(data):
    lines_by_hour = defaultdict(list)
    n_valid = defaultdict(int)
    for line in data.od_lines.collect():
        lines_by_hour[line.solved_at.replace(minute=0)].append(line)
    for line in filter_valid_lines(data.od_lines).collect():
        n_valid[line.solved_at.replace(minute=0)] += 1
    for hour, rows in lines_by_hour.items():
        origins = {row.origin_oid for row in rows}
        batches = {row.batch_id for row in rows}
        yield hour, len(rows), len(rows) - n_valid[hour], len(origins), len(batches)


BATCH_RESULTS = {
    "lines": lambda data: filter_valid_lines(data.od_lines).distinct(),
    "matrix": lambda data: get_fastest_lines(data.od_lines).drop("n_lines"),
    "service-area": lambda data: service_area(
        data.od_lines, data.centres, data.scenarios
    ),
    "districts": district_access,
    "progress": progress,
}


@pytest.fixture(scope="module")
def inbox(spark, messy, tmp_path_factory) -> Inbox:
    """Return a source of three micro-batches, each mixing lines from all deliveries, with duplicates across them."""
    folder = str(tmp_path_factory.mktemp("stream") / "inbox")
    messy.od_lines.repartition(3).write.parquet(folder)
    return Inbox(spark, folder, files_per_lot=1)


@pytest.mark.parametrize("name", BATCH_RESULTS)
def test_micro_batch_replay_after_crash_is_idempotent(
    messy, inbox, tmp_path, monkeypatch, name
):
    job = STREAM_JOBS[name](messy, str(tmp_path))
    original_apply = job.apply_lot

    def crash_after_second_micro_batch(lines, micro_batch_id):
        original_apply(lines, micro_batch_id)
        if micro_batch_id == 1:
            raise OSError("made-up failure")

    monkeypatch.setattr(job, "apply_lot", crash_after_second_micro_batch)
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        job.start(inbox).awaitTermination()
    assert not job.read().isEmpty()

    restarted = STREAM_JOBS[name](messy, str(tmp_path))
    restarted.start(inbox).awaitTermination()
    assert_rows_equal(restarted.read(), BATCH_RESULTS[name](messy))
    if name == "lines":
        assert (
            restarted.quarantined().count()
            == messy.od_lines.count() - filter_valid_lines(messy.od_lines).count()
        )


def test_stored_batches_prunes_partitions_and_pushes_down_batch_id_filter(
    spark, messy, tmp_path, capsys
):
    lines = messy.od_lines.withColumn("batch_id", F.col("batch_id") * 100)
    loader = LineLoader(spark, str(tmp_path))
    loader.apply_lot(lines, 0)
    loader.stored_batches(lines.filter("batch_id IN (300, 400)")).explain("formatted")
    plan = capsys.readouterr().out
    assert re.search(
        r"PartitionFilters: .*batch_range#\d+L IN \((4,6|6,4)\)", plan
    ), plan
    assert (
        "GreaterThanOrEqual(batch_id,300)" in plan
        and "LessThanOrEqual(batch_id,400)" in plan
    ), plan


def test_stream_source_supports_csv(spark, messy, tmp_path):
    csv_writer(messy.od_lines.filter(F.isnotnull("centre_name"))).save(
        str(tmp_path / "inbox" / "monday")
    )
    job = BestMatrixJob(spark, str(tmp_path / "job"))
    job.start(Inbox(spark, str(tmp_path / "inbox"), "csv")).awaitTermination()
    assert_rows_equal(job.read(), BATCH_RESULTS["matrix"](messy))
