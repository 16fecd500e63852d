"""Test checkpointing, row numbering and query plan scalability."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from rideshed import StudyData, access_summary, service_area
from rideshed.execution import BROADCAST_LIMIT_SETTING, checkpoint
from rideshed.operators import lookups, walking
from rideshed.operators.sequences import with_row_numbers, with_running_aggregates
from rideshed.operators.service_area import matches_centre, within_budget
from rideshed.queries.catalog import QUERIES
from rideshed.session import TASK_SIZE_SETTINGS, get_shared_folder, configure_task_sizes
from tests.support.compare import assert_rows_equal, create_df

UNSCALABLE_PLAN_PATTERN = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|SinglePartition|EvalPython"
)


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_configure_task_sizes_preserves_explicit_settings(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1g")
    configure_task_sizes(session)
    assert session.conf.get("spark.sql.files.maxPartitionBytes") == "1g"
    assert (
        session.conf.get("spark.sql.files.openCostInBytes")
        == TASK_SIZE_SETTINGS["spark.sql.files.openCostInBytes"]
    )


def test_loading_study_data_does_not_modify_session_config(spark, messy_folder):
    session = spark.newSession()
    original_conf = session.conf.getAll
    assert (
        StudyData(session, messy_folder).origins.count()
        and session.conf.getAll == original_conf
    )


def test_checkpoint_size_includes_nested_and_binary_contents(spark):
    text_expr = "repeat('x', 1000)"
    exprs = [
        f"array(array({text_expr}, NULL))",
        f"struct({text_expr} AS `a.b`)",
        f"map(1, {text_expr})",
        f"binary({text_expr})",
    ]
    assert (
        4000
        < checkpoint(spark.range(1).selectExpr(*exprs).toDF(*"abcd")).size_bytes
        < 4400
    )


def test_checkpoint_is_broadcast_only_within_size_limit(spark, plan_of):
    # Spark estimates a generator's output size from its input, so it would broadcast this regardless of actual size.
    exploded = checkpoint(
        spark.range(1).selectExpr("explode(sequence(1L, 5000L)) AS id"),
        largest="max(id)",
    )
    assert (exploded.rows, exploded.metrics) == (5000, {"largest": 5000})
    assert "BroadcastHashJoin" in plan_of(
        spark.range(10**10).join(exploded.for_join(), "id")
    )
    spark.conf.set(BROADCAST_LIMIT_SETTING, exploded.size_bytes - 1)
    try:
        assert "Broadcast" not in plan_of(
            spark.range(10**10).join(exploded.for_join(), "id")
        )
    finally:
        spark.conf.unset(BROADCAST_LIMIT_SETTING)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join_on_skewed_keys(
    spark, nothing_is_small, monkeypatch, how
):
    monkeypatch.setattr(lookups, "ROWS_PER_SALT", 100)
    skewed_df = spark.range(3000, numPartitions=6).selectExpr(
        "array(0, NULL, id)[id % 3] AS key", "id"
    )
    lookup_df = spark.range(0, 3000, 2).selectExpr("id AS key", "-id AS value")
    assert_rows_equal(
        lookups.join_lookup(skewed_df, lookup_df, ["key"], how),
        skewed_df.join(lookup_df, "key", how),
    )


def test_service_area_salts_shuffle_on_centre_name(messy, nothing_is_small, plan_of):
    plan = plan_of(service_area(messy.od_lines, messy.centres, messy.scenarios))
    assert re.search(r"hashpartitioning\(centre_name#\d+, _salt", plan)
    assert not re.search(r"hashpartitioning\((centre_name|travel_date)#\d+, \d", plan)


def test_find_nearest_sources_balances_partitions_for_skewed_source(spark, monkeypatch):
    def spread_spy(*args):
        partitioned_df = original_spread(*args)
        max_partition_sizes.append(
            max(
                row["count"]
                for row in partitioned_df.groupBy(F.spark_partition_id())
                .count()
                .collect()
            )
        )
        return partitioned_df

    original_spread = walking.spread
    max_partition_sizes = []
    monkeypatch.setattr(walking, "spread", spread_spy)
    sources_df = spark.range(900).selectExpr(
        "if(id % 3 = 0, 'Town Centre', string(id)) AS source", "string(id) AS node"
    )
    edges_df = spark.range(900).selectExpr(
        "string(id) AS from_node", "string(id + 1000) AS to_node", "5L AS walk_s"
    )
    nearest_df = walking.find_nearest_sources(
        sources_df, walking.index_footpaths(edges_df)
    )
    assert nearest_df.filter("source = 'Town Centre'").count() == 600
    assert max(max_partition_sizes) < 1.5 * 900 / spark.sparkContext.defaultParallelism


@pytest.mark.parametrize(
    "name", ["filter_centre_list", "join_centre_types", "scan_transit_network"]
)
def test_joins_on_centre_or_stop_are_salted(
    spark, messy_folder, nothing_is_small, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, messy_folder))
    assert "_salt" in plan and not re.search(
        r"hashpartitioning\((centre_name|stop_id)#\d+, \d", plan
    )


@pytest.mark.parametrize(
    "name",
    [
        "filter_time_window",
        "service_area_stats",
        "centre_group_access",
        "approx_catchment_sizes",
    ],
)
def test_time_and_budget_filters_are_pushed_down_to_od_lines_scan(
    spark, messy_folder, plan_of, name
):
    [filters] = re.findall(
        r"PushedFilters: .*total_minutes.*", plan_of(QUERIES[name](spark, messy_folder))
    )
    assert (
        "GreaterThanOrEqual(time_of_day,2019-11-04 )" in filters
        and "LessThanOrEqual(time_of_day,2019-11-" in filters
    )
    assert (
        name == "filter_time_window" or "LessThanOrEqual(total_minutes,30.0)" in filters
    )


def test_rows_are_numbered_in_order_across_partitions(spark):
    df = spark.range(0, 1000, numPartitions=13).filter("id NOT BETWEEN 200 AND 499")
    assert_rows_equal(
        with_row_numbers(df, "n", first=5),
        zip([*range(200), *range(500, 1000)], range(5, 705)),
    )


@pytest.mark.parametrize("block_length", [4, 1000])
def test_running_aggregates_are_independent_of_block_length(spark, block_length):
    rows = [
        (key, position, None if position % 5 == 0 else position * 7 % 11)
        for key in "ab"
        for position in range(-9, 30, 2)
    ]
    df = create_df(spark, "key string, place int, value int", rows)
    aggregates = {
        "before": {"sum": (F.sum, F.col("value"))},
        "after": {"least": (F.min, F.col("value"))},
    }

    def build_expected_row(key, position, value):
        non_null = [
            (pos, val)
            for row_key, pos, val in rows
            if row_key == key and val is not None
        ]
        preceding = [val for pos, val in non_null if pos < position]
        following = [val for pos, val in non_null if pos > position]
        return (
            key,
            position,
            value,
            sum(preceding) if preceding else None,
            min(following, default=None),
        )

    actual_df = with_running_aggregates(
        df, ["key"], "place", **aggregates, block_length=block_length
    )
    assert_rows_equal(actual_df, [build_expected_row(*row) for row in rows])


@pytest.mark.parametrize(
    "name",
    [
        "access_by_minute",
        "access_gaps",
        "access_inequality",
        "centre_group_access",
        "input_key_audit",
        "nearest_centres",
    ],
)
def test_reports_scan_od_lines_once_and_avoid_unscalable_operators(
    spark, messy_folder, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, messy_folder))
    assert len(re.findall(r"Location: .*od_lines", plan)) == 1
    assert not UNSCALABLE_PLAN_PATTERN.search(plan)
