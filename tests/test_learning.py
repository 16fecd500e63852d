"""Test the models for held-out accuracy, reproducibility, data leakage and correct reported metrics."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from rideshed import Access, StudyData
from rideshed.learning.location_models import AccessModel, TravelTimeModel
from rideshed.learning.profiles import cluster_access_profiles
from rideshed.queries import learning
from rideshed.queries.definitions import CELLS_CTE, LINES_CTE, POINTS_CTE, build_sql
from tests.support.compare import assert_rows_equal, read_csv_rows, run_sql

IN_TIME_CTE = """
in_time AS (
    FROM lines WHERE centre_name IS NOT NULL AND total_minutes <= 30
                 AND time_of_day BETWEEN '2019-11-04 07:00:00' AND '2019-11-04 09:00:00')
"""


@pytest.fixture(scope="module")
def data(spark, medium_folder) -> StudyData:
    return StudyData(spark, medium_folder)


def test_travel_time_model_beats_mean_baseline_without_leakage(data, tmp_path):
    held_out = TravelTimeModel(str(tmp_path / "model"), data.destinations).train(
        data.od_lines, data.origins
    )
    pdf = held_out.toPandas()
    [metrics] = read_csv_rows(tmp_path / "model" / "quality")
    rmse = np.sqrt(np.mean((pdf.actual_minutes - pdf.predicted_minutes) ** 2))
    assert len(pdf) >= 100 and pdf.predicted_minutes.between(0, 30).all()
    assert rmse == pytest.approx(float(metrics["rmse"])) and rmse <= 0.8 * float(
        metrics["rmse_of_training_mean"]
    )

    # Overwriting the held-out origins' travel times and repartitioning must not change any prediction.
    altered_minutes = F.expr(
        "if(origin_oid % 5 = 0 AND total_minutes <= 30, 1, total_minutes)"
    )
    altered_lines = data.od_lines.withColumn("total_minutes", altered_minutes)
    retrained_held_out = TravelTimeModel(
        str(tmp_path / "again"), data.destinations
    ).train(altered_lines.repartition(5), data.origins)
    assert_rows_equal(
        retrained_held_out.drop("actual_minutes"), held_out.drop("actual_minutes")
    )

    points = data.origins.selectExpr("oid AS origin_oid", "x", "y")
    inputs = held_out.select("origin_oid", "centre_name").join(points, "origin_oid")
    reloaded_model = TravelTimeModel(str(tmp_path / "model"), data.destinations)
    assert_rows_equal(
        reloaded_model.predict(inputs).drop("x", "y"), held_out.drop("actual_minutes")
    )


def test_access_model_auc_on_held_out_origins(data, tmp_path):
    pdf = (
        AccessModel(str(tmp_path), data.destinations)
        .train(data.od_lines, data.origins)
        .toPandas()
    )
    score_diffs = np.subtract.outer(
        *(
            pdf.probability[pdf.has_access == label].to_numpy()
            for label in (True, False)
        )
    )
    auc = np.mean((score_diffs > 0) + (score_diffs == 0) / 2)
    assert pdf.probability.between(0, 1).all() and auc >= 0.85
    assert float(
        read_csv_rows(tmp_path / "quality")[0]["area_under_roc"]
    ) == pytest.approx(auc)


def test_travel_time_examples_match_sql_with_invalid_rows(spark, messy_folder):
    examples_sql = """
        SELECT origin_oid, centre_name, min(total_minutes) FROM in_time JOIN origin_points ON oid = origin_oid
        WHERE oid % 5 = 0 AND centre_name IN (SELECT centrename FROM stop_points) GROUP BY ALL"""
    actual = learning.learn_travel_time(spark, messy_folder).where(
        "predicted_minutes BETWEEN 0 AND 30"
    )
    assert_rows_equal(
        actual.drop("predicted_minutes"),
        run_sql(
            build_sql(LINES_CTE, POINTS_CTE, IN_TIME_CTE, examples_sql), messy_folder
        ),
    )


def test_access_examples_match_sql_with_invalid_rows(spark, messy_folder):
    examples_sql = "SELECT oid, oid IN (SELECT origin_oid FROM in_time) FROM origin_points WHERE oid % 5 = 0"
    actual = learning.learn_access(spark, messy_folder).where(
        "probability BETWEEN 0 AND 1"
    )
    assert_rows_equal(
        actual.drop("probability"),
        run_sql(
            build_sql(LINES_CTE, POINTS_CTE, IN_TIME_CTE, examples_sql), messy_folder
        ),
    )


def test_clusters_are_compact_and_reproducible(data, tmp_path):
    clustered = cluster_access_profiles(Access.delivered(data), str(tmp_path))
    pdf = clustered.toPandas()
    features = pdf[["min_time", "mean_time"]].assign(
        departures=pdf.n_departures * 30 / 121
    )
    within_cluster_sse = (
        ((features - features.groupby(pdf.cluster_id).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert (
        within_cluster_sse <= 0.2 * ((features - features.mean()) ** 2).to_numpy().sum()
    )
    sizes = {
        int(cluster["cluster_id"]): int(cluster["n_meshblocks"])
        for cluster in read_csv_rows(tmp_path / "clusters")
    }
    assert sizes == pdf.cluster_id.value_counts().to_dict() and set(sizes) == set(
        range(5)
    )
    repartitioned = Access.of(data.od_lines.repartition(7), data.centres)
    assert_rows_equal(cluster_access_profiles(repartitioned, str(tmp_path)), clustered)


def test_profiles_match_sql_with_invalid_rows(spark, messy_folder):
    profiles_sql = """
        SELECT meshblock_id, min(minutes), avg(minutes), count(*)
        FROM (SELECT meshblock_id, time_of_day, min(total_minutes) AS minutes FROM cells GROUP BY ALL) GROUP BY 1"""
    actual = learning.cluster_access_profiles(spark, messy_folder).drop("cluster_id")
    assert_rows_equal(actual, run_sql(build_sql(CELLS_CTE, profiles_sql), messy_folder))
