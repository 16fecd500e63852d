"""Queries that fit a model to the input OD lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rideshed.analysis.access import Access
from rideshed.learning import profiles
from rideshed.learning.location_models import AccessModel, TravelTimeModel
from rideshed.session import make_scratch_path
from rideshed.sources.tables import StudyData


def learn_travel_time(spark: SparkSession, data_folder: str) -> DataFrame:
    """Train a model and return actual and predicted minimum travel times to centres for the holdout origins."""
    data = StudyData(spark, data_folder)
    model = TravelTimeModel(
        make_scratch_path(spark, "travel-time-model"), data.destinations
    )
    return model.train(data.od_lines, data.origins)


def learn_access(spark: SparkSession, data_folder: str) -> DataFrame:
    """Train a model and return access labels and predicted probabilities for the holdout origins."""
    data = StudyData(spark, data_folder)
    return AccessModel(
        make_scratch_path(spark, "access-model"), data.destinations
    ).train(data.od_lines, data.origins)


def cluster_access_profiles(spark: SparkSession, data_folder: str) -> DataFrame:
    """Group served meshblocks into five clusters by travel time and access reliability."""
    access = Access.delivered(StudyData(spark, data_folder))
    return profiles.cluster_access_profiles(
        access, make_scratch_path(spark, "access-profiles")
    )
