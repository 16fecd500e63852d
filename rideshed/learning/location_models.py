"""Predict access and travel time from location, so new addresses can be scored without running the solver.

A model is saved as a folder containing ``model`` (the fitted regression), ``neighbourhoods`` (the training
examples, aggregated per grid cell) and ``quality`` (a CSV report of metrics on the holdout origins).
"""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rideshed.execution import checkpoint
from rideshed.functions.numbers import is_finite
from rideshed.learning.neighbourhoods import neighbourhood_sums, with_features
from rideshed.operators.lookups import flag_matching_keys, join_lookup
from rideshed.operators.nearest import nearest_sites
from rideshed.operators.service_area import filter_by_departure_window, within_budget
from rideshed.settings import MORNING_PEAK, THRESHOLD_MINUTES, Period
from rideshed.sources.csv_files import write_report

log = logging.getLogger(__name__)

HOLDOUT_MODULUS = 5

# Floating-point sums across partitions vary slightly between runs. Rounding keeps predictions reproducible.
DECIMALS = 4


class LocationModel(ABC):
    """Base class for regressions on the distance to the nearest destination and the labels of nearby origins."""

    by: tuple[str, ...] = ()

    def __init__(
        self,
        folder: str,
        destinations: DataFrame,
        period: Period = MORNING_PEAK,
        threshold_minutes: float = THRESHOLD_MINUTES,
    ):
        self._spark = destinations.sparkSession
        self._folder = folder
        valid_destinations = destinations.filter(is_finite("x", "y"))
        self._stops = valid_destinations.selectExpr(
            "centrename AS centre_name", "0 AS site", "x", "y"
        )
        self._period = period
        self._threshold_minutes = threshold_minutes

    def train(self, lines: DataFrame, origins: DataFrame) -> DataFrame:
        """Fit and save the model, holding out every fifth origin id, and return the holdout predictions."""
        lines_in_budget = lines.filter(
            within_budget(self._threshold_minutes) & F.isnotnull("centre_name")
        )
        reachable = filter_by_departure_window(
            lines_in_budget, self._period.start, self._period.end
        )
        points = origins.filter(is_finite("x", "y")).selectExpr(
            "oid AS origin_oid", "x", "y"
        )
        is_holdout = f"origin_oid % {HOLDOUT_MODULUS} = 0"
        examples = checkpoint(
            self._with_remoteness(self._examples(reachable, points)),
            mean=f"avg(if({is_holdout}, NULL, label))",
        )

        training = examples.frame.filter(f"NOT {is_holdout}")
        neighbourhood_sums(training, self.by).write.parquet(
            f"{self._folder}/neighbourhoods", mode="overwrite"
        )
        if examples.metrics["mean"] is None:
            log.warning(
                "there are no examples to train on; the model in %s always predicts 0",
                self._folder,
            )
            training = self._spark.range(1).select(
                *(F.lit(0).cast(dtype).alias(name) for name, dtype in training.dtypes)
            )
        features = self._with_features(
            training, leave_out_self=examples.metrics["mean"] is not None
        )
        model = self._estimator().fit(checkpoint(features).frame)
        model.write().overwrite().save(f"{self._folder}/model")

        predictions = checkpoint(
            self._apply(self._with_features(examples.frame.filter(is_holdout)))
        ).frame
        metrics = self._quality(predictions, examples.metrics["mean"] or 0.0)
        write_report(metrics, self._folder, "quality", ["n_held_out"])
        return predictions.drop("x", "y", "label", "remoteness")

    def predict(self, points: DataFrame) -> DataFrame:
        """Apply the saved model to distinct points with ``x``, ``y`` and the columns in ``by``."""
        return self._apply(self._with_features(self._with_remoteness(points))).drop(
            "remoteness"
        )

    def _with_remoteness(self, points: DataFrame) -> DataFrame:
        points = checkpoint(points).frame
        nearest = nearest_sites(points, self._stops, by=self.by)
        remoteness = F.expr("coalesce(log1p(distance_m / 1000), 0) AS remoteness")
        return join_lookup(points, nearest, [*self.by, "x", "y"], "left").select(
            *points.columns, remoteness
        )

    def _with_features(
        self, points: DataFrame, leave_out_self: bool = False
    ) -> DataFrame:
        sums = self._spark.read.parquet(f"{self._folder}/neighbourhoods")
        df = with_features(points, sums, self.by, leave_out_self)
        return df.withColumn("features", array_to_vector(F.col("features")))

    @abstractmethod
    def _examples(self, reachable: DataFrame, points: DataFrame) -> DataFrame:
        """Build labelled examples by adding ``label`` to the points."""

    @abstractmethod
    def _estimator(self) -> Estimator:
        """Return the estimator to fit."""

    @abstractmethod
    def _apply(self, df: DataFrame) -> DataFrame:
        """Replace ``features`` with the saved model's prediction."""

    @abstractmethod
    def _quality(self, predictions: DataFrame, training_mean: float) -> DataFrame:
        """Compute a single row of evaluation metrics for the holdout predictions."""


class TravelTimeModel(LocationModel):
    """Predicts the minimum travel time from a point to a centre, given that it is within the threshold."""

    by = ("centre_name",)

    def _examples(self, reachable: DataFrame, points: DataFrame) -> DataFrame:
        min_times = reachable.groupBy("origin_oid", "centre_name").agg(
            F.min("total_minutes").alias("actual_minutes")
        )
        centres = self._stops.select("centre_name").distinct()
        examples = join_lookup(min_times, centres, ["centre_name"], "left_semi").join(
            points, "origin_oid"
        )
        return examples.withColumn("label", F.col("actual_minutes"))

    def _estimator(self) -> Estimator:
        return LinearRegression(solver="normal", regParam=0.01)

    def _apply(self, df: DataFrame) -> DataFrame:
        minutes = f"round(least(greatest(prediction, 0), {self._threshold_minutes}D), {DECIMALS}) AS predicted_minutes"
        predictions = LinearRegressionModel.load(f"{self._folder}/model").transform(df)
        return predictions.select(*df.drop("features").columns, F.expr(minutes))

    def _quality(self, predictions: DataFrame, training_mean: float) -> DataFrame:
        def compute_rmse(prediction: Column | float) -> Column:
            return F.sqrt(F.avg((F.col("label") - prediction) ** 2))

        return predictions.agg(
            F.count("*").alias("n_held_out"),
            compute_rmse(F.col("predicted_minutes")).alias("rmse"),
            compute_rmse(training_mean).alias("rmse_of_training_mean"),
        )


class AccessModel(LocationModel):
    """Predicts the probability that any centre is reachable from a point within the threshold."""

    def _examples(self, reachable: DataFrame, points: DataFrame) -> DataFrame:
        examples = flag_matching_keys(
            points, "origin_oid", reachable.select("origin_oid"), "has_access"
        )
        return examples.withColumn("label", F.col("has_access").cast("double"))

    def _estimator(self) -> Estimator:
        return LogisticRegression(family="binomial", regParam=0.01, maxIter=25)

    def _apply(self, df: DataFrame) -> DataFrame:
        probability = F.round(vector_to_array(F.col("probability"))[1], DECIMALS)
        predictions = LogisticRegressionModel.load(f"{self._folder}/model").transform(
            df
        )
        return predictions.select(
            *df.drop("features").columns, probability.alias("probability")
        )

    def _quality(self, predictions: DataFrame, training_mean: float) -> DataFrame:
        auc = BinaryClassificationEvaluator(
            rawPredictionCol="probability", numBins=0
        ).evaluate(predictions)
        return predictions.agg(
            F.count("*").alias("n_held_out"),
            F.when(F.min("label") < F.max("label"), auc).alias("area_under_roc"),
            F.lit(training_mean).alias("training_share_with_access"),
        )
