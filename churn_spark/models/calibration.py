"""Calibration of model scores to churn probabilities with isotonic regression."""

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count

from churn_spark.domain import PROBABILITY, InsufficientDataError
from churn_spark.functions.numbers import round_score
from churn_spark.sources.store import Commit, Store

CALIBRATED_PROBABILITY = "calibrated_probability"
_DATASET = "calibration"


def fit_calibration(scored_df: DataFrame, label_col: str) -> IsotonicRegressionModel:
    """Fit the non-decreasing mapping from score to label that minimises squared error.

    Rows are aggregated to one weighted point per six-decimal score. This gives the same fit as one point
    per customer and bounds the work that MLlib does on a single machine.
    """
    weighted_points = scored_df.groupBy(
        round_score(col(PROBABILITY)).alias(PROBABILITY)
    ).agg(avg(label_col).alias("label"), count("*").cast("double").alias("weight"))
    calibrator = IsotonicRegression(
        featuresCol=PROBABILITY,
        weightCol="weight",
        predictionCol=CALIBRATED_PROBABILITY,
    ).fit(weighted_points)
    if not len(calibrator.boundaries):
        raise InsufficientDataError("There are no customers to calibrate on")
    return calibrator


def calibrate(scored_df: DataFrame, calibrator: IsotonicRegressionModel) -> DataFrame:
    """Add ``calibrated_probability``, which is null where the input probability is null."""
    rounded_df = scored_df.withColumn("_score", round_score(col(PROBABILITY)))
    return calibrator.transform(rounded_df, {calibrator.featuresCol: "_score"}).drop(
        "_score"
    )


def save_calibration(commit: Commit, calibrator: IsotonicRegressionModel) -> None:
    calibrator.write().save(commit.new_folder(_DATASET))


def load_calibration(spark: SparkSession, path: str) -> IsotonicRegressionModel:
    return IsotonicRegressionModel.load(Store(spark, path).path(_DATASET))
