"""Correction of scores that were learned on artificially balanced classes.

Oversampling and class weights shift a model's probabilities. A non-decreasing function of the score,
fitted by least squares to the outcomes of customers that the model has not seen (isotonic
regression), brings them back to observed shares and keeps the ranking.
"""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens import config

SCORE = "churn_probability"
CALIBRATED = "calibrated_probability"


def outcomes_by_score(scored: DataFrame, score: str = SCORE, label: str = config.LABEL_COL) -> DataFrame:
    """Customers and churned ones of each distinct score."""
    return scored.groupBy(score).agg(F.count(F.lit(1)).alias("customers"), F.count_if(F.col(label) == 1).alias("churned"))


def fit_correction(outcomes: DataFrame, score: str = SCORE) -> IsotonicRegressionModel:
    """The best non-decreasing function from scores to churned shares.

    Neighbouring scores are merged within ranges first, so Spark's driver gets only the steps of the function.
    """
    shares = outcomes.select(score, (F.col("churned") / F.col("customers")).alias("share"),
                             F.col("customers").cast("double").alias("weight"))
    return IsotonicRegression(featuresCol=score, labelCol="share", weightCol="weight", predictionCol=CALIBRATED).fit(shares)


def correction_path(record) -> str:
    """Where the correction of a registered model version is kept: beside that version."""
    return f"{record['path']}-calibration"
