"""Scoring job and the reports served from its predictions.

``batch_predict`` scores the whole stored mart with the newest registered
balanced model, adds flag, tier, action and mart context, and replaces the
stored predictions (Parquet, sorted highest risk first) and their CSV
export. Reports read the stored predictions instead of scoring again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlens import config
from churnlens.operators import features as fe
from churnlens.operators import reports as rp
from churnlens.operators import scoring as sc
from churnlens.plans.mart import load_customer_mart
from churnlens.plans.train import latest_model, latest_tag
from churnlens.session import snapshot
from churnlens.sources import exports
from churnlens.sources.stored import read_committed


def predictions_path(spark: SparkSession, data_dir: str) -> str:
    return snapshot(spark, data_dir, latest_tag(spark, data_dir), "predictions")


def predictions_csv_path(spark: SparkSession, data_dir: str) -> str:
    return snapshot(spark, data_dir, latest_tag(spark, data_dir), "predictions_csv")


def score_all(spark: SparkSession, data_dir: str, model_name: str = config.BALANCED_MODEL,
              threshold: float | str = config.DEFAULT_THRESHOLD) -> DataFrame:
    """Predictions for every mart customer (lazy): the 14 prediction columns.

    ``threshold="tuned"`` uses the F1-tuned threshold recorded with the model
    version instead of the fixed one.
    """
    mart = load_customer_mart(spark, data_dir)
    model, record = latest_model(spark, data_dir, model_name)
    if threshold == "tuned":
        threshold = record.get("best_threshold") or config.DEFAULT_THRESHOLD
    scored = sc.score_customers(model, fe.prepare_features(mart))
    decided = sc.decide(scored, threshold)
    return sc.enrich_predictions(decided, mart).select(*sc.PREDICTION_COLUMNS)


def batch_predict(spark: SparkSession, data_dir: str, model_name: str = config.BALANCED_MODEL,
                  threshold: float | str = config.DEFAULT_THRESHOLD) -> DataFrame:
    """Score, write the predictions highest risk first (replacing older ones) and read them back."""
    pred = score_all(spark, data_dir, model_name, threshold)
    path = predictions_path(spark, data_dir)  # after scoring, which may have trained the first model
    rp_order = rp.by_risk()
    pred.orderBy(*rp_order).write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path)
    exports.export_predictions(stored, predictions_csv_path(spark, data_dir))
    return stored


def load_or_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored predictions of ``data_dir``; scored first when there are none."""
    stored = read_committed(spark, predictions_path(spark, data_dir))
    return stored if stored is not None else batch_predict(spark, data_dir)


def score_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    mart = load_customer_mart(spark, data_dir)
    model, _ = latest_model(spark, data_dir)
    return sc.score_customers(model, fe.prepare_features(mart))


def enrich_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_all(spark, data_dir)


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.customer_profile(load_or_predict(spark, data_dir),
                               load_customer_mart(spark, data_dir))


def risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.risk_report(load_or_predict(spark, data_dir))
