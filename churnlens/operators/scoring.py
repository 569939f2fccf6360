"""Turning probabilities into decisions: flag, risk tier, action, and mart context.

All of it is row-wise built-in expressions (no Python workers), plus one
join to the mart keyed by customer.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens import config
from churnlens.functions import expressions as X


def score_customers(model, features: DataFrame, id_cols: Sequence[str] = config.ID_COLS,
                    features_col: str = "features") -> DataFrame:
    """Class-1 probability of every row under a fitted model, with the id columns.

    ``features`` carries the 22 features as an ``array<double>`` (or vector)
    column; the model is a ``PipelineModel`` whose first stage turns that
    array into a vector. A NaN probability becomes NULL.
    """
    scored = model.transform(features)
    p = vector_to_array("probability")[1]
    return scored.select(*id_cols, X.nan_to_null(p).alias("churn_probability"))


def apply_threshold(scored: DataFrame, threshold: float = config.DEFAULT_THRESHOLD,
                    probability: str = "churn_probability") -> DataFrame:
    """``is_churned_pred`` = 1 when the probability reaches ``threshold``, else 0."""
    p = F.col(probability)
    return scored.withColumn("is_churned_pred",
                             F.when(p >= F.lit(threshold), F.lit(1)).otherwise(F.lit(0)))


def risk_tiers(scored: DataFrame, tiers=config.RISK_TIERS,
               probability: str = "churn_probability") -> DataFrame:
    """``risk_level``: right-closed tiers of the probability; exactly 0 has no tier."""
    return scored.withColumn("risk_level", X.risk_tier(probability, tiers))


def tier_action(scored: DataFrame, actions: Mapping[str, str] = config.TIER_ACTIONS,
                default: str = config.TIER_DEFAULT_ACTION) -> DataFrame:
    """``action`` recommended for the risk tier; no tier, or any other, gets the default."""
    return scored.withColumn("action", X.tier_action("risk_level", actions, default))


ENRICH_COLUMNS = ("customer_city", "customer_state", "frequency", "avg_order_value",
                  "avg_review_score", "has_bad_review", "late_delivery_count",
                  "favorite_category")

PREDICTION_COLUMNS = ("customer_id", "customer_unique_id", "churn_probability",
                      "is_churned_pred", "risk_level", "action") + ENRICH_COLUMNS


def enrich_predictions(scored: DataFrame, mart: DataFrame,
                       columns: Sequence[str] = ENRICH_COLUMNS) -> DataFrame:
    """Left-join place, order count, order value, review score, bad-review flag,
    late count and favourite category from the mart, by customer id."""
    extra = mart.select("customer_id", *[c for c in columns if c not in scored.columns])
    return scored.join(extra, "customer_id", "left")


def decide(scored: DataFrame, threshold: float = config.DEFAULT_THRESHOLD) -> DataFrame:
    """Flag, tier and action for scored customers."""
    return tier_action(risk_tiers(apply_threshold(scored, threshold)))
