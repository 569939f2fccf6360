"""Reports over predictions: rankings, pages, lookups and summaries.

Global orderings use range-partitioned ranks (``functions.ranking``) or
Spark's top-k (``orderBy().limit()``, planned as a per-partition top-k and a
merge of k rows); grouped summaries are hash aggregates. Only bounded
results (a page, a top-k, one summary row) ever meet in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.expressions import round_half_even
from churnlens.functions.ranking import global_rank

P = "churn_probability"


def by_risk() -> tuple:
    """Probability descending (NULL last), ties by customer id."""
    return (F.desc_nulls_last(P), F.asc("customer_id"))


def _number(df: DataFrame, order=None, start: int = 0, name: str = "position") -> DataFrame:
    """1-based positions over an already bounded result (a top-k or a page)."""
    w = Window.orderBy(*(order or by_risk()))
    return df.withColumn(name, (F.row_number().over(w) + F.lit(start)).cast("bigint"))


def rank_by_risk(pred: DataFrame) -> DataFrame:
    """Every prediction with its position by probability (highest first, ties by id)."""
    ranked = global_rank(pred.select("customer_id", P), by_risk())
    return ranked.select(F.col("position").cast("bigint"), "customer_id", P)


def top_risk_customers(pred: DataFrame, k: int = 10, mart: DataFrame | None = None) -> DataFrame:
    """The ``k`` most likely churners with tier, order count, review score and action.

    Given the ``mart``, only the chosen customers' order count and score are read from it."""
    top = pred.orderBy(*by_risk()).limit(k)
    if mart is not None:
        context = mart.select("customer_id", "frequency", "avg_review_score")
        top = top.join(context.join(F.broadcast(top.select("customer_id")), "customer_id", "left_semi"), "customer_id", "left")
    return _number(top).select("position", "customer_id", P, "risk_level", "frequency",
                               "avg_review_score", "action")


def highest_risk_customer(pred: DataFrame) -> DataFrame:
    """The single customer with the largest probability (smallest id on ties)."""
    return pred.orderBy(*by_risk()).limit(1).select("customer_id", P)


def tier_choice(choice: str | None) -> str | None:
    """A tier picked in a user interface: 'All' or nothing means every tier,
    anything else is matched in lower case ('High' selects 'high')."""
    if choice is None or choice.strip() == "" or choice.strip().lower() == "all":
        return None
    return choice.lower()


def filter_by_risk(pred: DataFrame, level: str | None = None) -> DataFrame:
    """Rows of one tier (exact text); no tier, or an empty one, keeps every row."""
    rows = pred if not level else pred.where(F.col("risk_level") == F.lit(level))
    return rows.select("customer_id", P, "risk_level")


def customer_lookup(pred: DataFrame, customer_id: str) -> DataFrame:
    """The prediction of one customer id (exact text); no row when unknown."""
    return (pred.where(F.col("customer_id") == F.lit(customer_id)).limit(1)
            .select("customer_id", P, "is_churned_pred", "risk_level"))


def customer_page(pred: DataFrame, level: str | None = None, limit: int = 100,
                  offset: int = 0) -> DataFrame:
    """Places ``offset + 1`` to ``offset + limit`` by risk, of one tier or all.

    ``total`` is the number of rows after the tier filter and before paging.
    """
    if limit < 0 or offset < 0:
        raise ValueError("limit and offset must not be negative")
    rows = pred if not level else pred.where(F.col("risk_level") == F.lit(level))
    total = rows.agg(F.count(F.lit(1)).alias("total"))
    page = rows.orderBy(*by_risk()).offset(offset).limit(limit)
    page = _number(page, start=offset)
    return (page.crossJoin(F.broadcast(total))
            .select("position", "customer_id", P, "risk_level", "total"))


def risk_distribution(pred: DataFrame) -> DataFrame:
    """Customers per tier present (no tier reported as 'nan') and each tier's share."""
    counts = (pred.groupBy(F.coalesce(F.col("risk_level"), F.lit("nan")).alias("risk_level"))
              .agg(F.count(F.lit(1)).alias("customers")))
    # One row per tier: a window over all of them is a handful of rows.
    share = F.col("customers") / F.sum("customers").over(Window.partitionBy())
    return (counts.select("risk_level", "customers", share.alias("share"))
            .orderBy(F.desc("customers"), "risk_level"))


def churn_overview(pred: DataFrame) -> DataFrame:
    """Customers, predicted churners, their rate (3 decimals, halves to even) and critical count."""
    agg = pred.agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.coalesce(F.sum("is_churned_pred"), F.lit(0)).cast("bigint").alias("predicted_churned"),
        F.count_if(F.col("risk_level") == "critical").alias("critical_count"),
    )
    rate = F.when(F.col("total_customers") > 0,
                  round_half_even(F.col("predicted_churned") / F.col("total_customers"), 3))
    return agg.select("total_customers", "predicted_churned", rate.alias("churn_rate"),
                      "critical_count")


def churn_rate_by_state(pred: DataFrame) -> DataFrame:
    """Mean predicted flag per state (exact text) to 3 decimals; NULL states are left out."""
    return (pred.where(F.col("customer_state").isNotNull())
            .groupBy("customer_state")
            .agg(round_half_even(F.avg("is_churned_pred"), 3).alias("churn_rate")))


def top_churn_states(pred: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` states with the highest rounded churn rate, ties by state."""
    order = (F.desc("churn_rate"), F.asc("customer_state"))
    top = churn_rate_by_state(pred).orderBy(*order).limit(k)
    return _number(top, order).select("position", "customer_state", "churn_rate")


def state_risk_summary(pred: DataFrame) -> DataFrame:
    """Per state (NULL states together): customers, churners, critical count, mean
    probability and the unrounded churn rate."""
    return pred.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("customers"),
        F.coalesce(F.sum("is_churned_pred"), F.lit(0)).cast("bigint").alias("predicted_churned"),
        F.count_if(F.col("risk_level") == "critical").alias("critical_count"),
        F.avg(P).alias("mean_probability"),
        (F.sum("is_churned_pred") / F.count(F.lit(1))).alias("churn_rate"),
    )


def stats_summary(pred: DataFrame, importance: DataFrame, k: int = 10) -> DataFrame:
    """One nested record: totals, churn rate, customers by tier, rates by state and the
    ``k`` most important features.

    The maps have one entry per tier and per state, and the list ``k``
    entries, so the single output row stays small whatever the data size.
    """
    overview = churn_overview(pred).select("total_customers", "predicted_churned", "churn_rate")
    tiers = risk_distribution(pred).agg(F.map_from_entries(F.collect_list(
        F.struct("risk_level", "customers"))).alias("by_risk_level"))
    states = churn_rate_by_state(pred).agg(F.map_from_entries(F.collect_list(
        F.struct("customer_state", "churn_rate"))).alias("churn_rate_by_state"))
    feature_col = "features" if "features" in importance.columns else "feature"
    top = (importance.orderBy(F.desc("importance"), F.asc(feature_col)).limit(k)
           .agg(F.sort_array(F.collect_list(F.struct(
               (-F.col("importance")).alias("_key"), F.col(feature_col).alias("features"),
               "importance"))).alias("_top"))
           .select(F.transform("_top", lambda e: F.struct(e["features"].alias("features"),
                                                          e["importance"].alias("importance")))
                   .alias("top_features")))
    return overview.crossJoin(tiers).crossJoin(states).crossJoin(top)


RISK_REPORT_LABELS = ("Customer ID", "City", "State", "Churn Prob", "Risk", "Orders",
                      "Avg Review", "Recommended Action")


def risk_report(pred: DataFrame, choice: str | None = None, limit: int = 200) -> DataFrame:
    """The risk table as shown to people: the top ``limit`` rows of the chosen tier
    (see ``tier_choice``) in eight labelled columns, tier in capitals, probability
    as a one-decimal percentage."""
    page = customer_page(pred, tier_choice(choice), limit, 0).select("customer_id", "position")
    rows = pred.join(page, "customer_id", "inner").orderBy("position")
    # Round half to even first (as Python's percent format does); the text then
    # only prints the rounded value.
    percent = F.format_string("%.1f%%", round_half_even(F.col(P) * 100, 1))
    values = [F.col("customer_id"), F.col("customer_city"), F.col("customer_state"), percent,
              F.upper(F.coalesce(F.col("risk_level"), F.lit("nan"))), F.col("frequency"),
              F.col("avg_review_score"), F.col("action")]
    return rows.select(*[v.alias(n) for v, n in zip(values, RISK_REPORT_LABELS)])


def customer_profile(pred: DataFrame, mart: DataFrame, ids: list[str] | None = None) -> DataFrame:
    """One profile row per customer: probability, tier, orders, order value, place,
    favourite category, review score, late count, yes/no flags, revenue and action.

    Card use, voucher use and revenue come from the mart, which predictions
    do not carry.
    """
    def yes_no(c: str):
        return F.when(F.col(c) > 0, F.lit("Yes")).otherwise(F.lit("No"))

    rows = pred if not ids else pred.where(F.col("customer_id").isin(list(ids)))
    facts = mart.select("customer_id", F.col("frequency").alias("_orders"),
                        F.col("avg_order_value").alias("_aov"),
                        F.col("customer_city").alias("_city"),
                        F.col("customer_state").alias("_state"),
                        F.col("favorite_category").alias("_fav"),
                        F.col("avg_review_score").alias("_review"),
                        F.col("has_bad_review").alias("_bad"),
                        F.col("late_delivery_count").alias("_late"), "used_credit_card",
                        "used_voucher", "total_revenue")
    joined = rows.select("customer_id", P, "risk_level", "action").join(facts, "customer_id",
                                                                        "left")
    return joined.select(
        "customer_id", P, "risk_level",
        F.coalesce("_orders", F.lit(0).cast("bigint")).alias("total_orders"),
        F.coalesce("_aov", F.lit(0.0)).alias("avg_order_value"),
        F.col("_city").alias("customer_city"), F.col("_state").alias("customer_state"),
        F.col("_fav").alias("favorite_category"),
        F.coalesce("_review", F.lit(0.0)).alias("avg_review_score"),
        yes_no("_bad").alias("has_bad_review"),
        F.coalesce("_late", F.lit(0).cast("bigint")).alias("late_deliveries"),
        yes_no("used_credit_card").alias("used_credit_card"),
        yes_no("used_voucher").alias("used_voucher"),
        F.coalesce("total_revenue", F.lit(0.0)).alias("total_revenue"),
        "action",
    )

