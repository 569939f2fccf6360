"""Per-customer aggregates and the customer mart.

All per-customer measures are expression lists over the order metrics
(``om``), so the mart evaluates them in one hash aggregation keyed by
customer (partial aggregation runs map-side, so one customer holding a large
share of the orders is reduced before the shuffle). The reference date is a
one-row frame; attaching it is a broadcast of exactly one row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens import config
from churnlens.functions.expressions import ratio, whole_days


def reference_date(om: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """One row: the latest purchase among valid orders, or ``as_of`` when given."""
    if as_of is not None:
        # Through text, so the wall-clock time is kept whatever the time zones.
        text = as_of.strftime("%Y-%m-%d %H:%M:%S.%f")
        return om.sparkSession.range(1).select(
            F.lit(text).cast("timestamp_ntz").alias("reference_date"))
    return om.agg(F.max("purchased_at").alias("reference_date"))


def attach_reference_date(om: DataFrame, ref: DataFrame) -> DataFrame:
    """Every order row with the single reference date attached (one-row broadcast)."""
    return om.crossJoin(F.broadcast(ref.select("reference_date")))


# Aggregates over a customer's valid order rows. Each returns the expressions
# of one group of mart columns; intermediate columns start with an underscore.

def rfm_aggs() -> dict[str, Column]:
    return {
        "_last_purchase": F.max("purchased_at"),
        "frequency": F.count("order_id"),
        "total_revenue": F.sum("order_value"),
        "avg_order_value": F.avg("order_value"),
    }


def basket_aggs() -> dict[str, Column]:
    return {
        "avg_freight": F.avg("total_freight"),
        "avg_items_per_order": F.avg("item_count"),
        "avg_distinct_products": F.avg("distinct_products"),
    }


def delivery_aggs() -> dict[str, Column]:
    return {
        "avg_delivery_delay": F.avg("delivery_delay_days"),
        "late_delivery_count": F.count_if(F.col("delivery_delay_days") > 0),
        "_orders": F.count(F.lit(1)),
    }


def review_aggs() -> dict[str, Column]:
    return {
        "avg_review_score": F.avg("avg_review_score"),
        "has_bad_review": F.max("has_bad_review"),
        "perfect_review_count": F.sum("has_perfect_review"),
        "review_with_comment_count": F.sum("has_comment"),
        "_bad_orders": F.sum("has_bad_review"),
        "_orders": F.count(F.lit(1)),
    }


def payment_aggs() -> dict[str, Column]:
    return {
        "used_voucher": F.max("used_voucher"),
        "used_credit_card": F.max("used_credit_card"),
        "used_boleto": F.max("used_boleto"),
        "used_installment": F.max("used_installment"),
        "avg_installments": F.avg("max_installments"),
    }


def category_aggs() -> dict[str, Column]:
    # Distinct categories of one customer are bounded by the category
    # dictionary, so a collected set stays small even for a huge customer.
    return {
        "category_diversity": F.size(F.collect_set("order_category")).cast("bigint"),
        "favorite_category": F.mode("order_category", deterministic=True),
    }


def lifetime_aggs() -> dict[str, Column]:
    return {
        "_first_purchase": F.min("purchased_at"),
        "_last_purchase": F.max("purchased_at"),
        "_orders": F.count(F.lit(1)),
    }


def merge_aggs(*groups: dict[str, Column]) -> list[Column]:
    """Union of aggregate groups; a name shared by several groups is computed once."""
    merged: dict[str, Column] = {}
    for group in groups:
        merged.update(group)
    return [expr.alias(name) for name, expr in merged.items()]


def lifetime_columns() -> list[Column]:
    days = whole_days("_first_purchase", "_last_purchase").cast("bigint")
    return [
        days.alias("customer_lifetime_days"),
        ratio("_orders", days).alias("purchase_rate_per_day"),
    ]


def recency_columns(days: int = config.CHURN_DAYS) -> list[Column]:
    recency = whole_days("_last_purchase", "reference_date").cast("bigint")
    return [
        recency.alias("recency_days"),
        F.when(recency > days, F.lit(1)).otherwise(F.lit(0)).alias("is_churned"),
    ]


MART_COLUMNS = (
    "customer_id", "customer_unique_id", "customer_city", "customer_state", "recency_days",
    "frequency", "total_revenue", "avg_order_value", "avg_freight", "avg_items_per_order",
    "avg_distinct_products", "avg_delivery_delay", "late_delivery_count", "avg_review_score",
    "has_bad_review", "perfect_review_count", "review_with_comment_count", "used_voucher",
    "used_credit_card", "used_boleto", "used_installment", "avg_installments",
    "category_diversity", "favorite_category", "customer_lifetime_days",
    "purchase_rate_per_day", "late_delivery_rate", "bad_review_rate", "is_churned",
)


def customer_metrics(om: DataFrame, ref: DataFrame, key: str = "customer_id",
                     churn_days: int = config.CHURN_DAYS) -> DataFrame:
    """All per-customer measures of the mart in one aggregation over ``om``."""
    aggs = merge_aggs(rfm_aggs(), basket_aggs(), delivery_aggs(), review_aggs(), payment_aggs(),
                      category_aggs(), lifetime_aggs())
    metrics = om.groupBy(key).agg(*aggs)
    with_ref = attach_reference_date(metrics, ref)
    return with_ref.select(
        "*",
        *recency_columns(churn_days),
        *lifetime_columns(),
        ratio("late_delivery_count", "_orders").alias("late_delivery_rate"),
        ratio("_bad_orders", "_orders").alias("bad_review_rate"),
    )


def customer_mart(stg_customers: DataFrame, om: DataFrame, ref: DataFrame | None = None,
                  churn_days: int = config.CHURN_DAYS, key: str = "customer_id") -> DataFrame:
    """The 29-column customer mart, one row per known customer with a valid order.

    Customers without a valid order, and orders of unknown customers, drop
    out in the inner join. Grouping is by ``customer_id``: several accounts of
    one person stay separate; ``key="customer_unique_id"`` groups by person
    instead (see ``customer_mart_by_person``).
    """
    if key == "customer_unique_id":
        return customer_mart_by_person(stg_customers, om, ref, churn_days)
    if key != "customer_id":
        raise ValueError(f"unknown customer key {key!r}")
    ref = ref if ref is not None else reference_date(om)
    metrics = customer_metrics(om, ref, "customer_id", churn_days)
    customers = stg_customers.select("customer_id", "customer_unique_id", "customer_city",
                                     "customer_state")
    return customers.join(metrics, "customer_id", "inner").select(*MART_COLUMNS)


def customer_mart_by_person(stg_customers: DataFrame, om: DataFrame,
                            ref: DataFrame | None = None,
                            churn_days: int = config.CHURN_DAYS) -> DataFrame:
    """The mart keyed by ``customer_unique_id``: all accounts of a person together.

    City and state come from the account of the person's latest valid order
    (ties broken by the larger order id). Orders of unknown accounts drop out.
    """
    ref = ref if ref is not None else reference_date(om)
    accounts = stg_customers.select("customer_id", "customer_unique_id", "customer_city",
                                    "customer_state")
    person_orders = om.join(accounts, "customer_id", "inner")
    place = F.max_by(F.struct("customer_city", "customer_state"),
                     F.struct("purchased_at", "order_id"))
    aggs = merge_aggs(rfm_aggs(), basket_aggs(), delivery_aggs(), review_aggs(), payment_aggs(),
                      category_aggs(), lifetime_aggs())
    metrics = person_orders.groupBy("customer_unique_id").agg(
        *aggs, place.alias("_place"))
    with_ref = attach_reference_date(metrics, ref)
    out = with_ref.select(
        "*",
        F.col("_place.customer_city").alias("customer_city"),
        F.col("_place.customer_state").alias("customer_state"),
        *recency_columns(churn_days),
        *lifetime_columns(),
        ratio("late_delivery_count", "_orders").alias("late_delivery_rate"),
        ratio("_bad_orders", "_orders").alias("bad_review_rate"),
    )
    cols = ["customer_unique_id"] + [c for c in MART_COLUMNS[2:]]
    return out.select(*cols)


def _per_customer(stg_customers: DataFrame, om: DataFrame, aggs: dict[str, Column],
                  columns: list[Column | str], ref: DataFrame | None = None) -> DataFrame:
    known = stg_customers.select("customer_id")
    metrics = om.groupBy("customer_id").agg(*merge_aggs(aggs))
    if ref is not None:
        metrics = attach_reference_date(metrics, ref)
    return known.join(metrics, "customer_id", "inner").select("customer_id", *columns)


def customer_rfm(stg_customers: DataFrame, om: DataFrame, ref: DataFrame) -> DataFrame:
    """Recency in whole days, order count, revenue (lines with freight) and mean order value."""
    return _per_customer(stg_customers, om, rfm_aggs(),
                         [recency_columns()[0], "frequency", "total_revenue", "avg_order_value"],
                         ref)


def customer_basket(stg_customers: DataFrame, om: DataFrame) -> DataFrame:
    """Mean freight, lines and distinct products per valid order (itemless orders count 0)."""
    return _per_customer(stg_customers, om, basket_aggs(),
                         ["avg_freight", "avg_items_per_order", "avg_distinct_products"])


def customer_delivery(stg_customers: DataFrame, om: DataFrame) -> DataFrame:
    """Mean delay over known delays, late orders, and late share of all valid orders."""
    return _per_customer(stg_customers, om, delivery_aggs(),
                         ["avg_delivery_delay", "late_delivery_count",
                          ratio("late_delivery_count", "_orders").alias("late_delivery_rate")])


def customer_reviews(stg_customers: DataFrame, om: DataFrame) -> DataFrame:
    """Mean per-order score, bad flag, perfect and commented order counts, bad share."""
    return _per_customer(stg_customers, om, review_aggs(),
                         ["avg_review_score", "has_bad_review", "perfect_review_count",
                          "review_with_comment_count",
                          ratio("_bad_orders", "_orders").alias("bad_review_rate")])


def customer_payments(stg_customers: DataFrame, om: DataFrame) -> DataFrame:
    """Ever used voucher, card, boleto, installments; mean per-order maximum installments."""
    return _per_customer(stg_customers, om, payment_aggs(),
                         ["used_voucher", "used_credit_card", "used_boleto", "used_installment",
                          "avg_installments"])


def customer_categories(stg_customers: DataFrame, om: DataFrame) -> DataFrame:
    """Distinct per-order categories and the favourite one (ties to the smallest)."""
    return _per_customer(stg_customers, om, category_aggs(),
                         ["category_diversity", "favorite_category"])


def customer_lifetime(stg_customers: DataFrame, om: DataFrame) -> DataFrame:
    """Whole days from first to last valid order, and orders per day over that span."""
    return _per_customer(stg_customers, om, lifetime_aggs(), lifetime_columns())


def churn_label(stg_customers: DataFrame, om: DataFrame, ref: DataFrame,
                days: int = config.CHURN_DAYS) -> DataFrame:
    """Recency in whole days and the churn label (1 when recency exceeds ``days``)."""
    return _per_customer(stg_customers, om, {"_last_purchase": F.max("purchased_at")},
                         recency_columns(days), ref)
