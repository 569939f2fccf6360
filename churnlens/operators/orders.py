"""Per-order rollups and the order metrics table.

Child tables (lines, reviews, payments) are reduced to one row per order
before they meet the orders: joining first would multiply sums. Every rollup
is a hash aggregate on ``order_id`` with map-side partial aggregation, so a
single huge order never ships its rows to one task unreduced, and all four
joins of ``order_metrics`` share one partitioning on ``order_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def item_categories(stg_items: DataFrame, stg_products: DataFrame) -> DataFrame:
    """Each order line with its product's category; NULL when the product is unknown.

    Products grow with the data, so no broadcast is forced: Spark broadcasts
    them only while their measured size stays under
    ``spark.sql.autoBroadcastJoinThreshold`` and otherwise shuffles, with AQE
    splitting a hot product's lines across tasks.
    """
    products = stg_products.select("product_id", "category")
    return stg_items.join(products, "product_id", "left")


def item_total_aggs() -> list[Column]:
    """Aggregates of one order's lines (repeated lines count each time), but for its sellers.

    The distinct count stays ``count(DISTINCT ...)``: Spark first aggregates by order and product, so even an
    order with a huge number of lines is never gathered into one set.
    """
    return [
        F.count("order_item_id").alias("item_count"),
        F.sum("price").alias("total_price"),
        F.sum("freight_value").alias("total_freight"),
        F.sum("total_item_value").alias("order_value"),
        F.count_distinct("product_id").alias("distinct_products"),
    ]


def with_sellers(totals: DataFrame, stg_items: DataFrame) -> DataFrame:
    """Add ``distinct_sellers`` to totals by order.

    Two distinct counts in one aggregate would make Spark copy every line for each of them. Counted apart, sellers
    need only two columns of the lines, and nothing at all where a query doesn't read them.
    """
    sellers = stg_items.groupBy("order_id").agg(F.count_distinct("seller_id").alias("distinct_sellers"))
    return totals.join(sellers, "order_id", "left")


def category_mode(col: str = "category", alias: str = "order_category") -> Column:
    """Most frequent non-NULL value; ties go to the smallest in code-point order."""
    return F.mode(col, deterministic=True).alias(alias)


def order_item_totals(stg_items: DataFrame) -> DataFrame:
    """Per order: line count, price and freight sums, order value, distinct products and sellers."""
    return with_sellers(stg_items.groupBy("order_id").agg(*item_total_aggs()), stg_items)


def order_category(stg_items: DataFrame, stg_products: DataFrame) -> DataFrame:
    """Per order: the most frequent category among lines with a known product."""
    return item_categories(stg_items, stg_products).groupBy("order_id").agg(category_mode())


def order_item_rollup(stg_items: DataFrame, stg_products: DataFrame) -> DataFrame:
    """``order_item_totals`` and ``order_category`` together."""
    totals = item_categories(stg_items, stg_products).groupBy("order_id").agg(*item_total_aggs(), category_mode())
    return with_sellers(totals, stg_items)


def order_review_summary(stg_reviews: DataFrame) -> DataFrame:
    """Per order: mean score and whether any review is bad, perfect or has a comment."""
    return stg_reviews.groupBy("order_id").agg(
        F.avg("review_score").alias("avg_review_score"),
        F.max("is_bad_review").alias("has_bad_review"),
        F.max("is_perfect_review").alias("has_perfect_review"),
        F.max("has_comment").alias("has_comment"),
    )


def order_payment_summary(stg_payments: DataFrame) -> DataFrame:
    """Per order: total paid, most installments and any use of each payment flag."""
    return stg_payments.groupBy("order_id").agg(
        F.sum("payment_value").alias("total_payment"),
        F.max("payment_installments").alias("max_installments"),
        F.max("used_voucher").alias("used_voucher"),
        F.max("used_credit_card").alias("used_credit_card"),
        F.max("used_boleto").alias("used_boleto"),
        F.max("used_installment").alias("used_installment"),
    )


ORDER_METRIC_COLUMNS = (
    "order_id", "customer_id", "purchased_at", "delivered_at", "delivery_delay_days",
    "item_count", "order_value", "total_freight", "distinct_products", "distinct_sellers",
    "order_category", "avg_review_score", "has_bad_review", "has_perfect_review", "has_comment",
    "total_payment", "max_installments", "used_voucher", "used_credit_card", "used_boleto",
    "used_installment",
)


def order_metrics(stg_orders: DataFrame, stg_items: DataFrame, stg_products: DataFrame,
                  stg_reviews: DataFrame, stg_payments: DataFrame) -> DataFrame:
    """One row per valid order row with its line, category, review and payment rollups.

    Missing rollups get defaults: review score 3, installments 1, category
    'unknown', every other measure 0. The delivery delay stays NULL when
    unknown.
    """
    items = order_item_rollup(stg_items, stg_products)
    reviews = order_review_summary(stg_reviews)
    payments = order_payment_summary(stg_payments)
    joined = (stg_orders.select("order_id", "customer_id", "purchased_at", "delivered_at",
                                "delivery_delay_days")
              .join(items, "order_id", "left")
              .join(reviews, "order_id", "left")
              .join(payments, "order_id", "left"))
    zero = F.lit(0)
    return joined.select(
        "order_id", "customer_id", "purchased_at", "delivered_at", "delivery_delay_days",
        F.coalesce("item_count", zero.cast("bigint")).alias("item_count"),
        F.coalesce("order_value", F.lit(0.0)).alias("order_value"),
        F.coalesce("total_freight", F.lit(0.0)).alias("total_freight"),
        F.coalesce("distinct_products", zero.cast("bigint")).alias("distinct_products"),
        F.coalesce("distinct_sellers", zero.cast("bigint")).alias("distinct_sellers"),
        F.coalesce("order_category", F.lit("unknown")).alias("order_category"),
        F.coalesce("avg_review_score", F.lit(3.0)).alias("avg_review_score"),
        F.coalesce("has_bad_review", zero).alias("has_bad_review"),
        F.coalesce("has_perfect_review", zero).alias("has_perfect_review"),
        F.coalesce("has_comment", zero).alias("has_comment"),
        F.coalesce("total_payment", F.lit(0.0)).alias("total_payment"),
        F.coalesce("max_installments", F.lit(1)).alias("max_installments"),
        F.coalesce("used_voucher", zero).alias("used_voucher"),
        F.coalesce("used_credit_card", zero).alias("used_credit_card"),
        F.coalesce("used_boleto", zero).alias("used_boleto"),
        F.coalesce("used_installment", zero).alias("used_installment"),
    )
