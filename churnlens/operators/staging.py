"""Staging: one cleaned relation per raw source.

Each function is a narrow projection (no shuffle) except ``stage_products``,
which joins the category translation. The translation table has one row per
category key; it is left to Spark's size check (the broadcast threshold on
its measured size), which broadcasts a small dictionary and shuffles a
large one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions.expressions import flag, has_text, is_valid_order, whole_days


def stage_customers(raw_customers: DataFrame) -> DataFrame:
    """Both ids, zip prefix, city and state, exactly as loaded."""
    return raw_customers.select("customer_id", "customer_unique_id", "customer_zip_code_prefix",
                                "customer_city", "customer_state")


def stage_sellers(raw_sellers: DataFrame) -> DataFrame:
    """Seller id, zip prefix, city and state, exactly as loaded."""
    return raw_sellers.select("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state")


def stage_orders(raw_orders: DataFrame) -> DataFrame:
    """Valid orders with renamed timestamps and the whole-day delivery delay.

    Orders whose status is NULL, 'canceled' or 'unavailable' (exact text) are
    dropped; repeated rows stay. ``delivery_delay_days`` is delivered minus
    estimated in whole days, truncated toward zero: negative is early, NULL
    when either time is missing. The status filter reaches the Parquet scan.
    """
    ts = {
        "purchased_at": "order_purchase_timestamp",
        "approved_at": "order_approved_at",
        "shipped_at": "order_delivered_carrier_date",
        "delivered_at": "order_delivered_customer_date",
        "estimated_delivery_at": "order_estimated_delivery_date",
    }
    return (raw_orders.where(is_valid_order("order_status"))
            .select("order_id", "customer_id", "order_status",
                    *[F.col(src).cast("timestamp_ntz").alias(dst) for dst, src in ts.items()])
            .withColumn("delivery_delay_days",
                        whole_days("estimated_delivery_at", "delivered_at").cast("bigint")))


def stage_order_items(raw_items: DataFrame) -> DataFrame:
    """Order lines with ``total_item_value`` = price + freight (NULL if either is)."""
    return raw_items.select("order_id", "order_item_id", "product_id", "seller_id", "price",
                            "freight_value",
                            (F.col("price") + F.col("freight_value")).alias("total_item_value"))


def stage_payments(raw_payments: DataFrame) -> DataFrame:
    """Payments with 0/1 flags for voucher, card, boleto (exact text) and installments > 1."""
    t = F.col("payment_type")
    return raw_payments.select(
        "order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value",
        flag(t == "voucher").alias("used_voucher"),
        flag(t == "credit_card").alias("used_credit_card"),
        flag(t == "boleto").alias("used_boleto"),
        flag(F.col("payment_installments") > 1).alias("used_installment"),
    )


def stage_reviews(raw_reviews: DataFrame) -> DataFrame:
    """Reviews with bad (score <= 2), perfect (score >= 4) and has-comment flags."""
    score = F.col("review_score")
    return raw_reviews.select(
        "review_id", "order_id", "review_score",
        flag(score <= 2).alias("is_bad_review"),
        flag(score >= 4).alias("is_perfect_review"),
        flag(has_text("review_comment_message")).alias("has_comment"),
        F.col("review_creation_date").cast("timestamp_ntz").alias("created_at"),
    )


def stage_products(raw_products: DataFrame, translation: DataFrame) -> DataFrame:
    """Products with the English category, 'unknown' when missing or untranslated.

    The category key is matched exactly (case, spaces, accents and Unicode
    form matter). The two misspelt length columns get correct names.
    """
    names = translation.select("product_category_name", "product_category_name_english")
    joined = raw_products.join(names, "product_category_name", "left")
    return joined.select(
        "product_id",
        F.coalesce(F.col("product_category_name_english"), F.lit("unknown")).alias("category"),
        F.col("product_name_lenght").alias("product_name_length"),
        F.col("product_description_lenght").alias("product_description_length"),
        "product_photos_qty", "product_weight_g", "product_length_cm", "product_height_cm",
        "product_width_cm",
    )
