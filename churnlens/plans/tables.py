"""One query per staged relation, order rollup and customer measure.

Each takes a session and the folder of raw Parquet sources and returns a
lazy DataFrame. Per-customer measures are projections of the full order
metrics plan: Catalyst removes the rollup joins a measure does not read, so
``customer_delivery`` scans only orders and customers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlens.operators import customers as cust
from churnlens.operators import orders as ords
from churnlens.operators import staging as stg
from churnlens.plans.mart import order_metrics_of, stage_all
from churnlens.sources.raw import read_raw


def stage_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return stg.stage_customers(read_raw(spark, data_dir, "raw_customers"))


def stage_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    return stg.stage_sellers(read_raw(spark, data_dir, "raw_sellers"))


def stage_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return stg.stage_orders(read_raw(spark, data_dir, "raw_orders"))


def stage_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return stg.stage_order_items(read_raw(spark, data_dir, "raw_order_items"))


def stage_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return stg.stage_payments(read_raw(spark, data_dir, "raw_order_payments"))


def stage_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return stg.stage_reviews(read_raw(spark, data_dir, "raw_order_reviews"))


def stage_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return stg.stage_products(read_raw(spark, data_dir, "raw_products"),
                              read_raw(spark, data_dir, "raw_product_category_name_translation"))


def item_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    items = stage_order_items(spark, data_dir)
    return ords.item_categories(items, stage_products(spark, data_dir)).select(
        "order_id", "order_item_id", "product_id", "category")


def order_item_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return ords.order_item_totals(stage_order_items(spark, data_dir))


def order_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return ords.order_category(stage_order_items(spark, data_dir), stage_products(spark, data_dir))


def order_review_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ords.order_review_summary(stage_reviews(spark, data_dir))


def order_payment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ords.order_payment_summary(stage_payments(spark, data_dir))


def reference_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return cust.reference_date(stage_orders(spark, data_dir))


def attach_reference_date(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = stage_orders(spark, data_dir)
    return cust.attach_reference_date(
        orders.select("order_id", "customer_id", "purchased_at"), cust.reference_date(orders))


def _customers_and_metrics(spark: SparkSession, data_dir: str):
    s = stage_all(spark, data_dir)
    return s.stg_customers, order_metrics_of(s), cust.reference_date(s.stg_orders)


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    c, om, ref = _customers_and_metrics(spark, data_dir)
    return cust.customer_rfm(c, om, ref)


def customer_basket(spark: SparkSession, data_dir: str) -> DataFrame:
    c, om, _ = _customers_and_metrics(spark, data_dir)
    return cust.customer_basket(c, om)


def customer_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    c, om, _ = _customers_and_metrics(spark, data_dir)
    return cust.customer_delivery(c, om)


def customer_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    c, om, _ = _customers_and_metrics(spark, data_dir)
    return cust.customer_reviews(c, om)


def customer_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    c, om, _ = _customers_and_metrics(spark, data_dir)
    return cust.customer_payments(c, om)


def customer_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    c, om, _ = _customers_and_metrics(spark, data_dir)
    return cust.customer_categories(c, om)


def customer_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    c, om, _ = _customers_and_metrics(spark, data_dir)
    return cust.customer_lifetime(c, om)


def churn_label(spark: SparkSession, data_dir: str) -> DataFrame:
    c, om, ref = _customers_and_metrics(spark, data_dir)
    return cust.churn_label(c, om, ref)

