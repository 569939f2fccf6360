"""Queries behind the retention actions: what to offer, who buys again and when, and how sellers deliver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlens.operators import deliveries
from churnlens.operators import retention as ret
from churnlens.plans.mart import stage_all
from churnlens.sources.raw import read_raw


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    s = stage_all(spark, data_dir)
    return ret.recommend_products(s.stg_customers, s.stg_orders, s.stg_orders_items, s.stg_products)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    s = stage_all(spark, data_dir)
    return ret.cohort_retention(s.stg_customers, s.stg_orders)


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    s = stage_all(spark, data_dir, with_sellers=True)
    return ret.seller_scorecard(s.stg_sellers, s.stg_orders, s.stg_orders_items, s.stg_reviews)


def repurchase_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    s = stage_all(spark, data_dir)
    return ret.repurchase_curve(s.stg_customers, s.stg_orders)


def bundle_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    s = stage_all(spark, data_dir)
    return ret.bundle_offers(s.stg_orders, s.stg_orders_items)


def delivery_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    s = stage_all(spark, data_dir, with_sellers=True)
    return deliveries.delivery_routes(s.stg_customers, s.stg_sellers, s.stg_orders, s.stg_orders_items,
                                      read_raw(spark, data_dir, "raw_geolocation"))
