"""Raw tables to staged relations, order metrics and the customer mart.

Everything here is lazy: reading, staging, rollups and the customer
aggregation form one Catalyst plan that shuffles by order and then by
customer. ``build_customer_mart`` writes the mart once so that training,
scoring and explanation read a stored table instead of recomputing it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from churnlens.operators import customers as cust
from churnlens.operators import orders as ords
from churnlens.operators import staging as stg
from churnlens.session import snapshot
from churnlens.sources.raw import read_raw
from churnlens.sources.stored import read_committed


@dataclass
class Staged:
    """The staged relations, under the names they are registered as views."""

    stg_customers: DataFrame
    stg_sellers: DataFrame | None
    stg_orders: DataFrame
    stg_orders_items: DataFrame
    stg_payments: DataFrame
    stg_reviews: DataFrame
    stg_products: DataFrame

    def views(self) -> dict[str, DataFrame]:
        return {k: v for k, v in self.__dict__.items() if v is not None}


def stage_all(spark: SparkSession, data_dir: str, with_sellers: bool = False) -> Staged:
    """Stage every raw source that feeds the mart (and sellers when asked)."""
    def raw(name: str) -> DataFrame:
        return read_raw(spark, data_dir, name)

    return Staged(
        stg_customers=stg.stage_customers(raw("raw_customers")),
        stg_sellers=stg.stage_sellers(raw("raw_sellers")) if with_sellers else None,
        stg_orders=stg.stage_orders(raw("raw_orders")),
        stg_orders_items=stg.stage_order_items(raw("raw_order_items")),
        stg_payments=stg.stage_payments(raw("raw_order_payments")),
        stg_reviews=stg.stage_reviews(raw("raw_order_reviews")),
        stg_products=stg.stage_products(raw("raw_products"),
                                        raw("raw_product_category_name_translation")),
    )


def order_metrics_of(s: Staged) -> DataFrame:
    return ords.order_metrics(s.stg_orders, s.stg_orders_items, s.stg_products, s.stg_reviews,
                              s.stg_payments)


def customer_mart_of(s: Staged) -> DataFrame:
    om = order_metrics_of(s)
    # The reference date comes from the staged orders: the same value as the
    # latest purchase in the order metrics, without evaluating the rollups twice.
    ref = cust.reference_date(s.stg_orders)
    return cust.customer_mart(s.stg_customers, om, ref)


def mart_path(spark: SparkSession, data_dir: str) -> str:
    return snapshot(spark, data_dir, "customer_mart")


def write_customer_mart(spark: SparkSession, data_dir: str, path: str | None = None) -> str:
    """Compute the mart and replace its stored copy; returns the folder written."""
    path = path or mart_path(spark, data_dir)
    customer_mart_of(stage_all(spark, data_dir)).write.mode("overwrite").parquet(path)
    return path


def load_customer_mart(spark: SparkSession, data_dir: str, rebuild: bool = False) -> DataFrame:
    """The stored mart of ``data_dir``, building it first when absent (or when asked)."""
    path = mart_path(spark, data_dir)
    if not rebuild:
        stored = read_committed(spark, path)
        if stored is not None:
            return stored
    write_customer_mart(spark, data_dir, path)
    return spark.read.parquet(path)


def build_customer_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship job: raw tables to the 29-column customer mart, written once and read back."""
    return load_customer_mart(spark, data_dir, rebuild=True)


def build_order_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 21-column order metrics table: one row per valid order row."""
    return order_metrics_of(stage_all(spark, data_dir))


def build_customer_mart_by_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mart keyed by ``customer_unique_id``, place from the person's latest order."""
    s = stage_all(spark, data_dir)
    return cust.customer_mart_by_person(s.stg_customers, order_metrics_of(s),
                                        cust.reference_date(s.stg_orders))
