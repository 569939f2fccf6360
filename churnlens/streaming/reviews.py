"""Bad reviews as alerts: a join of the review and order streams that forgets nothing.

Both streams keep what they have seen as state, without a time limit, so a review
may come before or after its order at any distance. Repeated rows are dropped
before the join, which therefore makes each alert once. State is held on disk (RocksDB)
and grows with the distinct orders and bad reviews; only their keys and the
alert's columns are kept. After a stop, the checkpoint and the
output's own log continue where the last finished batch ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from churnlens.functions.expressions import is_valid_order
from churnlens.schemas import RAW_SCHEMAS

_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
ALERT_SCHEMA = "review_id string, order_id string, customer_id string, purchased_at timestamp_ntz"


def _stream(spark: SparkSession, name: str, path: str, files_at_once: int | None) -> DataFrame:
    # By default files much older than the newest are passed over; late ones must count.
    reader = spark.readStream.schema(RAW_SCHEMAS[name]).option("maxFileAge", "36500d")
    if files_at_once:
        reader = reader.option("maxFilesPerTrigger", files_at_once)
    return reader.parquet(path)


def bad_review_alerts(reviews: DataFrame, orders: DataFrame) -> DataFrame:
    """One row for each review of 2 or less and its valid order; works on streams and on tables."""
    bad = reviews.where(F.col("review_score") <= 2).select("review_id", "order_id").dropDuplicates()
    valid = orders.where(is_valid_order("order_status")).select(
        "order_id", "customer_id", F.col("order_purchase_timestamp").alias("purchased_at")).dropDuplicates(["order_id"])
    return bad.join(valid, "order_id").select("review_id", "order_id", "customer_id", "purchased_at")


def start_bad_review_alerts(spark: SparkSession, reviews_path: str, orders_path: str, output_path: str,
                            checkpoint_path: str, files_at_once: int | None = None,
                            processing_time: str | None = None) -> StreamingQuery:
    """Start appending alerts to ``output_path``: with what is there now, or on and on every ``processing_time``."""
    alerts = bad_review_alerts(_stream(spark, "raw_order_reviews", reviews_path, files_at_once),
                               _stream(spark, "raw_orders", orders_path, files_at_once))
    writer = alerts.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    before = spark.conf.get(_STORE)
    spark.conf.set(_STORE, _ROCKSDB)
    try:
        return writer.start(output_path)
    finally:
        spark.conf.set(_STORE, before)


def stream_bad_review_alerts(spark: SparkSession, reviews_path: str, orders_path: str, output_path: str,
                             checkpoint_path: str, files_at_once: int | None = None) -> DataFrame:
    """Process everything available, then return all alerts so far."""
    query = start_bad_review_alerts(spark, reviews_path, orders_path, output_path, checkpoint_path, files_at_once)
    query.awaitTermination()
    return spark.read.schema(ALERT_SCHEMA).parquet(output_path)
