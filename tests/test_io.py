"""Storage jobs: table loading, views, JDBC round trips, CSV and JSON files, and the
order stream's restart from its checkpoint."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from churnlens.plans.io_sql import LOADED_ROW_COUNTS_SQL
from churnlens.schemas import RAW_SCHEMAS
from churnlens.sources import tables as tb
from churnlens.sources.raw import read_csv, read_raw
from tests.compare import assert_same


def test_load_raw_tables_twice_keeps_one_copy(spark, odd_dir, scratch):
    target = os.path.join(scratch, "tables")
    first = tb.load_raw_tables(spark, odd_dir, target)
    second = tb.load_raw_tables(spark, odd_dir, target)
    assert_same(second, LOADED_ROW_COUNTS_SQL, odd_dir)
    assert sorted(first.collect()) == sorted(second.collect())
    stored = tb.read_table(spark, "raw_orders")
    assert stored.exceptAll(read_raw(spark, odd_dir, "raw_orders")).count() == 0
    assert stored.count() == read_raw(spark, odd_dir, "raw_orders").count()


def test_reviews_csv_round_trip(spark, odd_dir, scratch):
    reviews = read_raw(spark, odd_dir, "raw_order_reviews")
    path = os.path.join(scratch, "reviews_csv")
    (reviews.write.option("header", True).option("quoteAll", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").csv(path))
    back = read_csv(spark, path, RAW_SCHEMAS["raw_order_reviews"], multiline=True)
    # An empty comment may come back NULL; nothing else may change.
    blank = F.when(F.col("review_comment_message") == "", None) \
        .otherwise(F.col("review_comment_message"))
    a = reviews.withColumn("review_comment_message", blank)
    b = back.withColumn("review_comment_message", blank)
    assert back.count() == reviews.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_reload_elsewhere_moves_the_table(spark, sf_small, odd_dir, scratch):
    tb.load_raw_tables(spark, odd_dir, os.path.join(scratch, "a"), ["raw_sellers"])
    tb.load_raw_tables(spark, sf_small, os.path.join(scratch, "b"), ["raw_sellers"])
    assert tb.read_table(spark, "raw_sellers").count() == \
        read_raw(spark, sf_small, "raw_sellers").count()


def test_unfinished_output_is_not_reused(spark, scratch):
    from churnlens.sources.stored import read_committed

    path = os.path.join(scratch, "half")
    spark.range(5).write.parquet(path)
    assert read_committed(spark, path).count() == 5
    os.remove(os.path.join(path, "_SUCCESS"))
    assert read_committed(spark, path) is None
    assert read_committed(spark, os.path.join(scratch, "never")) is None
