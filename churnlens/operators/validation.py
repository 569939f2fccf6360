"""Tests of the raw tables before modelling: repeated rows, and references that lead nowhere.

Failing rows are returned as JSON text, so rows of all tables fit one quarantine
table. No check gathers the rows of a key: repeated rows are counted by partial
aggregation, and references are looked up by anti-joins on the child's own rows, which
adaptive execution splits where many rows name one parent.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Tables whose rows shouldn't repeat.
CHECKED_TABLES = (
    "raw_customers", "raw_orders", "raw_order_items", "raw_order_payments", "raw_order_reviews", "raw_products",
    "raw_product_category_name_translation", "raw_sellers",
)
#: Child table and column, and the parent table that has a column of the same name.
REFERENCES = (
    ("raw_orders", "customer_id", "raw_customers"),
    ("raw_order_items", "order_id", "raw_orders"),
    ("raw_order_payments", "order_id", "raw_orders"),
    ("raw_order_reviews", "order_id", "raw_orders"),
    ("raw_order_items", "product_id", "raw_products"),
    ("raw_order_items", "seller_id", "raw_sellers"),
    ("raw_products", "product_category_name", "raw_product_category_name_translation"),
)
REPEATED, NO_PARENT = "repeated", "no_parent"
_CHECK = ("table_name", "check_name", "column_name")
_AT_ONCE = 10_000


def _failed(rows: DataFrame, *check: str) -> DataFrame:
    record = F.to_json(F.struct(*[F.col(f"`{c}`") for c in rows.columns]), {"ignoreNullFields": "false"})
    return rows.select(*[F.lit(value).alias(name) for name, value in zip(_CHECK, check)], record.alias("record"))


def repeated_rows(table: DataFrame) -> DataFrame:
    """Every row beyond the first of those that are equal in all columns (NULLs equal each other)."""
    surplus = table.groupBy(*table.columns).agg((F.count(F.lit(1)) - 1).alias("_surplus")).where("_surplus > 0")
    # Written out in portions dealt to different tasks, however often one row repeats.
    portions = surplus.withColumn("_portion", F.explode(F.sequence(F.lit(0), F.expr(f"(_surplus - 1) DIV {_AT_ONCE}"))))
    return portions.repartition(F.xxhash64(*table.columns), F.col("_portion")).withColumn("_copy", F.explode(F.sequence(
        F.lit(1), F.least(F.lit(_AT_ONCE), F.col("_surplus") - F.col("_portion") * _AT_ONCE)))).select(*table.columns)


def rows_without_parent(child: DataFrame, column: str, parent: DataFrame) -> DataFrame:
    """Rows whose ``column`` is set but has no exact match in the parent's column of that name."""
    return child.where(F.col(column).isNotNull()).join(parent.select(column), column, "left_anti").select(*child.columns)


def failing_rows(tables: Mapping[str, DataFrame], unique: Sequence[str] = CHECKED_TABLES,
                 references: Sequence[tuple[str, str, str]] = REFERENCES) -> DataFrame:
    """All rows that fail a check: ``table_name``, ``check_name``, ``column_name``, ``record``."""
    parts = [_failed(repeated_rows(tables[name]), name, REPEATED, "*") for name in unique]
    parts += [_failed(rows_without_parent(tables[child], column, tables[parent]), child, NO_PARENT, column)
              for child, column, parent in references]
    return reduce(DataFrame.unionByName, parts)


def check_report(tables: Mapping[str, DataFrame], failed: DataFrame, unique: Sequence[str] = CHECKED_TABLES,
                 references: Sequence[tuple[str, str, str]] = REFERENCES) -> DataFrame:
    """One row for each check, also when nothing failed: rows of its table, and how many are in ``failed``."""
    spark = failed.sparkSession
    checks = [(name, REPEATED, "*") for name in unique] + [(child, NO_PARENT, column) for child, column, _ in references]
    sizes = reduce(DataFrame.unionByName, [
        tables[name].agg(F.count(F.lit(1)).alias("checked_rows")).select(F.lit(name).alias("table_name"), "checked_rows")
        for name in dict.fromkeys(c[0] for c in checks)])
    counts = failed.groupBy(*_CHECK).agg(F.count(F.lit(1)).alias("failed_rows"))
    listed = spark.createDataFrame(checks, ", ".join(f"{name} string" for name in _CHECK))
    return listed.join(sizes, "table_name").join(counts, list(_CHECK), "left").select(
        *_CHECK, "checked_rows", F.coalesce("failed_rows", F.lit(0)).alias("failed_rows"))
