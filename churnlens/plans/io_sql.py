"""Reference SQL for the storage jobs, over the raw sources registered under their names."""

from __future__ import annotations

from churnlens import config
from churnlens.plans.tables_sql import STAGED_CTES, STAGED_ORDERS_SQL

LOADED_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {name}"
    for name in config.RAW_TABLES)

_VIEWS = {
    "stg_customers": "stg_customers", "stg_sellers": "raw_sellers", "stg_orders": "stg_orders",
    "stg_orders_items": "stg_items", "stg_payments": "stg_payments",
    "stg_reviews": "stg_reviews", "stg_products": "stg_products",
    # One row per valid order, and one per known customer with such an order.
    "order_metrics": "stg_orders",
    "customer_mart": "stg_customers WHERE customer_id IN (SELECT customer_id FROM stg_orders)",
}

VIEW_ROW_COUNTS_SQL = f"WITH {STAGED_CTES}\n" + "\nUNION ALL\n".join(
    f"SELECT '{view}' AS view_name, CAST(count(*) AS BIGINT) AS row_count FROM {source}"
    for view, source in _VIEWS.items())

STORED_ORDER_ITEMS_SQL = "SELECT * FROM raw_order_items"

DATABASE_ORDERS_SQL = "SELECT * FROM raw_orders"

STREAMED_ORDERS_SQL = STAGED_ORDERS_SQL
