"""Small hand-made raw tables (made up for the tests) written as Parquet sources."""

from __future__ import annotations

import datetime as dt
import os

from churnlens.schemas import RAW_SCHEMAS


def ts(text: str | None):
    return None if text is None else dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")


def golden_rows() -> dict[str, list[tuple]]:
    """The golden case: five customers, seven orders, lines, reviews and payments."""
    return {
        "raw_customers": [
            ("c1", "u1", "01000", "alpha", "SP"), ("c2", "u2", "02000", "beta", "RJ"),
            ("c3", "u2", "02000", "beta", "RJ"), ("c4", "u4", "03000", "gamma", "MG"),
            ("c5", "u5", "03000", "gamma", "MG"),
        ],
        "raw_orders": [
            ("o1", "c1", "delivered", ts("2018-08-21 18:00:00"), None, None,
             ts("2018-08-28 12:00:00"), ts("2018-08-30 00:00:00")),
            ("o2", "c1", "delivered", ts("2018-09-01 12:00:00"), None, None,
             ts("2018-09-12 06:00:00"), ts("2018-09-10 00:00:00")),
            ("o3", "c2", "delivered", ts("2018-06-02 13:00:00"), None, None,
             ts("2018-06-10 23:00:00"), ts("2018-06-10 00:00:00")),
            ("o4", "c3", "shipped", ts("2018-06-02 12:00:00"), None, None, None,
             ts("2018-06-20 00:00:00")),
            ("o5", "c4", "canceled", ts("2018-10-01 00:00:00"), None, None, None, None),
            ("o6", "c4", "unavailable", ts("2018-10-02 00:00:00"), None, None, None, None),
            ("o7", "c4", None, ts("2018-10-03 00:00:00"), None, None, None, None),
        ],
        "raw_order_items": [
            ("o1", 1, "p1", "s1", None, 100.0, 10.0), ("o1", 2, "p2", "s2", None, 50.0, 5.0),
            ("o2", 1, "p1", "s1", None, 100.0, 10.0), ("o2", 2, "p9", "s1", None, 30.0, 3.0),
            ("o2", 3, "p9", "s1", None, 30.0, 3.0), ("o3", 1, "p3", "s1", None, 20.0, 4.0),
            ("o3", 2, "p4", "s1", None, 20.0, 4.0), ("o3", 3, "p1", "s1", None, 10.0, 2.0),
            ("o5", 1, "p1", "s1", None, 100.0, 10.0),
        ],
        "raw_order_reviews": [
            ("r1", "o1", 5, None, "great", ts("2018-08-29 00:00:00"), None),
            ("r2", "o1", 2, None, None, ts("2018-08-29 00:00:00"), None),
            ("r3", "o2", 4, None, "  ", ts("2018-09-13 00:00:00"), None),
            ("r4", "o3", 3, None, "\n", ts("2018-06-11 00:00:00"), None),
        ],
        "raw_order_payments": [
            ("o1", 1, "credit_card", 3, 145.0), ("o1", 2, "voucher", 1, 20.0),
            ("o2", 1, "boleto", 1, 176.0), ("o3", 1, "debit_card", 1, 60.0),
        ],
        "raw_products": [
            ("p1", "brinquedos", None, None, None, None, None, None, None),
            ("p2", "livros", None, None, None, None, None, None, None),
            ("p3", None, None, None, None, None, None, None, None),
            ("p4", "outros", None, None, None, None, None, None, None),
        ],
        "raw_product_category_name_translation": [
            ("brinquedos", "toys"), ("livros", "books"),
        ],
        "raw_sellers": [("s1", "01000", "alpha", "SP"), ("s2", "02000", "beta", "RJ")],
        "raw_geolocation": [("01000", -23.5, -46.6, "alpha", "SP")],
    }


def write_tables(spark, folder: str, rows: dict[str, list[tuple]]) -> str:
    for name, data in rows.items():
        spark.createDataFrame(data, RAW_SCHEMAS[name]).coalesce(1).write.mode("overwrite") \
            .parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
