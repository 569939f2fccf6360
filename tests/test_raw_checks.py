"""Checks of the raw tables, typed CSV loads and the alert stream."""

from __future__ import annotations

import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from churnlens.operators import validation as val
from churnlens.schemas import RAW_SCHEMAS
from churnlens.sources.raw import read_raw, read_raw_tables
from churnlens.sources.tables import load_csv_exports
from churnlens.streaming.reviews import ALERT_SCHEMA, stream_bad_review_alerts


def test_failing_rows_are_set_aside(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(val, "_AT_ONCE", 2)
    tables = read_raw_tables(spark, odd_dir, val.CHECKED_TABLES)
    # One payment that repeats often, with a NULL field.
    one = tables["raw_order_payments"].limit(1).withColumn("payment_type", F.lit(None).cast("string"))
    tables["raw_order_payments"] = tables["raw_order_payments"].unionByName(
        one.crossJoin(spark.range(9)).select(*one.columns)).cache()
    failed = val.failing_rows(tables).cache()
    report = {tuple(r)[:3]: tuple(r)[3:] for r in val.check_report(tables, failed).collect()}
    rows = {name: [tuple(r) for r in df.collect()] for name, df in tables.items()}
    want = {(name, "repeated", "*"): (len(rows[name]), len(rows[name]) - len(set(rows[name]))) for name in val.CHECKED_TABLES}
    for child, column, parent in val.REFERENCES:
        known = {r[tables[parent].columns.index(column)] for r in rows[parent]}
        at = tables[child].columns.index(column)
        want[child, "no_parent", column] = (len(rows[child]), sum(r[at] is not None and r[at] not in known for r in rows[child]))
    assert report == want and len(report) == 15
    kept = Counter((r.table_name, r.check_name, r.column_name) for r in failed.collect())
    assert kept == {check: n for check, (_, n) in want.items() if n}
    repeated = [json.loads(r.record) for r in failed.where("table_name = 'raw_order_payments' AND check_name = 'repeated'").collect()]
    assert sum(r["payment_type"] is None for r in repeated) >= 8 and set(repeated[0]) == set(tables["raw_order_payments"].columns)


def csv_text(value) -> str:
    if value is None:
        return ""
    return '"' + value.replace('"', '""') + '"' if isinstance(value, str) else str(value)


def test_csv_exports_come_back_typed(spark, scratch):
    # Made-up reviews with awkward text; the second part has its columns in the same order.
    comments = ['say "hi", ok', "two\nlines\r\nthree\rfour", "  outer space\t", "back\\slash\\", "é é \U0001f600", None, "0012", ",", '"']
    rows = [(f"r{i}", f"0{i}", i % 5 + 1 if i else None, None, text, "2018-01-02 00:00:00", None) for i, text in enumerate(comments)]
    names = RAW_SCHEMAS["raw_order_reviews"].names
    order = [3, 0, 6, 4, 1, 2, 5]  # the header names the columns, whatever their order
    folder = os.path.join(scratch, "raw_order_reviews.csv")
    os.mkdir(folder)
    for part in (0, 1):
        with open(os.path.join(folder, f"part-{part}.csv"), "w", newline="", encoding="utf-8") as out:
            out.write(",".join(names[i] for i in order) + "\n")
            for row in rows[part::2]:
                out.write(",".join(row[i] if i == 5 else csv_text(row[i]) for i in order) + "\n")
    for _ in range(2):
        totals = load_csv_exports(spark, scratch, os.path.join(scratch, "tables"), ["raw_order_reviews"]).first()
    loaded = spark.table("raw_order_reviews")
    assert loaded.schema == RAW_SCHEMAS["raw_order_reviews"]
    found = {r.review_id: r for r in loaded.collect()}
    assert [found[f"r{i}"].review_comment_message for i in range(len(comments))] == comments
    assert found["r3"].order_id == "03" and found["r3"].review_score == 4 and found["r0"].review_score is None
    texts = [v for r in rows for v in (r[0], r[1], r[4]) if v]
    assert tuple(totals) == ("raw_order_reviews", len(rows), len(texts) + 2 * len(rows) - 1, sum(map(len, texts)))


@pytest.mark.parametrize("orders_first", [True, False])
def test_alerts_in_any_order_and_after_a_restart(spark, odd_dir, scratch, orders_first):
    sources = {name: os.path.join(scratch, name) for name in ("raw_orders", "raw_order_reviews")}
    parts = [(name, part) for name in sources for part in read_raw(spark, odd_dir, name).randomSplit([1.0, 1.0], 5)]
    for name in sources:  # an empty part, so that each stream has a folder to start from
        read_raw(spark, odd_dir, name).limit(0).coalesce(1).write.parquet(sources[name])
    for name, part in parts if orders_first else parts[::-1]:
        part.coalesce(2).write.mode("append").parquet(sources[name])
        alerts = stream_bad_review_alerts(spark, sources["raw_order_reviews"], sources["raw_orders"],
                                          os.path.join(scratch, "alerts"), os.path.join(scratch, "checkpoint"), files_at_once=1)
    valid = {o.order_id: (o.customer_id, o.order_purchase_timestamp) for o in read_raw(spark, odd_dir, "raw_orders").collect()
             if o.order_status not in (None, "canceled", "unavailable")}
    want = {(r.review_id, r.order_id, *valid[r.order_id]) for r in read_raw(spark, odd_dir, "raw_order_reviews").collect()
            if r.review_score is not None and r.review_score <= 2 and r.order_id in valid}
    rows = alerts.collect()
    assert len(rows) == len(want) and {tuple(r) for r in rows} == want
    assert alerts.schema == spark.createDataFrame([], ALERT_SCHEMA).schema
