"""Order and customer measures recomputed row by row in plain Python."""

from __future__ import annotations

from collections import defaultdict
from statistics import fmean

import pytest

from churnlens.plans import mart, tables


def rows_of(frame) -> list[dict]:
    return [r.asDict() for r in frame.collect()]


def mean(values) -> float | None:
    known = [v for v in values if v is not None]
    return fmean(known) if known else None


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_customer_measures(spark, request, which):
    data_dir = request.getfixturevalue(which)
    lines, pays, reviews = defaultdict(list), defaultdict(list), defaultdict(list)
    for table, found in ((tables.stage_order_items, lines), (tables.stage_payments, pays), (tables.stage_reviews, reviews)):
        for row in rows_of(table(spark, data_dir)):
            found[row["order_id"]].append(row)
    orders = defaultdict(list)
    for order in rows_of(tables.stage_orders(spark, data_dir)):
        orders[order["customer_id"]].append(order)
    newest = max(o["purchased_at"] for own in orders.values() for o in own)
    checked = 0
    for row in rows_of(mart.build_customer_mart(spark, data_dir)):
        own = orders[row["customer_id"]]
        ids = [o["order_id"] for o in own]
        worth = [sum(i["total_item_value"] or 0 for i in lines[k]) for k in ids]
        scores = [mean(r["review_score"] for r in reviews[k]) for k in ids]
        bad = [any(r["is_bad_review"] for r in reviews[k]) for k in ids]
        late = sum((o["delivery_delay_days"] or 0) > 0 for o in own)
        recency = (newest - max(o["purchased_at"] for o in own)).days
        assert row["frequency"] == len(own) and row["recency_days"] == recency
        assert row["is_churned"] == int(recency > 90)
        assert row["total_revenue"] == pytest.approx(sum(worth)) and row["avg_order_value"] == pytest.approx(fmean(worth))
        assert row["avg_items_per_order"] == pytest.approx(fmean(len(lines[k]) for k in ids))
        assert row["avg_distinct_products"] == pytest.approx(fmean(len({i["product_id"] for i in lines[k]}) for k in ids))
        assert row["avg_review_score"] == pytest.approx(fmean(3 if s is None else s for s in scores))
        assert (row["late_delivery_count"], row["late_delivery_rate"]) == (late, pytest.approx(late / len(own)))
        assert row["bad_review_rate"] == pytest.approx(sum(bad) / len(own))
        assert row["used_voucher"] == int(any(p["used_voucher"] for k in ids for p in pays[k]))
        checked += 1
    assert checked > 0
