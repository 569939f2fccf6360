"""Monthly snapshots against a row-by-row recomputation, and the backtest and drift built on them."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict
from statistics import mean

import pytest

from churnlens import config
from churnlens.operators.drift import feature_drift
from churnlens.sources.raw import read_raw

DAY = dt.timedelta(days=1)


def raw(spark, folder: str, name: str) -> list:
    return read_raw(spark, folder, name).collect()


def next_month(day: dt.datetime) -> dt.datetime:
    return dt.datetime(day.year + day.month // 12, day.month % 12 + 1, 1)


def recomputed(spark, folder: str) -> dict[tuple, tuple]:
    """Every snapshot from the raw rows known at its date, one customer and month at a time."""
    english = {r[0]: r[1] for r in raw(spark, folder, "raw_product_category_name_translation")}
    category = {r.product_id: english.get(r.product_category_name, "unknown") for r in raw(spark, folder, "raw_products")}
    lines, payments, reviews, orders = (defaultdict(list) for _ in range(4))
    for r in raw(spark, folder, "raw_order_items"):
        lines[r.order_id].append(r)
    for r in raw(spark, folder, "raw_order_payments"):
        payments[r.order_id].append(r)
    for r in raw(spark, folder, "raw_order_reviews"):
        reviews[r.order_id].append(r)
    for r in raw(spark, folder, "raw_orders"):
        if r.order_status not in (None, "canceled", "unavailable"):
            orders[r.customer_id].append(r)
    end = max(o.order_purchase_timestamp for own in orders.values() for o in own)

    def order_values(o, at):
        own, paid = lines[o.order_id], payments[o.order_id]
        seen = [r for r in reviews[o.order_id] if r.review_creation_date < at]
        scores = [r.review_score for r in seen if r.review_score is not None]
        arrived, due = o.order_delivered_customer_date, o.order_estimated_delivery_date
        known = Counter(category[x.product_id] for x in own if x.product_id in category)
        return {
            "value": sum(x.price + x.freight_value for x in own if x.price is not None and x.freight_value is not None),
            "freight": sum(x.freight_value or 0 for x in own), "lines": len(own),
            "products": len({x.product_id for x in own}),
            "delay": int((arrived - due) / DAY) if arrived and due and arrived < at else None,
            "score": mean(scores) if scores else 3, "bad": any(s <= 2 for s in scores), "perfect": any(s >= 4 for s in scores),
            "comment": any((r.review_comment_message or "").strip(" ") for r in seen),
            "kinds": {x.payment_type for x in paid}, "parts": any((x.payment_installments or 0) > 1 for x in paid),
            "most": max((x.payment_installments for x in paid if x.payment_installments is not None), default=1),
            "category": min(known, key=lambda c: (-known[c], c)) if known else "unknown",
        }

    out = {}
    for customer in {r.customer_id for r in raw(spark, folder, "raw_customers")} & set(orders):
        times = sorted(o.order_purchase_timestamp for o in orders[customer])
        at = next_month(times[0])
        while at <= end:
            past = [t for t in times if t < at]
            v = [order_values(o, at) for o in orders[customer] if o.order_purchase_timestamp < at]
            n, life = len(v), (past[-1] - past[0]).days
            delays = [x["delay"] for x in v if x["delay"] is not None]
            late, bad = sum(d > 0 for d in delays), sum(x["bad"] for x in v)
            until = at + 90 * DAY
            out[customer, at.date()] = (
                (at - past[-1]).days, n, sum(x["value"] for x in v), *[mean(x[k] for x in v) for k in ("value", "freight", "lines", "products")],
                mean(delays) if delays else None, late, mean(x["score"] for x in v), int(bad > 0), sum(x["perfect"] for x in v),
                sum(x["comment"] for x in v), *[int(any(k in x["kinds"] for x in v)) for k in ("voucher", "credit_card", "boleto")],
                int(any(x["parts"] for x in v)), mean(x["most"] for x in v), len({x["category"] for x in v}), life,
                n / life if life else 0, late / n, bad / n,
                None if until > end else int(not any(at <= t < until for t in times)))
            at = next_month(at)
    return out


def test_drift_without_anything_learned(spark):
    rows = spark.createDataFrame([(dt.date(2018, 5, 1), 1.0, False, True), (dt.date(2018, 5, 1), 2.0, False, True)],
                                 "snapshot_date date, x double, learned boolean, scored boolean")
    assert [tuple(r) for r in feature_drift(rows, ["x"]).collect()] == [(dt.date(2018, 5, 1), "x", 2, None)]
    assert feature_drift(rows.limit(0), ["x"]).collect() == []


def test_metrics_by_group_with_ties(spark):
    from churnlens.operators.evaluation import metrics_by_group

    groups = {"a": [(0.1, 0), (0.4, 1), (0.4, 0), (0.9, 1), (0.368, 0)], "b": [(0.5, 1), (0.5, 1)], "c": [(0.2, 0), (0.1, 1)]}
    scored = spark.createDataFrame([(g, p, y) for g, rows in groups.items() for p, y in rows],
                                   f"g string, churn_probability double, {config.LABEL_COL} int")
    found = {r["g"]: r for r in metrics_by_group(scored, "g").collect()}
    for g, rows in groups.items():
        pairs = [(p > q) + 0.5 * (p == q) for p, y in rows if y for q, z in rows if not z]
        flagged, churned = [y for p, y in rows if p >= 0.368], sum(y for _, y in rows)
        precision, recall = (sum(flagged) / len(flagged) if flagged else 0), sum(flagged) / churned
        f1 = 2 * precision * recall / (precision + recall) if precision + recall else 0
        assert tuple(found[g])[1:] == pytest.approx(
            (len(rows), churned, mean(pairs) if pairs else None, precision, recall, f1))
