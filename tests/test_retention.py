"""Retention queries against plain loops over the raw rows, or against reference SQL."""

from __future__ import annotations

from collections import Counter, defaultdict
from statistics import mean

import pytest

from churnlens.operators import deliveries
from churnlens.plans import retention, retention_sql
from churnlens.sources.raw import read_raw
from tests.compare import assert_same


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def raw(spark, folder):
    return lambda name: read_raw(spark, folder, name).collect()


@pytest.fixture(scope="module")
def orders(raw):
    return [o for o in raw("raw_orders") if o.order_status not in (None, "canceled", "unavailable")]


def test_recommendations(spark, folder, raw, orders):
    english = {r[0]: r[1] for r in raw("raw_product_category_name_translation")}
    category = {r.product_id: english.get(r.product_category_name, "unknown") for r in raw("raw_products")}
    lines = defaultdict(list)
    for line in raw("raw_order_items"):
        lines[line.order_id].append(line.product_id)
    buyers, own, favourites = defaultdict(set), defaultdict(set), defaultdict(Counter)
    for o in orders:
        kinds = Counter(category[p] for p in lines[o.order_id] if p in category)
        favourites[o.customer_id][min(kinds, key=lambda c: (-kinds[c], c)) if kinds else "unknown"] += 1
        for p in lines[o.order_id]:
            own[o.customer_id].add(p)
            buyers[p].add(o.customer_id)
    want = set()
    for customer in {r.customer_id for r in raw("raw_customers")} & set(favourites):
        counts = favourites[customer]
        kind = min(counts, key=lambda c: (-counts[c], c))
        left = sorted((-len(buyers[p]), p) for p in buyers if category.get(p) == kind and p not in own[customer])
        want |= {(customer, i + 1, kind, p, -n) for i, (n, p) in enumerate(left[:5])}
    found = retention.recommend_products(spark, folder).collect()
    assert len(found) == len(want) and {tuple(r) for r in found} == want


def test_cohorts(spark, folder, raw, orders):
    person = {r.customer_id: r.customer_unique_id for r in raw("raw_customers")}
    months = defaultdict(set)
    for o in orders:
        if o.customer_id in person:
            t = o.order_purchase_timestamp
            months[person[o.customer_id]].add(t.year * 12 + t.month - 1)
    last = max(max(m) for m in months.values())
    want = {}
    for start in {min(m) for m in months.values()}:
        people = [m for m in months.values() if min(m) == start]
        for since in range(last - start + 1):
            active = sum(start + since in m for m in people)
            want[start, since] = (len(people), active, active / len(people))
    found = {(r.cohort_month.year * 12 + r.cohort_month.month - 1, r.months_since): tuple(r)[2:]
             for r in retention.cohort_retention(spark, folder).collect()}
    assert found == want


def test_sellers(spark, folder, raw, orders):
    valid = {o.order_id: o for o in orders}
    lines = {(r.order_id, r.order_item_id): r for r in raw("raw_order_items")}.values()
    reviews = defaultdict(list)
    for r in raw("raw_order_reviews"):
        if r.review_score is not None:
            reviews[r.order_id].append(r.review_score)
    found = {r.seller_id: tuple(r)[1:] for r in retention.seller_scorecard(spark, folder).collect()}
    sellers = raw("raw_sellers")
    assert len(found) == len(sellers)
    for seller in sellers:
        own = [x for x in lines if x.seller_id == seller.seller_id and x.order_id in valid]
        ids = {x.order_id for x in own}
        late = [o.order_delivered_customer_date is not None and o.order_estimated_delivery_date is not None
                and (o.order_delivered_customer_date - o.order_estimated_delivery_date).total_seconds() >= 86_400
                for o in map(valid.get, ids)]
        scores = [mean(reviews[i]) if reviews[i] else 3 for i in ids]
        want = (seller.seller_state, len(ids), sum(x.price or 0 for x in own), mean(late) if ids else None,
                mean(any(s <= 2 for s in reviews[i]) for i in ids) if ids else None, mean(scores) if ids else None)
        assert found[seller.seller_id][0] == want[0] and found[seller.seller_id][1:] == pytest.approx(want[1:])


@pytest.mark.parametrize("query,reference", [
    (retention.repurchase_curve, retention_sql.REPURCHASE_CURVE_SQL),
    (retention.bundle_offers, retention_sql.BUNDLE_OFFERS_SQL),
    (retention.delivery_routes, retention_sql.DELIVERY_ROUTES_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_matches_reference_sql(spark, folder, query, reference):
    assert_same(query(spark, folder), reference, folder)


def test_places_of_zip_prefixes(spark):
    rows = [("01000", 1.0, 10.0), ("1000", 3.0, 30.0), ("01000", 3.0, 50.0), ("01000", 9.0, 20.0), ("01004", 7.0, 7.0),
            ("none", 0.0, 0.0), ("01002", None, 5.0)]
    points = spark.createDataFrame(rows, "geolocation_zip_code_prefix string, geolocation_lat double, geolocation_lng double")
    places = deliveries.median_places(points.where("geolocation_lat IS NOT NULL"))
    found = {r.zip: (r.lat, r.lng) for r in deliveries.nearest_places(places).where("zip IN (0, 1000, 1002, 1003, 99999)").collect()}
    first, second = (3.0, 25.0), (7.0, 7.0)
    assert found == {0: first, 1000: first, 1002: first, 1003: second, 99999: second}
