"""The golden case: hand-made raw tables to order metrics and the customer mart;
fixed scores to tiers, curves and reports."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from churnlens.operators import evaluation as ev
from churnlens.operators import reports as rp
from churnlens.operators import scoring as sc
from churnlens.plans import mart
from tests.fixtures import golden_rows, write_tables

EXPECTED_ORDERS = {
    # order: delay, items, value, freight, products, sellers, category, score, bad, perfect,
    #        comment, paid, installments, voucher, card, boleto, installment
    "o1": (-1, 2, 165.0, 15.0, 2, 2, "books", 3.5, 1, 1, 1, 165.0, 3, 1, 1, 0, 1),
    "o2": (2, 3, 176.0, 16.0, 2, 1, "toys", 4.0, 0, 1, 0, 176.0, 1, 0, 0, 1, 0),
    "o3": (0, 3, 60.0, 10.0, 3, 1, "unknown", 3.0, 0, 0, 1, 60.0, 1, 0, 0, 0, 0),
    "o4": (None, 0, 0.0, 0.0, 0, 0, "unknown", 3.0, 0, 0, 0, 0.0, 1, 0, 0, 0, 0),
}

EXPECTED_MART = {
    "c1": dict(recency_days=0, frequency=2, total_revenue=341.0, avg_order_value=170.5,
               avg_freight=15.5, avg_items_per_order=2.5, avg_distinct_products=2.0,
               avg_delivery_delay=0.5, late_delivery_count=1, avg_review_score=3.75,
               has_bad_review=1, perfect_review_count=2, review_with_comment_count=1,
               used_voucher=1, used_credit_card=1, used_boleto=1, used_installment=1,
               avg_installments=2.0, category_diversity=2, favorite_category="books",
               customer_lifetime_days=10, purchase_rate_per_day=0.2, late_delivery_rate=0.5,
               bad_review_rate=0.5, is_churned=0),
    "c2": dict(recency_days=90, frequency=1, total_revenue=60.0, avg_order_value=60.0,
               avg_freight=10.0, avg_items_per_order=3.0, avg_distinct_products=3.0,
               avg_delivery_delay=0.0, late_delivery_count=0, avg_review_score=3.0,
               has_bad_review=0, perfect_review_count=0, review_with_comment_count=1,
               used_voucher=0, used_credit_card=0, used_boleto=0, used_installment=0,
               avg_installments=1.0, category_diversity=1, favorite_category="unknown",
               customer_lifetime_days=0, purchase_rate_per_day=0.0, late_delivery_rate=0.0,
               bad_review_rate=0.0, is_churned=0),
    "c3": dict(recency_days=91, frequency=1, total_revenue=0.0, avg_order_value=0.0,
               avg_freight=0.0, avg_items_per_order=0.0, avg_distinct_products=0.0,
               avg_delivery_delay=None, late_delivery_count=0, avg_review_score=3.0,
               has_bad_review=0, perfect_review_count=0, review_with_comment_count=0,
               used_voucher=0, used_credit_card=0, used_boleto=0, used_installment=0,
               avg_installments=1.0, category_diversity=1, favorite_category="unknown",
               customer_lifetime_days=0, purchase_rate_per_day=0.0, late_delivery_rate=0.0,
               bad_review_rate=0.0, is_churned=1),
}


@pytest.fixture(scope="module")
def golden_dir(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("golden")), golden_rows())


def test_order_metrics(spark, golden_dir):
    rows = {r.order_id: r for r in mart.build_order_metrics(spark, golden_dir).collect()}
    assert set(rows) == set(EXPECTED_ORDERS)
    cols = ["delivery_delay_days", "item_count", "order_value", "total_freight",
            "distinct_products", "distinct_sellers", "order_category", "avg_review_score",
            "has_bad_review", "has_perfect_review", "has_comment", "total_payment",
            "max_installments", "used_voucher", "used_credit_card", "used_boleto",
            "used_installment"]
    for order, expected in EXPECTED_ORDERS.items():
        assert tuple(rows[order][c] for c in cols) == expected, order


def test_customer_mart(spark, golden_dir):
    df = mart.build_customer_mart(spark, golden_dir)
    assert len(df.columns) == 29
    rows = {r.customer_id: r.asDict() for r in df.collect()}
    assert set(rows) == {"c1", "c2", "c3"}
    for cid, expected in EXPECTED_MART.items():
        for col, value in expected.items():
            actual = rows[cid][col]
            if isinstance(value, float):
                assert actual == pytest.approx(value), (cid, col)
            else:
                assert actual == value, (cid, col)


SCORES = [("k1", "SP", 0.9, 1), ("k2", "SP", 0.8, 1), ("k3", "RJ", 0.6, 0), ("k4", "RJ", 0.6, 1),
          ("k5", "MG", 0.4, 0), ("k6", None, 0.368, 1), ("k7", "SP", 0.2, 0), ("k8", "MG", 0.0, 0)]


@pytest.fixture(scope="module")
def scored(spark):
    return spark.createDataFrame(
        SCORES, "customer_id string, customer_state string, churn_probability double, "
                "is_churned int")


def test_tiers_and_flags(scored):
    out = {r.customer_id: (r.is_churned_pred, r.risk_level, r.action)
           for r in sc.decide(scored).collect()}
    assert [out[k][0] for k in sorted(out)] == [1, 1, 1, 1, 1, 1, 0, 0]
    assert [out[k][1] for k in sorted(out)] == ["critical", "high", "medium", "medium", "low",
                                                "low", "low", None]
    assert out["k8"][2] == "Ignore" and out["k3"][2] == "Push notification for customer to notice"


def test_curves(scored):
    assert ev.roc_auc(scored).first()["auc_roc"] == pytest.approx(0.84375)
    best = ev.best_f1_threshold(scored).first()
    assert best["threshold"] == pytest.approx(0.368)
    assert best["f1"] == pytest.approx(0.8, abs=1e-7)
    m = ev.binary_metrics(scored).first()
    assert (m["precision"], m["recall"], m["f1"]) == pytest.approx((0.75, 0.75, 0.75))


def test_reports(scored):
    pred = sc.decide(scored)
    overview = rp.churn_overview(pred).first()
    assert (overview.total_customers, overview.predicted_churned, overview.churn_rate,
            overview.critical_count) == (8, 6, 0.75, 1)
    by_state = {r.customer_state: r.churn_rate for r in rp.churn_rate_by_state(pred).collect()}
    assert by_state == {"RJ": 1.0, "SP": 0.667, "MG": 0.5}
    page = rp.customer_page(pred, None, limit=2, offset=2).collect()
    assert [(r.position, r.customer_id, r.total) for r in page] == [(3, "k3", 8), (4, "k4", 8)]
    with pytest.raises(ValueError):
        rp.customer_page(pred, None, limit=-1)
    ranks = [r.customer_id for r in rp.rank_by_risk(pred).orderBy("position").collect()]
    assert ranks == ["k1", "k2", "k3", "k4", "k5", "k6", "k7", "k8"]
    dist = {r.risk_level: r.customers for r in rp.risk_distribution(pred).collect()}
    assert dist == {"critical": 1, "high": 1, "medium": 2, "low": 3, "nan": 1}
    assert rp.customer_lookup(pred, "nobody").count() == 0
    assert rp.filter_by_risk(pred, "medium").count() == 2
    assert rp.filter_by_risk(pred, "").count() == 8


def test_auc_matches_exact_evaluator(scored):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.functions import array_to_vector

    raw = scored.select(F.col("is_churned").cast("double").alias("label"),
                        array_to_vector(F.array(1 - F.col("churn_probability"),
                                                F.col("churn_probability"))).alias("raw"))
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="raw", labelCol="label",
                                              metricName="areaUnderROC", numBins=0)
    assert evaluator.evaluate(raw) == pytest.approx(ev.roc_auc(scored).first()["auc_roc"])


def test_risk_report_text(scored):
    pred = sc.decide(scored).withColumn("customer_city", F.lit("x")) \
        .withColumn("frequency", F.lit(1)).withColumn("avg_review_score", F.lit(3.0))
    rows = rp.risk_report(pred).collect()
    assert list(rows[0].asDict()) == list(rp.RISK_REPORT_LABELS)
    assert [r["Churn Prob"] for r in rows][:2] == ["90.0%", "80.0%"]
    assert rows[-1]["Risk"] == "NAN" and rows[0]["Risk"] == "CRITICAL"


def test_tier_choice_from_a_menu(scored):
    pred = sc.decide(scored).withColumn("customer_city", F.lit("x")) \
        .withColumn("frequency", F.lit(1)).withColumn("avg_review_score", F.lit(3.0))
    assert rp.tier_choice("All") is None and rp.tier_choice("") is None
    assert rp.risk_report(pred, "Medium").count() == 2
    assert rp.risk_report(pred, "All").count() == 8


def test_mart_by_person_key(spark, golden_dir):
    from churnlens.operators import customers as cust
    s = mart.stage_all(spark, golden_dir)
    by_person = cust.customer_mart(s.stg_customers, mart.order_metrics_of(s),
                                   key="customer_unique_id")
    rows = {r.customer_unique_id: r for r in by_person.collect()}
    assert set(rows) == {"u1", "u2"}
    assert rows["u2"].frequency == 2 and rows["u2"].recency_days == 90
    assert rows["u2"].customer_city == "beta"


def test_stats_summary_record(spark, scored):
    importance = spark.createDataFrame([("frequency", 0.5), ("avg_freight", 0.9)],
                                       "features string, importance double")
    row = rp.stats_summary(sc.decide(scored), importance).first()
    assert row.total_customers == 8 and row.churn_rate == 0.75
    assert row.by_risk_level["nan"] == 1 and row.churn_rate_by_state["RJ"] == 1.0
    assert [f.features for f in row.top_features] == ["avg_freight", "frequency"]


def test_reference_date_as_of(spark, golden_dir):
    import datetime as dt

    from churnlens.operators import customers as cust
    s = mart.stage_all(spark, golden_dir)
    when = dt.datetime(2018, 12, 31, 23, 30)
    assert cust.reference_date(s.stg_orders, when).first()[0] == when
    assert cust.reference_date(s.stg_orders).first()[0] == dt.datetime(2018, 9, 1, 12, 0)


def test_enrich_and_profile_from_the_mart(spark, golden_dir):
    built = mart.build_customer_mart(spark, golden_dir)
    scores = spark.createDataFrame([("c1", 0.9), ("c2", 0.5), ("c3", 0.0), ("zz", 0.7)],
                                   "customer_id string, churn_probability double")
    pred = sc.enrich_predictions(sc.decide(scores), built)
    rows = {r.customer_id: r for r in pred.collect()}
    assert rows["c1"].frequency == 2 and rows["c1"].favorite_category == "books"
    assert rows["zz"].frequency is None
    profile = {r.customer_id: r for r in rp.customer_profile(pred, built).collect()}
    c1 = profile["c1"]
    assert (c1.used_credit_card, c1.used_voucher, c1.has_bad_review) == ("Yes", "Yes", "Yes")
    assert c1.total_revenue == pytest.approx(341.0) and c1.total_orders == 2
    c3 = profile["c3"]
    assert c3.risk_level is None and c3.action == "Ignore" and c3.used_credit_card == "No"
    assert profile["zz"].total_orders == 0
    assert rp.customer_profile(pred, built, ids=["c2"]).count() == 1


def test_classification_report_both_cuts(scored):
    rows = {(r.cut, r["class"]): r for r in ev.classification_report(scored).collect()}
    d1 = rows[("default", "1")]
    assert (d1.precision, d1.recall, d1.f1, d1.support) == pytest.approx((0.75, 0.75, 0.75, 4))
    assert rows[("default", "accuracy")].f1 == pytest.approx(0.75)
    assert rows[("default", "accuracy")].precision is None
    t1, t0 = rows[("tuned", "1")], rows[("tuned", "0")]
    assert (t1.precision, t1.recall, t1.f1) == pytest.approx((4 / 6, 1.0, 0.8))
    assert (t0.precision, t0.recall, t0.f1) == pytest.approx((1.0, 0.5, 2 / 3))
    macro = rows[("tuned", "macro avg")]
    assert (macro.precision, macro.recall, macro.f1) == pytest.approx((5 / 6, 0.75, 11 / 15))
    assert rows[("tuned", "weighted avg")].support == 8


def test_precision_recall_curve_points(scored):
    curve = {r.threshold: (r.tp, r.fp, r.recall)
             for r in ev.precision_recall_curve(scored).collect()}
    assert curve == {0.9: (1, 0, 0.25), 0.8: (2, 0, 0.5), 0.6: (3, 1, 0.75),
                     0.4: (3, 2, 0.75), 0.368: (4, 2, 1.0), 0.2: (4, 3, 1.0), 0.0: (4, 4, 1.0)}


def test_tier_boundaries_are_right_closed(spark):
    values = [0.0, 1e-9, 0.4, 0.40001, 0.6, 0.8, 0.80001, 1.0, 1.2, -0.1, None]
    df = spark.createDataFrame([(f"x{i}", v) for i, v in enumerate(values)],
                               "customer_id string, churn_probability double")
    got = [r.risk_level for r in sc.risk_tiers(df).orderBy("customer_id").collect()]
    order = sorted(range(len(values)), key=lambda i: f"x{i}")
    expected = [None, "low", "low", "medium", "medium", "high", "critical", "critical", None,
                None, None]
    assert got == [expected[i] for i in order]
