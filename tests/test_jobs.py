"""The training, scoring and explanation jobs end to end, with small trees."""

from __future__ import annotations

import csv
import glob
import math

import pytest
from pyspark.ml.regression import IsotonicRegressionModel

from churnlens import config
from churnlens.operators.calibration import correction_path
from churnlens.plans import predict, train
from churnlens.plans.mart import load_customer_mart

SMALL = {"maxIter": 3, "maxDepth": 3}


@pytest.fixture(scope="module")
def folder(spark, data_root):
    """The odd tables, with both setups trained on them."""
    path = f"{data_root}/odd"
    runs = {r["model"]: r for r in train.train_churn_models(spark, path, params=SMALL).collect()}
    assert set(runs) == {config.WEIGHTED_MODEL, config.BALANCED_MODEL}
    for name, run in runs.items():
        # The record must agree with the saved model's own scores of the held-out rows.
        model, _ = train.latest_model(spark, path, name)
        test = train.modelling_split(spark, path).where("split = 'test'")
        rows = [(r["churn_probability"], r[config.LABEL_COL]) for r in train.holdout_scores(model, test).collect()]
        pairs = [(p > q) + 0.5 * (p == q) for p, y in rows if y for q, z in rows if not z]
        assert run["auc_roc"] == pytest.approx(sum(pairs) / len(pairs))
        hits = sum(y for p, y in rows if p > 0.5)
        assert run["recall"] == pytest.approx(hits / sum(y for _, y in rows))
        f1 = {t: 2 * sum(y for p, y in rows if p >= t) / (sum(p >= t for p, _ in rows) + sum(y for _, y in rows))
              for t in {p for p, _ in rows}}
        assert run["f1_tuned"] == pytest.approx(max(f1.values())) == pytest.approx(f1[run["best_threshold"]])
    return path


def test_label_distribution(spark, folder):
    rows = {(r["stage"], r["label"]): r["rows"] for r in train.label_distribution(spark, folder).collect()}
    labels = [r[0] for r in load_customer_mart(spark, folder).select(config.LABEL_COL).collect()]
    assert {k[1]: n for k, n in rows.items() if k[0] == "before"} == {c: labels.count(c) for c in (0, 1)}
    grown = train.oversampled_training_set(spark, folder).groupBy(config.LABEL_COL).count().collect()
    assert {k[1]: n for k, n in rows.items() if k[0] == "after"} == {r[0]: r[1] for r in grown}


def test_calibrated_scores(spark, folder):
    rows = sorted(train.calibrate_churn_scores(spark, folder).collect())
    model, record = train.latest_model(spark, folder)
    test = train.holdout_scores(model, train.modelling_split(spark, folder).where("split = 'test'")).collect()
    assert [r["churn_probability"] for r in rows] == sorted({r["churn_probability"] for r in test})
    assert sum(r["customers"] for r in rows) == len(test) and sum(r["churned"] for r in rows) == sum(r[config.LABEL_COL] for r in test)
    # The best non-decreasing fit at i: the largest, over starts up to i, of the least mean from there to an end at i or later.
    def mean(a, b):
        return sum(r["churned"] for r in rows[a:b + 1]) / sum(r["customers"] for r in rows[a:b + 1])

    n = range(len(rows))
    for i in n:
        want = max(min(mean(a, b) for b in n[i:]) for a in n[:i + 1])
        assert rows[i]["calibrated_probability"] == pytest.approx(want)
    saved = IsotonicRegressionModel.load(correction_path(record))
    assert saved.predict(rows[-1]["churn_probability"]) == rows[-1]["calibrated_probability"]


def test_predictions_are_ranked_and_exported(spark, folder):
    rows = predict.batch_predict(spark, folder).collect()
    model, _ = train.latest_model(spark, folder)
    mart = {r["customer_id"]: r for r in load_customer_mart(spark, folder).collect()}
    scores = {r["customer_id"]: r["churn_probability"] for r in predict.score_customers(spark, folder).collect()}
    assert {r["customer_id"]: r["churn_probability"] for r in rows} == pytest.approx(scores)
    for r in rows:
        p = r["churn_probability"]
        tier = next((name for low, high, name in config.RISK_TIERS if low < p <= high), None)
        assert (r["is_churned_pred"], r["risk_level"]) == (int(p >= config.DEFAULT_THRESHOLD), tier)
        assert r["action"] == config.TIER_ACTIONS.get(tier, config.TIER_DEFAULT_ACTION)
        assert r["favorite_category"] == mart[r["customer_id"]]["favorite_category"]
    listed = []
    for path in sorted(glob.glob(predict.predictions_csv_path(spark, folder).removeprefix("file:") + "/part-*.csv")):
        with open(path, newline="", encoding="utf-8") as part:
            listed += [(float(r["churn_probability"]), r["customer_id"]) for r in csv.DictReader(part)]
    assert listed == sorted(((p, c) for c, p in scores.items()), key=lambda x: (-x[0], x[1]))
