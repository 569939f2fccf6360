"""Training, registry, scoring and attributions on a trained model (small trees for speed)."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlens import config
from churnlens.operators import evaluation as ev
from churnlens.operators import features as fe
from churnlens.operators import sampling as sa
from churnlens.operators import scoring as sc
from churnlens.operators import training as tr
from churnlens.plans.mart import customer_mart_of, stage_all

SMALL = {"maxIter": 8, "maxDepth": 4}


@pytest.fixture(scope="module")
def split(spark, sf_mid):
    table = fe.prepare_features(customer_mart_of(stage_all(spark, sf_mid)))
    return sa.stratified_split(table).cache()


@pytest.fixture(scope="module")
def balanced(split):
    train = fe.features_to_columns(sa.smote(split.where("split = 'train'")))
    return tr.train_balanced_gbt(train, SMALL)


def test_probabilities_auc_and_reload(spark, split, balanced, scratch):
    test = split.where("split = 'test'")
    scored = sc.score_customers(balanced, test, id_cols=("customer_id", "is_churned"))
    probs = [r.churn_probability for r in scored.collect()]
    assert all(0.0 <= p <= 1.0 for p in probs)
    assert ev.roc_auc(scored).first()["auc_roc"] > 0.5
    record = tr.register_model(spark, scratch, config.BALANCED_MODEL, balanced,
                               {"auc_roc": 0.6}, smote=True)
    assert tr.latest_version(spark, scratch, config.BALANCED_MODEL)["version"] == record["version"]
    again = tr.load_model(record["path"])
    a = {r.customer_id: r.churn_probability for r in scored.collect()}
    b = {r.customer_id: r.churn_probability
         for r in sc.score_customers(again, test, ("customer_id", "is_churned")).collect()}
    assert a == b


def test_balanced_weights_equal_class_totals(split):
    weighted = tr.balanced_weights(split)
    totals = [r["w"] for r in weighted.groupBy("is_churned").agg(F.sum("row_weight").alias("w"))
              .collect()]
    assert totals[0] == pytest.approx(totals[1])


def test_training_rows_fill_every_wave_of_tasks(spark):
    cores = spark.sparkContext.defaultParallelism
    uneven = spark.range(0, 1000 * (2 * cores + 1), numPartitions=2 * cores + 1)
    dealt = tr.in_even_waves(uneven)
    sizes = [r["count"] for r in dealt.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) % cores == 0 and max(sizes) < 1.1 * min(sizes)
    assert sorted(r.id for r in dealt.collect()) == list(range(1000 * (2 * cores + 1)))


def test_weighted_and_logistic_fit(split):
    train = split.where("split = 'train'")
    for model in (tr.train_weighted_gbt(train, SMALL), tr.train_logistic(train, max_iter=20)):
        out = sc.score_customers(model, split.where("split = 'test'"), ("customer_id",))
        assert out.where(F.col("churn_probability").isNull()).count() == 0


def test_training_job_on_odd_tables(spark, odd_dir):
    from churnlens.plans import train

    scored = train.train_logistic(spark, odd_dir)
    split = train.modelling_split(spark, odd_dir)
    sizes = {r.is_churned: r["count"] for r in split.groupBy("is_churned").count().collect()}
    assert scored.count() == sum(round(0.2 * n) for n in sizes.values())
    probs = [r.churn_probability for r in scored.collect()]
    assert all(p is not None and 0.0 <= p <= 1.0 for p in probs)
    runs = train.model_runs(spark, odd_dir)
    assert runs.where("model = 'logistic'").count() >= 1
