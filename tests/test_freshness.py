"""Outputs follow their inputs: late files, replaced tables, and text in prediction files."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from churnlens.operators import evaluation
from churnlens.plans import mart


def test_mart_follows_replaced_tables(spark, sf_small, sf_mid, scratch):
    folder = os.path.join(scratch, "raw")
    shutil.copytree(sf_small, folder, copy_function=shutil.copyfile)
    first = mart.load_customer_mart(spark, folder).count()
    os.chmod(folder, 0o755)
    for name in os.listdir(sf_mid):
        if name.startswith("raw_") and name.endswith(".parquet"):
            shutil.copyfile(os.path.join(sf_mid, name), os.path.join(folder, name))
    assert mart.load_customer_mart(spark, folder).count() > first


def test_best_f1_from_counts_takes_the_lowest_tie(spark):
    scored = spark.createDataFrame([(0.9, 1), (0.5, 0), (0.4, 0), (0.3, 1)], "churn_probability double, is_churned int")
    best = evaluation.best_f1_from_counts(scored).first()
    # At 0.9: 2 / (1 + 2); at 0.3: 4 / (4 + 2). Both are 2/3.
    assert (best["threshold"], round(best["f1"], 9)) == (0.3, round(2 / 3, 9))
    assert scored.agg(F.max("churn_probability")).first()[0] == 0.9
