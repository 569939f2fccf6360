"""Stratified split and SMOTE: exact counts, independence from partitioning,
brute-force neighbours and interpolation invariants."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlens.operators import features as fe
from churnlens.operators import sampling as sa
from churnlens.plans.mart import customer_mart_of, stage_all


@pytest.fixture(scope="module")
def table(spark, sf_mid):
    return fe.prepare_features(customer_mart_of(stage_all(spark, sf_mid))).cache()


def test_split_counts_and_stability(table):
    split = sa.stratified_split(table)
    counts = {(r.is_churned, r.split): r["count"] for r in split.groupBy("is_churned", "split")
              .count().collect()}
    for label in (0, 1):
        n = counts.get((label, "test"), 0) + counts.get((label, "train"), 0)
        assert counts.get((label, "test"), 0) == round(0.2 * n)
    again = sa.stratified_split(table.repartition(5, "avg_freight").orderBy(F.rand(3)))
    a = {r.customer_id: r.split for r in split.select("customer_id", "split").collect()}
    b = {r.customer_id: r.split for r in again.select("customer_id", "split").collect()}
    assert a == b


def _points(spark, n: int = 60, dims: int = 3, seed: int = 5):
    rng = np.random.default_rng(seed)
    # Made-up feature rows; a few exact duplicates make distance ties.
    x = np.round(rng.normal(size=(n, dims)) * 10, 1)
    x[5] = x[6]
    x[7] = x[6]
    rows = [(f"m{i:03d}", 1, x[i].tolist()) for i in range(n)]
    rows += [(f"j{i:03d}", 0, rng.normal(size=dims).tolist()) for i in range(n * 2 + 7)]
    return spark.createDataFrame(rows, "customer_id string, is_churned int, features array<double>"), x


def test_exact_neighbours_match_brute_force(spark):
    df, x = _points(spark)
    minority = df.where("is_churned = 1")
    got = {r.q_key: [n.n_key for n in r.neighbours]
           for r in sa.exact_neighbours(minority, 5, block_rows=16).collect()}
    keys = [f"m{i:03d}" for i in range(len(x))]
    for i, key in enumerate(keys):
        d = np.sqrt(((x - x[i]) ** 2).sum(axis=1))
        order = sorted((d[j], keys[j]) for j in range(len(x)) if j != i)
        assert got[key] == [k for _, k in order[:5]], key


def test_exact_search_skips_far_blocks(spark, monkeypatch):
    """Made-up rows in groups far apart: most pairs are never compared."""
    df, x = _points(spark, n=320)
    far = df.where("is_churned = 1").withColumn("features", F.transform(
        "features", lambda v: v + F.floor(F.substring("customer_id", 2, 3).cast("int") / 32) * 1000))
    pairwise, compared = sa._pairwise, []

    def counted(queries, points, groups, k, partitions=None):
        sizes = points.groupBy(*groups).count()
        compared.append(queries.join(sizes, groups).agg(F.sum("count")).first()[0] or 0)
        return pairwise(queries, points, groups, k, partitions)

    monkeypatch.setattr(sa, "_pairwise", counted)
    found = {r.q_key: [n.n_key for n in r.neighbours] for r in sa.exact_neighbours(far, 5, block_rows=16).collect()}
    rows = {r.customer_id: np.array(r.features) for r in far.collect()}
    for key, row in rows.items():
        order = sorted((np.sqrt(((row - other) ** 2).sum()), name) for name, other in rows.items() if name != key)
        assert found[key] == [name for _, name in order[:5]]
    assert sum(compared) < 0.2 * len(x) ** 2


def test_smote_invariants(spark):
    df, x = _points(spark)
    out = sa.smote(df, k=5, seed=42)
    counts = {r.is_churned: r["count"] for r in out.groupBy("is_churned").count().collect()}
    assert counts[0] == counts[1]
    originals = out.where(~F.col("synthetic"))
    assert originals.count() == df.count()
    assert originals.select("customer_id", "is_churned", "features") \
        .exceptAll(df.select("customer_id", "is_churned", "features")).count() == 0
    synthetic = np.array([r.features for r in out.where("synthetic").collect()])
    assert np.all(synthetic >= x.min(axis=0) - 1e-9) and np.all(synthetic <= x.max(axis=0) + 1e-9)
    again = sa.smote(df.repartition(7), k=5, seed=42)
    a = sorted(tuple(r.features) for r in out.where("synthetic").collect())
    b = sorted(tuple(r.features) for r in again.where("synthetic").collect())
    assert a == b


def test_smote_lsh_invariants(spark):
    df, _ = _points(spark)
    out = sa.smote(df, k=5, seed=42, approximate=True, bucket_length=8.0, num_tables=2,
                   block_rows=16)
    counts = {r.is_churned: r["count"] for r in out.groupBy("is_churned").count().collect()}
    assert counts[0] == counts[1]
    minority = df.where("is_churned = 1")
    found = sa.lsh_neighbours(minority, 5, bucket_length=8.0, num_tables=2, block_rows=16)
    assert found.count() == minority.count()
    assert found.where(F.size("neighbours") < 5).count() == 0


def test_lsh_with_tiny_buckets_still_finds_k(spark):
    df, _ = _points(spark)
    minority = df.where("is_churned = 1")
    found = sa.lsh_neighbours(minority, 5, bucket_length=0.01, num_tables=1, block_rows=16,
                              rounds=2)
    assert found.count() == minority.count()
    assert found.where(F.size("neighbours") != 5).count() == 0


def test_lsh_recovers_most_exact_neighbours(spark):
    df, _ = _points(spark, n=300, dims=3, seed=11)
    minority = df.where("is_churned = 1")
    exact = {r.q_key: {n.n_key for n in r.neighbours}
             for r in sa.exact_neighbours(minority, 5).collect()}
    approx = {r.q_key: {n.n_key for n in r.neighbours}
              for r in sa.lsh_neighbours(minority, 5, bucket_length=6.0, num_tables=4).collect()}
    shared = sum(len(exact[k] & approx[k]) for k in exact)
    assert shared / (5 * len(exact)) > 0.5


def test_crowded_buckets_are_not_compared_whole(spark, monkeypatch):
    """Made-up rows that all share one bucket: each meets some blocks of rows, not every other row."""
    df, x = _points(spark, n=900, dims=3, seed=11)
    minority = df.where("is_churned = 1")
    pairwise, compared = sa._pairwise, []

    def counted(queries, points, groups, k, partitions=None):
        sizes = points.groupBy(*groups).count()
        compared.append(queries.join(sizes, groups).agg(F.sum("count")).first()[0] or 0)
        return pairwise(queries, points, groups, k, partitions)

    monkeypatch.setattr(sa, "_pairwise", counted)
    found = {r.q_key: {n.n_key for n in r.neighbours}
             for r in sa.lsh_neighbours(minority, 5, bucket_length=1e6, num_tables=4, block_rows=64).collect()}
    assert len(found) == len(x) and all(len(near) == 5 for near in found.values())
    assert sum(compared) < 4 * len(x) * 3 * 64
    keys = np.array([f"m{i:03d}" for i in range(len(x))])
    right = 0
    for i, key in enumerate(keys):
        d = np.sqrt(((x - x[i]) ** 2).sum(axis=1))
        d[i] = np.inf
        right += len(found[key] & set(keys[np.lexsort((keys, d))[:5]]))
    assert right > 0.8 * 5 * len(x)


def test_exact_neighbours_among_many_equal_rows(spark):
    """Made-up rows, most of them equal: the nearest are the first keys among the equal ones."""
    rows = [(f"m{i:03d}", [1.0, 2.0] if i % 4 else [float(i), 0.0]) for i in range(200)]
    df = spark.createDataFrame(rows, "customer_id string, features array<double>")
    found = {r.q_key: [n.n_key for n in r.neighbours] for r in sa.exact_neighbours(df, 5, block_rows=16).collect()}
    for key, row in rows:
        order = sorted((np.sqrt(((np.array(row) - np.array(other)) ** 2).sum()), name) for name, other in rows if name != key)
        assert found[key] == [name for _, name in order[:5]]


def test_smote_with_extreme_imbalance_spreads_copies(spark, monkeypatch):
    monkeypatch.setattr(sa, "COPY_CHUNK", 7)
    # Made-up rows: 4 minority rows against 150 majority rows.
    rows = [(f"m{i}", 1, [float(i), float(i % 2)]) for i in range(4)]
    rows += [(f"j{i:03d}", 0, [float(i), 1.0]) for i in range(150)]
    df = spark.createDataFrame(rows, "customer_id string, is_churned int, features array<double>")
    out = sa.smote(df, k=5)
    counts = {r.is_churned: r["count"] for r in out.groupBy("is_churned").count().collect()}
    assert counts == {0: 150, 1: 150}
    xs = [r.features[0] for r in out.where("synthetic").collect()]
    assert min(xs) >= 0.0 and max(xs) <= 3.0
