"""Physical-plan properties: pushdown, pruning, no Python in relational jobs, and
no window over all rows in one partition."""

from __future__ import annotations

import contextlib
import io
import re

from pyspark.sql import functions as F

from churnlens.operators import reports as rp
from churnlens.operators import scoring as sc
from churnlens.plans import mart, tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "FlatMapCoGroupsInPandas", "PythonUDF")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_mart_runs_without_python_and_prunes_columns(spark, sf_small):
    s = mart.stage_all(spark, sf_small)
    text = plan_text(mart.customer_mart_of(s))
    assert not any(node in text for node in PYTHON_NODES)
    assert "PushedFilters: [IsNotNull(order_status), Not(In(order_status, [canceled,unavailable]))" \
        in text
    # Orders are read for five columns at most, never the whole row.
    schemas = re.findall(r"ReadSchema: struct<(order_id:string,customer_id:string[^>]*)>", text)
    assert schemas and all("order_approved_at" not in s for s in schemas)


def test_unused_rollups_are_not_read(spark, sf_small):
    text = plan_text(tables.customer_delivery(spark, sf_small))
    assert "raw_order_items" not in text and "raw_order_payments" not in text


def test_rank_has_no_window_over_rows(spark):
    rows = [(f"c{i:04d}", (i * 37 % 101) / 100.0) for i in range(500)]
    pred = sc.decide(spark.createDataFrame(rows, "customer_id string, churn_probability double"))
    text = plan_text(rp.rank_by_risk(pred))
    windows = re.findall(r"\(\d+\) Window\n(?:.*\n){0,3}?Arguments: \[(.*)\]", text)
    # Windows run only over the small table of rows per range.
    assert all("_n" in w for w in windows)
    ranked = [r.customer_id for r in rp.rank_by_risk(pred).orderBy("position").collect()]
    expected = [r.customer_id for r in pred.orderBy(F.desc("churn_probability"),
                                                    "customer_id").collect()]
    assert ranked == expected


def test_rank_with_long_ties_and_groups(spark):
    from churnlens.functions.ranking import global_rank

    # Made-up rows: most share one score, so ties are broken by id across ranges.
    rows = [(f"k{i:05d}", 0.5 if i % 10 else i / 1000.0, i % 3) for i in range(3000)]
    df = spark.createDataFrame(rows, "customer_id string, p double, g int")
    ranked = global_rank(df, [F.desc("p"), F.asc("customer_id")], partition_cols=["g"],
                         ranges=7)
    got = {(r.g, r.customer_id): r.position for r in ranked.collect()}
    for g in range(3):
        members = sorted((r for r in rows if r[2] == g), key=lambda r: (-r[1], r[0]))
        for pos, r in enumerate(members, start=1):
            assert got[(g, r[0])] == pos


def test_rank_with_adaptive_ranges(spark):
    from churnlens.functions.ranking import global_rank

    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "2k")
    try:
        # Made-up rows with long ties; tiny advisory size keeps many merged ranges.
        rows = [(f"k{i:05d}", float(i % 4) / 4, i % 2) for i in range(4000)]
        df = spark.createDataFrame(rows, "customer_id string, p double, g int").repartition(8)
        ranked = global_rank(df, [F.desc("p"), F.asc("customer_id")], partition_cols=["g"])
        got = {(r.g, r.customer_id): r.position for r in ranked.collect()}
    finally:
        spark.conf.set(key, before)
    for g in range(2):
        members = sorted((r for r in rows if r[2] == g), key=lambda r: (-r[1], r[0]))
        assert [got[(g, r[0])] for r in members] == list(range(1, len(members) + 1))
