"""Global running totals and ranks without a single-task window.

A window with no partition (or one partition per class) sorts every row in
one task. Both helpers here cut the ordering into ranges, total each range,
and give each range its starting offset from the small table of range
totals, so every task sorts only its own range.

``running_totals`` cuts at approximate quantiles of a numeric leading column
whose values are distinct (for example scores after grouping by score).
``global_rank`` range-partitions on the whole sort key, which also splits
long runs of equal leading values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "_range_bucket"


def _range_buckets(df: DataFrame, lead_col: str, buckets: int) -> DataFrame:
    """Add an ascending range number for ``lead_col`` (a numeric column).

    Range edges are approximate quantiles, so a range holds about
    ``1 / buckets`` of the rows whatever the value distribution. Rows with
    one value always share a range; NULL and NaN go to range -1.
    """
    value = F.col(lead_col).cast("double")
    edges = []
    if buckets > 1:
        probs = [i / buckets for i in range(1, buckets)]
        edges = df.select(value.alias("_v")).where(~F.isnan("_v")) \
            .approxQuantile("_v", probs, 1.0 / (4 * buckets))
    inner = sorted({float(e) for e in edges if e is not None and abs(e) != float("inf")})
    splits = [float("-inf")] + (inner or [0.0]) + [float("inf")]  # Bucketizer wants two ranges or more
    bucketizer = Bucketizer(splits=splits, inputCol="_order_value", outputCol=_BUCKET,
                            handleInvalid="keep")
    out = bucketizer.transform(df.withColumn("_order_value", value))
    nan_bucket = float(len(splits) - 1)
    return out.withColumn(
        _BUCKET,
        F.when(F.col("_order_value").isNull() | (F.col(_BUCKET) == nan_bucket), F.lit(-1))
        .otherwise(F.col(_BUCKET).cast("int")),
    ).drop("_order_value")


def running_totals(df: DataFrame, lead_col: str, order: Sequence[Column],
                   value_cols: Sequence[str], partition_cols: Sequence[str] = (),
                   descending: bool = False, buckets: int = 256,
                   prefix: str = "cum_") -> DataFrame:
    """Add ``prefix + v`` = sum of ``v`` over the rows up to and including this one.

    ``order`` is the full sort specification; it must start with
    ``lead_col`` (a numeric column), descending when ``descending``, and be a
    total order within each combination of ``partition_cols``. NULL leads sort
    last when descending and first otherwise.
    """
    parts = list(partition_cols)
    ranged = _range_buckets(df, lead_col, buckets)
    key = F.desc(_BUCKET) if descending else F.asc(_BUCKET)

    totals = ranged.groupBy(*parts, _BUCKET).agg(*[F.sum(v).alias(f"_t_{v}") for v in value_cols])
    before = Window.partitionBy(*parts).orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    # At most (partitions x buckets) rows: one task and a broadcast can hold it.
    offsets = totals.select(
        *parts, _BUCKET,
        *[F.coalesce(F.sum(f"_t_{v}").over(before), F.lit(0)).alias(f"_o_{v}")
          for v in value_cols],
    )
    joined = ranged.join(F.broadcast(offsets), [*parts, _BUCKET], "left")
    within = Window.partitionBy(*parts, _BUCKET).orderBy(*order) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = joined
    for v in value_cols:
        out = out.withColumn(prefix + v, F.col(f"_o_{v}") + F.sum(v).over(within))
    return out.drop(_BUCKET, *[f"_o_{v}" for v in value_cols])


def global_rank(df: DataFrame, order: Sequence[Column], partition_cols: Sequence[str] = (),
                name: str = "position", ranges: int | None = None) -> DataFrame:
    """Add a 1-based position by ``order`` (a total order) within each ``partition_cols`` group.

    Rows are range-partitioned on the whole sort key (into ``ranges`` parts,
    or as many as adaptive execution sizes them), so equal leading values
    (many customers with one score) are still split between tasks by the
    tie-breaking columns. Each range is sorted and numbered as it is
    written to the checkpoint folder; the small table of rows per range then
    gives every range its offset. Counting and numbering read the same
    written rows, so a retried task cannot make them disagree.
    """
    parts = list(partition_cols)
    sort_key = [F.asc(c) for c in parts] + list(order)
    # Without a fixed count, adaptive execution merges neighbouring ranges up
    # to its advisory partition size; merged ranges stay in order.
    ranged = (df.repartitionByRange(ranges, *sort_key) if ranges
              else df.repartitionByRange(*sort_key))
    numbered = (ranged.sortWithinPartitions(*sort_key)
                .withColumn("_mid", F.monotonically_increasing_id())
                .withColumn("_pid", F.shiftright("_mid", 33))
                .withColumn("_local", F.col("_mid") - F.shiftleft("_pid", 33))
                .checkpoint())
    counts = numbered.groupBy("_pid", *parts).agg(F.count(F.lit(1)).alias("_n"))
    # At most (ranges x groups) rows: one task and a broadcast hold it.
    earlier_ranges = Window.partitionBy(*parts).orderBy("_pid") \
        .rowsBetween(Window.unboundedPreceding, -1)
    skip = F.lit(0)
    if parts:
        # Rows of earlier groups that share the range come first in it.
        earlier_groups = Window.partitionBy("_pid").orderBy(*[F.asc(c) for c in parts]) \
            .rowsBetween(Window.unboundedPreceding, -1)
        skip = F.coalesce(F.sum("_n").over(earlier_groups), F.lit(0))
    offsets = counts.select(
        "_pid", *parts,
        F.coalesce(F.sum("_n").over(earlier_ranges), F.lit(0)).alias("_offset"),
        skip.cast("long").alias("_skip"))
    joined = numbered.join(F.broadcast(offsets), ["_pid", *parts], "left")
    position = F.col("_offset") + (F.col("_local") - F.col("_skip")) + 1
    return joined.withColumn(name, position.cast("long")).drop(
        "_mid", "_pid", "_local", "_offset", "_skip")
