"""How far features have moved from those that a model learned from."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions.ranking import running_totals


def feature_drift(rows: DataFrame, features: Sequence[str], group: str = "snapshot_date", digits: int = 6) -> DataFrame:
    """Kolmogorov-Smirnov distance of each feature between each scored ``group`` and all learned rows.

    ``rows`` carries the booleans ``learned`` and ``scored``, of which a row has one at most; ``features`` are numbers
    without NULL, compared after rounding to ``digits``. The distance is NULL when nothing was learned. Rows are
    counted per distinct value before any of them is sorted. There must be few groups, like the months of half a year.
    """
    scored_group = F.when(F.col("scored"), F.col(group)).alias("scored_group")
    used = rows.where(F.col("learned") | F.col("scored"))
    values = F.array(*[F.struct(F.lit(f).alias("feature"), F.round(f, digits).alias("value")) for f in features])
    counts = used.select(scored_group, F.inline(values)).groupBy("feature", "value", "scored_group").agg(
        F.count(F.lit(1)).alias("n"))

    one = F.struct(F.col("scored_group").alias(group), F.col("size").alias("customers"))
    sizes = used.groupBy(scored_group).agg(F.count(F.lit(1)).alias("size")).agg(
        F.max(F.when(F.col("scored_group").isNull(), F.col("size"))).alias("baseline"),
        F.collect_list(F.when(F.col("scored_group").isNotNull(), one)).alias("groups"))
    # Learned values are compared with every group, scored ones only with their own.
    own = F.expr(f"filter(groups, g -> scored_group IS NULL OR g.{group} = scored_group)")
    learned = F.col("scored_group").isNull()
    both = counts.crossJoin(F.broadcast(sizes)).select("feature", "value", "scored_group", "n", "baseline", F.inline(own)).groupBy(
        "feature", group, "customers", "baseline", "value").agg(
        F.sum(F.when(learned, F.col("n")).otherwise(0)).alias("before"),
        F.sum(F.when(learned, 0).otherwise(F.col("n"))).alias("now")).checkpoint()
    shares = running_totals(both, "value", [F.asc("value")], ["before", "now"], partition_cols=["feature", group])
    gap = F.abs(F.col("cum_now") / F.col("customers") - F.col("cum_before") / F.col("baseline"))
    return shares.groupBy(group, "feature", "customers").agg(F.max(gap).alias("drift"))
