"""The modelling table: ids, the 22 features in vector order, and the label."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens import config


def prepare_features(mart: DataFrame, features: Sequence[str] = config.FEATURE_COLS,
                     label: str = config.LABEL_COL,
                     id_cols: Sequence[str] = config.ID_COLS) -> DataFrame:
    """Ids, each feature as a double with missing values as 0 (no scaling), the label,
    and ``features``: the same values as one ``array<double>`` in vector order."""
    cols = [F.coalesce(F.col(f).cast("double"), F.lit(0.0)).alias(f) for f in features]
    table = mart.select(*id_cols, *cols, F.col(label).cast("int").alias(label))
    return table.withColumn("features", F.array(*[F.col(f) for f in features]))


def features_to_columns(df: DataFrame, features: Sequence[str] = config.FEATURE_COLS,
                        array_col: str = "features") -> DataFrame:
    """Spread an ``array<double>`` feature column back into one column per feature."""
    keep = [c for c in df.columns if c not in features]
    return df.select(*keep, *[F.col(array_col)[i].alias(f) for i, f in enumerate(features)])


def label_distribution(before: DataFrame, after: DataFrame | None = None,
                       label: str = config.LABEL_COL) -> DataFrame:
    """Rows per class, ``stage`` 'before' and (when given) 'after' resampling."""
    out = before.groupBy(F.col(label).cast("int").alias("label")).agg(
        F.count(F.lit(1)).alias("rows")).select(F.lit("before").alias("stage"), "label", "rows")
    if after is not None:
        out = out.unionByName(after.groupBy(F.col(label).cast("int").alias("label")).agg(
            F.count(F.lit(1)).alias("rows")).select(F.lit("after").alias("stage"), "label",
                                                    "rows"))
    return out
