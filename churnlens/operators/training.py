"""Churn classifiers as MLlib pipelines, and a versioned model registry.

Each setup is a ``Pipeline`` of a ``VectorAssembler`` over the 22 feature
columns and a classifier, so the saved ``PipelineModel`` scores the modelling
table directly. Row weights come from a join to per-class counts (one row
per class, so a bounded broadcast).

The registry is an append-only table of versions: each fit is saved under
``<root>/models/<name>/v<N>`` and recorded with its metrics; "latest" is the
highest recorded version.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens import config
from churnlens.sources.stored import read_committed

VECTOR = "feature_vector"
WEIGHT = "row_weight"


def _assembler(features: Sequence[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol=VECTOR, handleInvalid="keep")


def positive_weights(train: DataFrame, positive_weight: float = config.WEIGHTED_POSITIVE_WEIGHT,
                     label: str = config.LABEL_COL) -> DataFrame:
    """Weight ``positive_weight`` for class-1 rows, 1 for the rest."""
    return train.withColumn(WEIGHT, F.when(F.col(label) == 1, F.lit(positive_weight))
                            .otherwise(F.lit(1.0)))


def balanced_weights(train: DataFrame, label: str = config.LABEL_COL) -> DataFrame:
    """Weight ``n / (classes * n_class)`` per row, so every class carries equal total weight."""
    per_class = train.groupBy(label).agg(F.count(F.lit(1)).alias("_n_class"))
    totals = per_class.agg(F.sum("_n_class").alias("_n"), F.count(F.lit(1)).alias("_classes"))
    weights = per_class.crossJoin(totals).select(
        label, (F.col("_n") / (F.col("_classes") * F.col("_n_class"))).alias(WEIGHT))
    return train.join(F.broadcast(weights), label, "left")


def in_even_waves(train: DataFrame) -> DataFrame:
    """Deal stored rows evenly over a multiple of the cores when their partitions would leave a last wave half empty.

    Boosting passes over the rows at every level of every tree, and each pass waits for that wave.
    """
    cores = train.sparkSession.sparkContext.defaultParallelism
    partitions = train.rdd.getNumPartitions()
    if partitions <= cores or partitions % cores == 0:
        return train
    return train.repartition(max(1, round(partitions / cores)) * cores)


def gbt_pipeline(params: Mapping | None = None, weighted: bool = True,
                 min_rows_per_leaf: int = 1, features: Sequence[str] = config.FEATURE_COLS,
                 label: str = config.LABEL_COL) -> Pipeline:
    opts = dict(config.GBT_PARAMS)
    opts.update(params or {})
    gbt = GBTClassifier(featuresCol=VECTOR, labelCol=label, lossType="logistic",
                        minInstancesPerNode=min_rows_per_leaf, **opts)
    if weighted:
        gbt.setWeightCol(WEIGHT)
    return Pipeline(stages=[_assembler(features), gbt])


def train_weighted_gbt(train: DataFrame, params: Mapping | None = None,
                       positive_weight: float = config.WEIGHTED_POSITIVE_WEIGHT,
                       features: Sequence[str] = config.FEATURE_COLS,
                       label: str = config.LABEL_COL) -> PipelineModel:
    """Boosted trees with log loss, class-1 rows weighted ``positive_weight``
    (defaults: 200 trees, depth 6, rate 0.05, seed 42, weight 4)."""
    pipeline = gbt_pipeline(params, True, 1, features, label)
    return pipeline.fit(positive_weights(train, positive_weight, label))


def train_balanced_gbt(train: DataFrame, params: Mapping | None = None,
                       min_rows_per_leaf: int = config.BALANCED_MIN_ROWS_PER_LEAF,
                       features: Sequence[str] = config.FEATURE_COLS,
                       label: str = config.LABEL_COL) -> PipelineModel:
    """Boosted trees with log loss, balanced class weights and at least
    ``min_rows_per_leaf`` rows per leaf (defaults as the weighted setup, 5 rows)."""
    pipeline = gbt_pipeline(params, True, min_rows_per_leaf, features, label)
    return pipeline.fit(balanced_weights(train, label))


def train_logistic(train: DataFrame, features: Sequence[str] = config.FEATURE_COLS,
                   label: str = config.LABEL_COL, max_iter: int = 100,
                   reg_param: float = 0.0) -> PipelineModel:
    """Linear logistic baseline on standardised features."""
    lr = LogisticRegression(featuresCol=VECTOR, labelCol=label, maxIter=max_iter,
                            regParam=reg_param, standardization=True)
    return Pipeline(stages=[_assembler(features), lr]).fit(train)


def gbt_stage(model: PipelineModel):
    """The fitted classifier inside a pipeline model."""
    return model.stages[-1]


# Registry

RUN_COLUMNS = ("model", "version", "path", "smote", "best_threshold", "f1_tuned", "auc_roc",
               "f1", "precision", "recall", "trained_at")


def _runs_path(root: str) -> str:
    return f"{root.rstrip('/')}/model_runs"


def registered_runs(spark: SparkSession, root: str) -> DataFrame | None:
    """Every recorded run, or None before the first."""
    return read_committed(spark, _runs_path(root))


def latest_version(spark: SparkSession, root: str, name: str) -> Mapping | None:
    """The run record of the newest saved version of ``name``, or None."""
    runs = registered_runs(spark, root)
    if runs is None:
        return None
    row = runs.where(F.col("model") == name).orderBy(F.desc("version")).limit(1).collect()
    return row[0].asDict() if row else None


def register_model(spark: SparkSession, root: str, name: str, model: PipelineModel,
                   metrics: Mapping[str, float], smote: bool) -> Mapping:
    """Save ``model`` as the next version of ``name`` and append its run record."""
    current = latest_version(spark, root, name)
    version = (current["version"] + 1) if current else 1
    path = f"{root.rstrip('/')}/models/{name}/v{version}"
    model.write().overwrite().save(path)
    record = {"model": name, "version": version, "path": path, "smote": smote,
              "best_threshold": float(metrics.get("best_threshold", config.DEFAULT_THRESHOLD)),
              "f1_tuned": float(metrics.get("f1_tuned", float("nan"))),
              "auc_roc": float(metrics.get("auc_roc", float("nan"))),
              "f1": float(metrics.get("f1", float("nan"))),
              "precision": float(metrics.get("precision", float("nan"))),
              "recall": float(metrics.get("recall", float("nan"))),
              "trained_at": dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)}
    schema = ("model string, version int, path string, smote boolean, best_threshold double, "
              "f1_tuned double, auc_roc double, f1 double, precision double, recall double, "
              "trained_at timestamp_ntz")
    spark.createDataFrame([tuple(record[c] for c in RUN_COLUMNS)], schema) \
        .write.mode("append").parquet(_runs_path(root))
    return record


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)
