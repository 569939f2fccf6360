"""Training job: split the mart, oversample, fit, tune, evaluate and register.

The split and the oversampled training set are written once to the shared
working folder and read back, so every model of a run sees the same rows and
a lost executor never forces the neighbour search to run again. Only class
counts, one-row metrics and the saved trees reach the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens import config
from churnlens.operators import calibration as cal
from churnlens.operators import evaluation as ev
from churnlens.operators import features as fe
from churnlens.operators import sampling as sa
from churnlens.operators import scoring as sc
from churnlens.operators import training as tr
from churnlens.plans.mart import load_customer_mart
from churnlens.session import snapshot, workspace
from churnlens.sources.stored import read_committed

SETUPS = (config.WEIGHTED_MODEL, config.BALANCED_MODEL)


def registry_root(spark: SparkSession, data_dir: str) -> str:
    return workspace(spark, data_dir, "registry")


def modelling_split(spark: SparkSession, data_dir: str, rebuild: bool = False) -> DataFrame:
    """The modelling table with its seeded stratified ``split``, stored once."""
    path = snapshot(spark, data_dir, "modelling_split")
    if not rebuild:
        stored = read_committed(spark, path)
        if stored is not None:
            return stored
    table = fe.prepare_features(load_customer_mart(spark, data_dir))
    sa.stratified_split(table).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def oversampled_training_set(spark: SparkSession, data_dir: str, rebuild: bool = False,
                             approximate: bool = False) -> DataFrame:
    """The training part after SMOTE (``synthetic`` marks new rows), stored once.

    The neighbour search is exact unless ``approximate`` asks for the hashed one.
    """
    path = snapshot(spark, data_dir, "training_lsh" if approximate else "training_smote")
    if not rebuild:
        stored = read_committed(spark, path)
        if stored is not None:
            return stored
    train = modelling_split(spark, data_dir, rebuild).where(F.col("split") == "train")
    sa.smote(train, approximate=approximate).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def fit_setup(name: str, train_columns: DataFrame, params: Mapping | None = None) -> PipelineModel:
    if name == config.WEIGHTED_MODEL:
        return tr.train_weighted_gbt(train_columns, params)
    if name == config.BALANCED_MODEL:
        return tr.train_balanced_gbt(train_columns, params)
    if name == config.LOGISTIC_MODEL:
        return tr.train_logistic(train_columns)
    raise ValueError(f"unknown model setup {name!r}")


def holdout_scores(model: PipelineModel, test: DataFrame) -> DataFrame:
    """``customer_id, is_churned, churn_probability`` for the held-out rows."""
    scored = sc.score_customers(model, test, id_cols=("customer_id", config.LABEL_COL))
    return scored.select("customer_id", config.LABEL_COL, "churn_probability")


def evaluate(scored: DataFrame) -> dict[str, float]:
    """Tuned threshold and F1, AUC, and precision / recall / F1 at the default cut."""
    best = ev.best_f1_from_counts(scored).first()
    auc = ev.roc_auc(scored).first()
    point = ev.binary_metrics(scored).first()
    return {
        "best_threshold": best["threshold"] if best else config.DEFAULT_THRESHOLD,
        "f1_tuned": best["f1"] if best else float("nan"),
        "auc_roc": auc["auc_roc"] if auc and auc["auc_roc"] is not None else float("nan"),
        "f1": point["f1"], "precision": point["precision"], "recall": point["recall"],
    }


def fit_and_register(spark: SparkSession, data_dir: str, name: str,
                     params: Mapping | None = None, rebuild: bool = False) -> tuple:
    """Fit one setup on the oversampled training set, evaluate on the test part and
    register it; returns (model, run record, test scores)."""
    train = tr.in_even_waves(fe.features_to_columns(oversampled_training_set(spark, data_dir, rebuild)))
    test = modelling_split(spark, data_dir).where(F.col("split") == "test")
    model = fit_setup(name, train, params)
    scored = holdout_scores(model, test).checkpoint()  # every metric reads the same written scores
    record = tr.register_model(spark, registry_root(spark, data_dir), name, model,
                               evaluate(scored), smote=True)
    return model, record, scored


def latest_tag(spark: SparkSession, data_dir: str, name: str = config.BALANCED_MODEL) -> str:
    """Names the newest version of ``name`` in the folders of outputs that depend on it."""
    record = tr.latest_version(spark, registry_root(spark, data_dir), name)
    return f"model-{record['version']}" if record else "no-model"


def latest_model(spark: SparkSession, data_dir: str, name: str = config.BALANCED_MODEL,
                 params: Mapping | None = None) -> tuple[PipelineModel, Mapping]:
    """The newest registered version of ``name``; fitted and registered first if none exists."""
    record = tr.latest_version(spark, registry_root(spark, data_dir), name)
    if record is None:
        _, record, _ = fit_and_register(spark, data_dir, name, params)
    return tr.load_model(record["path"]), record


def calibrate_churn_scores(spark: SparkSession, data_dir: str, params: Mapping | None = None) -> DataFrame:
    """Fit the correction of the newest balanced model on the test part, save it beside that version, and show it by score."""
    model, record = latest_model(spark, data_dir, params=params)
    test = modelling_split(spark, data_dir).where(F.col("split") == "test")
    outcomes = cal.outcomes_by_score(holdout_scores(model, test)).checkpoint()
    correction = cal.fit_correction(outcomes)
    correction.write().overwrite().save(cal.correction_path(record))
    return correction.transform(outcomes)


def train_churn_models(spark: SparkSession, data_dir: str, setups: Sequence[str] = SETUPS,
                       params: Mapping | None = None) -> DataFrame:
    """Train every setup on one fresh split and return this run's records."""
    modelling_split(spark, data_dir, rebuild=True)
    oversampled_training_set(spark, data_dir, rebuild=True)
    records = [fit_and_register(spark, data_dir, name, params)[1] for name in setups]
    runs = tr.registered_runs(spark, registry_root(spark, data_dir))
    keys = [(r["model"], r["version"]) for r in records]
    cond = None
    for model, version in keys:
        c = (F.col("model") == model) & (F.col("version") == version)
        cond = c if cond is None else cond | c
    return runs.where(cond).select("model", "smote", "best_threshold", "f1_tuned", "auc_roc", "f1",
                                   "precision", "recall")


def _setup_query(name: str):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        _, record, scored = fit_and_register(spark, data_dir, name)
        return scored
    run.__name__ = f"train_{name}"
    run.__doc__ = f"Fit and register the {name} setup; test-part probabilities."
    return run


train_weighted_gbt = _setup_query(config.WEIGHTED_MODEL)
train_balanced_gbt = _setup_query(config.BALANCED_MODEL)
train_logistic = _setup_query(config.LOGISTIC_MODEL)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return modelling_split(spark, data_dir, rebuild=True).select(
        "customer_id", config.LABEL_COL, "split")


def smote(spark: SparkSession, data_dir: str) -> DataFrame:
    return oversampled_training_set(spark, data_dir, rebuild=True, approximate=False).select(
        "customer_id", config.LABEL_COL, "synthetic", "features")


def smote_lsh(spark: SparkSession, data_dir: str) -> DataFrame:
    return oversampled_training_set(spark, data_dir, rebuild=True, approximate=True).select(
        "customer_id", config.LABEL_COL, "synthetic", "features")


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    split = modelling_split(spark, data_dir)
    return fe.label_distribution(split, oversampled_training_set(spark, data_dir))


def prepare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return fe.prepare_features(load_customer_mart(spark, data_dir))


def model_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every registered model version with its metrics, newest first (training first if none)."""
    runs = tr.registered_runs(spark, registry_root(spark, data_dir))
    if runs is None:
        train_churn_models(spark, data_dir)
        runs = tr.registered_runs(spark, registry_root(spark, data_dir))
    return runs.select(*tr.RUN_COLUMNS).orderBy(F.desc("trained_at"), "model")
