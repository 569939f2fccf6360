"""Classifier evaluation over scored rows (score and 0/1 label).

Curves work on distinct scores: rows are first counted per score (a hash
aggregate with map-side combine), then running totals over scores are taken
range by range (``functions.ranking``), never in a single task. Point
metrics are single-pass conditional counts.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens import config
from churnlens.functions.ranking import running_totals

SCORE = "churn_probability"
LABEL = config.LABEL_COL


def _score_counts(scored: DataFrame, score: str, label: str) -> DataFrame:
    """Positives and negatives of each distinct score, written once for all steps that read them."""
    return (scored.where(F.col(score).isNotNull())
            .groupBy(F.col(score).alias("threshold"))
            .agg(F.count_if(F.col(label) == 1).alias("pos"),
                 F.count_if(F.col(label) != 1).alias("neg")).checkpoint())


def _div(n: Column, d: Column) -> Column:
    return F.when(d != 0, n.cast("double") / d.cast("double")).otherwise(F.lit(0.0))


def precision_recall_curve(scored: DataFrame, score: str = SCORE, label: str = LABEL) -> DataFrame:
    """Precision and recall of ``score >= t`` at every distinct score ``t``.

    Columns: threshold, tp, fp, precision, recall (0 when there are no positives).
    """
    counts = _score_counts(scored, score, label)
    cum = running_totals(counts, "threshold", [F.desc("threshold")], ["pos", "neg"],
                         descending=True)
    positives = counts.agg(F.coalesce(F.sum("pos"), F.lit(0)).alias("_positives"))
    return (cum.crossJoin(F.broadcast(positives))
            .select("threshold", F.col("cum_pos").alias("tp"), F.col("cum_neg").alias("fp"),
                    _div(F.col("cum_pos"), F.col("cum_pos") + F.col("cum_neg")).alias("precision"),
                    _div(F.col("cum_pos"), F.col("_positives")).alias("recall")))


def best_f1_threshold(scored: DataFrame, score: str = SCORE, label: str = LABEL) -> DataFrame:
    """The threshold with the largest ``2PR / (P + R + 1e-8)``; the lowest wins exact ties."""
    curve = precision_recall_curve(scored, score, label)
    f1 = (2 * F.col("precision") * F.col("recall")
          / (F.col("precision") + F.col("recall") + F.lit(1e-8)))
    return (curve.select("threshold", f1.alias("f1"))
            .orderBy(F.desc("f1"), F.asc("threshold")).limit(1))


def best_f1_from_counts(scored: DataFrame, score: str = SCORE, label: str = LABEL) -> DataFrame:
    """The threshold with the largest F1, ``2tp / (2tp + fp + fn)``; the lowest wins ties."""
    curve = precision_recall_curve(scored, score, label)
    positives = scored.agg(F.count_if(F.col(label) == 1).alias("_positives"))
    # 2tp + fp + fn is the number of flagged rows and of positives together.
    f1 = _div(2 * F.col("tp"), F.col("tp") + F.col("fp") + F.col("_positives"))
    return (curve.crossJoin(F.broadcast(positives)).select("threshold", f1.alias("f1"))
            .orderBy(F.desc("f1"), F.asc("threshold")).limit(1))


def roc_auc(scored: DataFrame, score: str = SCORE, label: str = LABEL) -> DataFrame:
    """Exact area under the ROC curve: P(score of a positive > score of a negative),
    ties counting one half; NULL when a class is empty."""
    counts = _score_counts(scored, score, label)
    cum = running_totals(counts, "threshold", [F.asc("threshold")], ["neg"], descending=False)
    below = F.col("cum_neg") - F.col("neg")
    pairs = cum.agg(
        F.sum(F.col("pos").cast("double") * (below.cast("double") + 0.5 * F.col("neg")))
        .alias("_wins"),
        F.sum("pos").alias("_p"), F.sum("neg").alias("_n"))
    auc = F.when((F.col("_p") > 0) & (F.col("_n") > 0),
                 F.col("_wins") / (F.col("_p").cast("double") * F.col("_n").cast("double")))
    return pairs.select(auc.alias("auc_roc"))


def metrics_by_group(scored: DataFrame, group: str, cut: float = config.DEFAULT_THRESHOLD,
                     score: str = SCORE, label: str = LABEL) -> DataFrame:
    """Per ``group``: customers, churned, exact AUC (NULL with a single class), and
    precision, recall and F1 when predicting 1 for ``score >= cut``."""
    flagged = F.col("threshold") >= F.lit(cut)
    counts = (scored.groupBy(group, F.col(score).alias("threshold"))
              .agg(F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg")).checkpoint())
    cum = running_totals(counts, "threshold", [F.asc("threshold")], ["neg"], partition_cols=[group])
    below = (F.col("cum_neg") - F.col("neg")).cast("double")
    sums = cum.groupBy(group).agg(
        F.sum("pos").alias("churned"), F.sum("neg").alias("stayed"),
        F.sum(F.col("pos") * (below + 0.5 * F.col("neg"))).alias("wins"),
        F.sum(F.when(flagged, F.col("pos")).otherwise(0)).alias("tp"),
        F.sum(F.when(flagged, F.col("neg")).otherwise(0)).alias("fp"))
    precision, recall = _div(F.col("tp"), F.col("tp") + F.col("fp")), _div(F.col("tp"), F.col("churned"))
    auc = F.when((F.col("churned") > 0) & (F.col("stayed") > 0),
                 F.col("wins") / (F.col("churned").cast("double") * F.col("stayed").cast("double")))
    return sums.select(group, (F.col("churned") + F.col("stayed")).alias("customers"), "churned", auc.alias("auc_roc"),
                       precision.alias("precision"), recall.alias("recall")).withColumn(
        "f1", _f1(F.col("precision"), F.col("recall")))


def _confusion(scored: DataFrame, predicted: Column, label: str, prefix: str) -> list[Column]:
    y = F.col(label) == 1
    return [
        F.count_if(predicted & y).alias(f"{prefix}tp"),
        F.count_if(predicted & ~y).alias(f"{prefix}fp"),
        F.count_if(~predicted & y).alias(f"{prefix}fn"),
        F.count_if(~predicted & ~y).alias(f"{prefix}tn"),
    ]


def _f1(p: Column, r: Column) -> Column:
    return F.when(p + r > 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0))


def binary_metrics(scored: DataFrame, cut: float = 0.5, score: str = SCORE,
                   label: str = LABEL) -> DataFrame:
    """Class-1 precision, recall and F1 when predicting 1 for ``score > cut``."""
    predicted = F.coalesce(F.col(score) > F.lit(cut), F.lit(False))
    c = scored.agg(*_confusion(scored, predicted, label, ""))
    precision = _div(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = _div(F.col("tp"), F.col("tp") + F.col("fn"))
    return (c.select(precision.alias("precision"), recall.alias("recall"))
            .select("precision", "recall", _f1(F.col("precision"), F.col("recall")).alias("f1")))


DEFAULT_CUTS: Mapping[str, tuple[float, bool]] = {
    # name -> (cut, inclusive): 'default' predicts 1 above 0.5, 'tuned' at or above the threshold
    "default": (0.5, False),
    "tuned": (config.DEFAULT_THRESHOLD, True),
}


def classification_report(scored: DataFrame, cuts: Mapping[str, tuple[float, bool]] = DEFAULT_CUTS,
                          score: str = SCORE, label: str = LABEL) -> DataFrame:
    """Per cut: precision, recall, F1 and support of class '0' and '1', plus 'accuracy',
    'macro avg' and 'weighted avg' rows. Undefined ratios are 0.

    All cuts are counted in one pass; the report rows are then built from
    one row of counts.
    """
    aggs = []
    for i, (name, (cut, inclusive)) in enumerate(cuts.items()):
        s = F.col(score)
        predicted = F.coalesce((s >= F.lit(cut)) if inclusive else (s > F.lit(cut)), F.lit(False))
        aggs += _confusion(scored, predicted, label, f"c{i}_")
    counts = scored.agg(*aggs)
    rows = []
    for i, name in enumerate(cuts):
        tp, fp, fn, tn = (F.col(f"c{i}_{k}").cast("double") for k in ("tp", "fp", "fn", "tn"))
        n1, n0 = tp + fn, tn + fp
        total = n1 + n0
        p1, r1 = _div(tp, tp + fp), _div(tp, n1)
        p0, r0 = _div(tn, tn + fn), _div(tn, n0)
        f1_1, f1_0 = _f1(p1, r1), _f1(p0, r0)
        null = F.lit(None).cast("double")

        def row(cls, p, r, f, sup):
            return F.struct(F.lit(name).alias("cut"), F.lit(cls).alias("class"),
                            p.alias("precision"), r.alias("recall"), f.alias("f1"),
                            sup.cast("bigint").alias("support"))

        rows += [
            row("0", p0, r0, f1_0, n0),
            row("1", p1, r1, f1_1, n1),
            row("accuracy", null, null, _div(tp + tn, total), total),
            row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, total),
            row("weighted avg", _div(p0 * n0 + p1 * n1, total), _div(r0 * n0 + r1 * n1, total),
                _div(f1_0 * n0 + f1_1 * n1, total), total),
        ]
    return counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
