"""Binary classification metrics, curves and their summaries, as DataFrames.

Inputs are scored rows with a 0/1 label and a score (probability of class 1).
Optional ``groups`` (a fold, a model) compute every metric per group in the
same jobs. Curves and the exact ROC AUC work on one row per distinct score,
whose cumulative counts come from ``running_totals``: no window spans a whole
table and tied scores are handled exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.ranking import running_totals
from riskloom.session import shared_folder

METRIC_NAMES = ("Accuracy", "F1", "Precision", "Recall", "Roc_auc")


def with_prediction(df: DataFrame, score: str, threshold: float = 0.5, out: str = "prediction") -> DataFrame:
    """Hard label: 1 when ``score >= threshold`` (inclusive), else 0."""
    return df.withColumn(out, (F.col(score) >= F.lit(threshold)).cast("int"))


def _ratio(num, den):
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def confusion_counts(
    df: DataFrame, label: str, prediction: str, groups: Sequence[str] = ()
) -> DataFrame:
    """tp, fp, fn, tn (and n) per group, in one aggregation."""
    y, p = F.col(label), F.col(prediction)
    return df.groupBy(*groups).agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count(F.lit(1)).alias("n"),
    )


def threshold_metrics(
    df: DataFrame, label: str, score: str, threshold: float = 0.5, groups: Sequence[str] = ()
) -> DataFrame:
    """Accuracy, and F1, precision and recall of class 1; a zero denominator gives 0."""
    counts = confusion_counts(with_prediction(df, score, threshold), label, "prediction", groups)
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    return counts.select(
        *groups,
        _ratio(tp + tn, tp + fp + fn + tn).alias("Accuracy"),
        _ratio(2 * tp, 2 * tp + fp + fn).alias("F1"),
        _ratio(tp, tp + fp).alias("Precision"),
        _ratio(tp, tp + fn).alias("Recall"),
    )


def confusion_matrix(df: DataFrame, label: str, score: str, threshold: float = 0.5) -> DataFrame:
    """Four rows (actual, predicted, n), empty cells included with n = 0."""
    counts = confusion_counts(with_prediction(df, score, threshold), label, "prediction")
    return counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(c).alias("n"))
                    for a, p, c in ((0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp"))
                ]
            )
        ).alias("cell")
    ).select("cell.actual", "cell.predicted", "cell.n")


def score_table(
    df: DataFrame, label: str, score: str, groups: Sequence[str] = (), next_counts: bool = False
) -> DataFrame:
    """One row per (group, distinct score): pos, neg at that score and cumulative tp, fp at
    ``score >= t``, scanning scores from high to low; totals P and N per group.

    The counts per score are stored once, as running totals and totals read them several times.
    """
    shared_folder(df.sparkSession)
    per_score = df.groupBy(*groups, score).agg(
        F.sum(F.col(label).cast("long")).alias("pos"),
        F.sum((1 - F.col(label)).cast("long")).alias("neg"),
    )
    per_score = per_score.withColumn(score, F.col(score).cast("double")).checkpoint()
    cum = running_totals(
        per_score, score, ["pos", "neg"], groups=groups, descending=True,
        next_cols=("pos", "neg") if next_counts else (),
    )
    cum = cum.withColumnsRenamed({"cum_pos": "tp", "cum_neg": "fp"})
    totals = per_score.groupBy(*groups).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    if groups:
        # One row per group (fold or model): a table as small as the group domain.
        return cum.join(F.broadcast(totals), list(groups), "inner")
    return cum.withColumns({"P": totals.select("P").scalar(), "N": totals.select("N").scalar()})


def roc_auc(df: DataFrame, label: str, score: str, groups: Sequence[str] = ()) -> DataFrame:
    """Exact area under the ROC curve per group; tied scores count half; null if a class is empty.

    Each negative at score s is outranked by the positives above s and ties
    with the positives at s: AUC = sum(neg * (tp_above + pos / 2)) / (P * N).
    """
    table = score_table(df, label, score, groups)
    above = F.col("tp") - F.col("pos")
    return table.groupBy(*groups).agg(
        F.try_divide(
            F.sum(F.col("neg") * (above + F.col("pos") * 0.5)),
            (F.first("P") * F.first("N")).cast("double"),
        ).alias("Roc_auc")
    )


def all_metrics(
    df: DataFrame, label: str, score: str, threshold: float = 0.5, groups: Sequence[str] = ()
) -> DataFrame:
    """The five metrics per group, wide: Accuracy, F1, Precision, Recall, Roc_auc."""
    hard = threshold_metrics(df, label, score, threshold, groups)
    auc = roc_auc(df, label, score, groups)
    if groups:
        return hard.join(auc, list(groups), "left")
    return hard.withColumn("Roc_auc", auc.scalar())


def metrics_long(wide: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Wide metric columns to (groups..., metric, value) rows."""
    stack = ", ".join(f"'{m}', CAST(`{m}` AS DOUBLE)" for m in METRIC_NAMES)
    return wide.select(*groups, F.expr(f"stack({len(METRIC_NAMES)}, {stack}) AS (metric, value)"))


def roc_curve(df: DataFrame, label: str, score: str) -> DataFrame:
    """(threshold, fpr, tpr) per distinct score, high to low, plus (+inf, 0, 0).

    A point is dropped when the step reaching it equals the step leaving it
    (collinear neighbours); the highest- and lowest-score points always stay.
    """
    table = score_table(df, label, score, next_counts=True)
    first = F.col("tp") == F.col("pos")  # no positive or negative scores above it
    first = first & (F.col("fp") == F.col("neg"))
    last = F.col("next_pos").isNull()
    same_step = (F.col("next_pos") == F.col("pos")) & (F.col("next_neg") == F.col("neg"))
    kept = table.where(first | last | ~same_step)
    points = kept.select(
        F.col(score).alias("threshold"),
        F.try_divide(F.col("fp").cast("double"), F.col("N").cast("double")).alias("fpr"),
        F.try_divide(F.col("tp").cast("double"), F.col("P").cast("double")).alias("tpr"),
    )
    start = df.sparkSession.createDataFrame([(float("inf"), 0.0, 0.0)], "threshold double, fpr double, tpr double")
    return start.unionByName(points)


def pr_curve(df: DataFrame, label: str, score: str) -> DataFrame:
    """(threshold, recall, precision) per distinct score, plus (null, 0, 1)."""
    table = score_table(df, label, score)
    points = table.select(
        F.col(score).alias("threshold"),
        F.when(F.col("P") == 0, F.lit(1.0)).otherwise(F.col("tp") / F.col("P")).alias("recall"),
        (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
    )
    end = df.sparkSession.createDataFrame([(None, 0.0, 1.0)], "threshold double, recall double, precision double")
    return points.unionByName(end)


def cv_summary(long_metrics: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Mean and population standard deviation of each metric over folds."""
    return long_metrics.groupBy(*groups, "metric").agg(
        F.avg("value").alias("mean"), F.stddev_pop("value").alias("std")
    )
