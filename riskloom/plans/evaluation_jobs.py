"""Named evaluation jobs over stand-in scores.

The stand-in scorer ranks applicants by their main external score: over the
distinct application rows with ``EXT_SOURCE_2`` present, ``score = 1 -
EXT_SOURCE_2`` and the label is ``TARGET``. It exercises every metric, curve
and report on real rows without training a model; the model jobs reuse the
same operators on model scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskloom.operators import metrics as M
from riskloom.plans.common import distinct_applicants
from riskloom.plans.spec import THRESHOLD

ID = "SK_ID_CURR"
CLASS_NAMES = {1: "Default", 0: "Repaid"}


def stand_in_scores(spark: SparkSession, root: str, source: str = "EXT_SOURCE_2") -> DataFrame:
    """(SK_ID_CURR, TARGET, score) with score = 1 - source, over rows where the source is present."""
    apps = distinct_applicants(spark, root)
    return apps.where(F.col(source).isNotNull()).select(ID, "TARGET", (1 - F.col(source)).alias("score"))


SCORES_SQL = """
WITH s AS (SELECT SK_ID_CURR, TARGET AS y, 1 - EXT_SOURCE_2 AS score
           FROM (SELECT DISTINCT * FROM application) WHERE EXT_SOURCE_2 IS NOT NULL)
"""


def classification_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy, F1, precision and recall of class 1 at threshold 0.5."""
    return M.threshold_metrics(stand_in_scores(spark, root), "TARGET", "score", THRESHOLD)


CLASSIFICATION_METRICS_SQL = SCORES_SQL + """,
c AS (SELECT sum(CASE WHEN y = 1 AND score >= 0.5 THEN 1 ELSE 0 END) tp,
             sum(CASE WHEN y = 0 AND score >= 0.5 THEN 1 ELSE 0 END) fp,
             sum(CASE WHEN y = 1 AND score < 0.5 THEN 1 ELSE 0 END) fn,
             sum(CASE WHEN y = 0 AND score < 0.5 THEN 1 ELSE 0 END) tn FROM s)
SELECT CASE WHEN tp + fp + fn + tn = 0 THEN 0.0 ELSE (tp + tn) * 1.0 / (tp + fp + fn + tn) END AS Accuracy,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2.0 * tp / (2 * tp + fp + fn) END AS F1,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp * 1.0 / (tp + fp) END AS Precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp * 1.0 / (tp + fn) END AS Recall
FROM c
"""


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """Exact ROC AUC of the stand-in scores, ties counting half."""
    return M.roc_auc(stand_in_scores(spark, root), "TARGET", "score")


ROC_AUC_SQL = SCORES_SQL + """,
r AS (SELECT y, rank() OVER (ORDER BY score) + (count(*) OVER (PARTITION BY score) - 1) / 2.0 AS mr FROM s)
SELECT CASE WHEN sum(y) = 0 OR sum(1 - y) = 0 THEN NULL
            ELSE (sum(CASE WHEN y = 1 THEN mr ELSE 0 END) - sum(y) * (sum(y) + 1) / 2.0) / (sum(y) * sum(1 - y))
       END AS Roc_auc
FROM r
"""


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Counts of actual against predicted class at threshold 0.5, all four cells."""
    return M.confusion_matrix(stand_in_scores(spark, root), "TARGET", "score", THRESHOLD)


CONFUSION_MATRIX_SQL = SCORES_SQL + """,
cells AS (SELECT * FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) v(actual, predicted))
SELECT CAST(cells.actual AS INTEGER) AS actual, CAST(cells.predicted AS INTEGER) AS predicted,
       CAST(count(s.y) AS BIGINT) AS n
FROM cells LEFT JOIN s ON s.y = cells.actual AND CAST(s.score >= 0.5 AS INTEGER) = cells.predicted
GROUP BY 1, 2
"""


def roc_curve(spark: SparkSession, root: str) -> DataFrame:
    """ROC points per distinct stand-in score with collinear points dropped, plus (+inf, 0, 0)."""
    return M.roc_curve(stand_in_scores(spark, root), "TARGET", "score")


ROC_CURVE_SQL = SCORES_SQL + """,
g AS (SELECT score, sum(y) pos, sum(1 - y) neg FROM s GROUP BY score),
c AS (SELECT score, pos, neg,
             sum(pos) OVER (ORDER BY score DESC) tp, sum(neg) OVER (ORDER BY score DESC) fp,
             lead(pos) OVER (ORDER BY score DESC) np, lead(neg) OVER (ORDER BY score DESC) nn,
             row_number() OVER (ORDER BY score DESC) rn FROM g),
t AS (SELECT sum(pos) P, sum(neg) N FROM g)
SELECT CAST('Infinity' AS DOUBLE) AS threshold, 0.0 AS fpr, 0.0 AS tpr
UNION ALL
SELECT score, CASE WHEN N = 0 THEN NULL ELSE fp * 1.0 / N END, CASE WHEN P = 0 THEN NULL ELSE tp * 1.0 / P END
FROM c, t WHERE rn = 1 OR np IS NULL OR NOT (np = pos AND nn = neg)
"""


def pr_curve(spark: SparkSession, root: str) -> DataFrame:
    """Precision-recall points per distinct stand-in score, plus (null, 0, 1)."""
    return M.pr_curve(stand_in_scores(spark, root), "TARGET", "score")


PR_CURVE_SQL = SCORES_SQL + """,
g AS (SELECT score, sum(y) pos, sum(1 - y) neg FROM s GROUP BY score),
c AS (SELECT score, sum(pos) OVER (ORDER BY score DESC) tp, sum(neg) OVER (ORDER BY score DESC) fp FROM g),
t AS (SELECT sum(pos) P FROM g)
SELECT score AS threshold, CASE WHEN P = 0 THEN 1.0 ELSE tp * 1.0 / P END AS recall,
       tp * 1.0 / (tp + fp) AS precision FROM c, t
UNION ALL SELECT NULL, 0.0, 1.0
"""


def cv_summary(spark: SparkSession, root: str) -> DataFrame:
    """Mean and population std over five id-modulo folds of the five metrics."""
    scores = stand_in_scores(spark, root).withColumn("fold", (F.col(ID) % 5).cast("int"))
    per_fold = M.metrics_long(M.all_metrics(scores, "TARGET", "score", THRESHOLD, ["fold"]), ["fold"])
    return M.cv_summary(per_fold)


def _fold_metrics_sql(groups: str, source: str = "s") -> str:
    return f"""
c AS (SELECT {groups},
             sum(CASE WHEN y = 1 AND score >= 0.5 THEN 1 ELSE 0 END) tp,
             sum(CASE WHEN y = 0 AND score >= 0.5 THEN 1 ELSE 0 END) fp,
             sum(CASE WHEN y = 1 AND score < 0.5 THEN 1 ELSE 0 END) fn,
             sum(CASE WHEN y = 0 AND score < 0.5 THEN 1 ELSE 0 END) tn FROM {source} GROUP BY {groups}),
r AS (SELECT {groups}, y,
             rank() OVER (PARTITION BY {groups} ORDER BY score)
             + (count(*) OVER (PARTITION BY {groups}, score) - 1) / 2.0 AS mr FROM {source}),
a AS (SELECT {groups}, CASE WHEN sum(y) = 0 OR sum(1 - y) = 0 THEN NULL
             ELSE (sum(CASE WHEN y = 1 THEN mr ELSE 0 END) - sum(y) * (sum(y) + 1) / 2.0) / (sum(y) * sum(1 - y))
             END AS Roc_auc FROM r GROUP BY {groups}),
w AS (SELECT c.{groups},
        CASE WHEN tp + fp + fn + tn = 0 THEN 0.0 ELSE (tp + tn) * 1.0 / (tp + fp + fn + tn) END AS Accuracy,
        CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2.0 * tp / (2 * tp + fp + fn) END AS F1,
        CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp * 1.0 / (tp + fp) END AS Precision,
        CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp * 1.0 / (tp + fn) END AS Recall, a.Roc_auc
      FROM c JOIN a ON c.{groups} = a.{groups})"""


CV_SUMMARY_SQL = """
WITH s AS (SELECT SK_ID_CURR % 5 AS fold, TARGET AS y, 1 - EXT_SOURCE_2 AS score
           FROM (SELECT DISTINCT * FROM application) WHERE EXT_SOURCE_2 IS NOT NULL),""" + _fold_metrics_sql("fold") + """,
l AS (UNPIVOT w ON Accuracy, F1, Precision, Recall, Roc_auc INTO NAME metric VALUE value)
SELECT metric, avg(value) AS mean, stddev_pop(value) AS std FROM l GROUP BY metric
"""

LEADERBOARD_MODELS = {"ext_source_1": "EXT_SOURCE_1", "ext_source_2": "EXT_SOURCE_2", "ext_source_3": "EXT_SOURCE_3"}


def leaderboard(wide: DataFrame, model_col: str = "model") -> DataFrame:
    """Rank models by Roc_auc (descending, ties by name); flag the best and the worst."""
    # One row per model: this window spans the handful of compared models only.
    order = Window.orderBy(F.col("Roc_auc").desc_nulls_last(), F.col(model_col))
    ranked = wide.withColumn("rank", F.row_number().over(order).cast("int"))
    ranked = ranked.withColumn("_last", F.max("rank").over(Window.partitionBy()))
    return ranked.select(
        model_col, "rank", *M.METRIC_NAMES,
        (F.col("rank") == 1).alias("best"), (F.col("rank") == F.col("_last")).alias("worst"),
    )


def model_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Three stand-in scorers ranked by ROC AUC with all five metrics, best and worst flagged."""
    apps = distinct_applicants(spark, root)
    scored = None
    for name, source in LEADERBOARD_MODELS.items():
        part = apps.where(F.col(source).isNotNull()).select(
            F.lit(name).alias("model"), "TARGET", (1 - F.col(source)).alias("score")
        )
        scored = part if scored is None else scored.unionByName(part)
    return leaderboard(M.all_metrics(scored, "TARGET", "score", THRESHOLD, ["model"]))


MODEL_LEADERBOARD_SQL = """
WITH d AS (SELECT DISTINCT * FROM application),
s AS (SELECT 'ext_source_1' AS model, TARGET y, 1 - EXT_SOURCE_1 score FROM d WHERE EXT_SOURCE_1 IS NOT NULL
      UNION ALL SELECT 'ext_source_2', TARGET, 1 - EXT_SOURCE_2 FROM d WHERE EXT_SOURCE_2 IS NOT NULL
      UNION ALL SELECT 'ext_source_3', TARGET, 1 - EXT_SOURCE_3 FROM d WHERE EXT_SOURCE_3 IS NOT NULL),""" + _fold_metrics_sql("model") + """,
k AS (SELECT *, CAST(row_number() OVER (ORDER BY Roc_auc DESC NULLS LAST, model) AS INTEGER) AS rank FROM w)
SELECT model, rank, Accuracy, F1, Precision, Recall, Roc_auc, rank = 1 AS best,
       rank = (SELECT max(rank) FROM k) AS worst FROM k
"""


def misclassified_rows(spark: SparkSession, root: str) -> DataFrame:
    """Scored applicants whose predicted class differs from the actual one, with class names."""
    scored = M.with_prediction(stand_in_scores(spark, root), "score", THRESHOLD)
    names = F.create_map(*[x for k, v in CLASS_NAMES.items() for x in (F.lit(k), F.lit(v))])
    return scored.where(F.col("prediction") != F.col("TARGET")).select(
        ID, "score",
        F.element_at(names, F.col("TARGET").cast("int")).alias("Actual"),
        F.element_at(names, F.col("prediction")).alias("Predicted"),
    )


MISCLASSIFIED_ROWS_SQL = SCORES_SQL + """
SELECT SK_ID_CURR, score, CASE y WHEN 1 THEN 'Default' ELSE 'Repaid' END AS Actual,
       CASE WHEN score >= 0.5 THEN 'Default' ELSE 'Repaid' END AS Predicted
FROM s WHERE CAST(score >= 0.5 AS INTEGER) <> y
"""


def predict_threshold(spark: SparkSession, root: str) -> DataFrame:
    """Hard labels from the stand-in probability at threshold 0.5, inclusive."""
    scored = stand_in_scores(spark, root).withColumnRenamed("score", "probability")
    return M.with_prediction(scored, "probability", THRESHOLD).select(ID, "probability", "prediction")


PREDICT_THRESHOLD_SQL = SCORES_SQL + """
SELECT SK_ID_CURR, score AS probability, CAST(score >= 0.5 AS INTEGER) AS prediction FROM s
"""
