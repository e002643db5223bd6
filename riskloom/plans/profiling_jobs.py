"""Named profiling jobs over the distinct applicant rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import profiling as P
from riskloom.operators.cleaning import clean
from riskloom.operators.statistics import numeric_columns
from riskloom.plans.common import distinct_applicants
from riskloom.plans.model_jobs import _parts
from riskloom.plans.spec import SHIPPED_CLEANING
from riskloom.sources.schemas import SCHEMAS
from riskloom.sources.tables import read_table

ID = "SK_ID_CURR"
LABEL = "TARGET"
CLASS_NAMES = {1: "Default", 0: "Repaid"}


#: History tables, the key that links them to a parent, and the parent's tables.
HISTORY_LINKS = [
    ("bureau", ID, ("application", "application_new")),
    ("previous_application", ID, ("application", "application_new")),
    ("credit_card_balance", ID, ("application", "application_new")),
    ("installments_payments", ID, ("application", "application_new")),
    ("pos_cash_balance", ID, ("application", "application_new")),
    ("bureau_balance", "SK_ID_BUREAU", ("bureau",)),
    ("credit_card_balance", "SK_ID_PREV", ("previous_application",)),
    ("installments_payments", "SK_ID_PREV", ("previous_application",)),
    ("pos_cash_balance", "SK_ID_PREV", ("previous_application",)),
]


def check_history_links(spark: SparkSession, root: str) -> DataFrame:
    """Per link from a history table to its parent: rows without a key or parent, and parents without history.

    Such rows never reach a feature. Rows are counted per key before anything
    is joined, so a key with very many rows costs no more than another.
    """

    def link(child: str, key: str, parents: tuple[str, ...]) -> DataFrame:
        rows = read_table(spark, root, child).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        known = reduce(DataFrame.union, [read_table(spark, root, p).select(key) for p in parents])
        known = known.where(F.col(key).isNotNull()).distinct().withColumn("known", F.lit(True))
        orphan = F.col("known").isNull() & F.col(key).isNotNull()
        count = lambda rows: F.coalesce(F.sum(rows), F.lit(0)).cast("long")
        return rows.join(known, key, "full").agg(
            count("n").alias("n_rows"),
            count(F.when(F.col(key).isNull(), F.col("n"))).alias("null_rows"),
            count(F.when(orphan, F.col("n"))).alias("orphan_rows"),
            count(orphan.cast("int")).alias("orphan_keys"),
            count(F.col("n").isNull().cast("int")).alias("childless_parents"),
        ).select(F.lit(child).alias("child_table"), F.lit(key).alias("key_column"), "*")

    return reduce(DataFrame.union, [link(*x) for x in HISTORY_LINKS])


def describe(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max of every numeric applicant column."""
    apps = distinct_applicants(spark, root)
    return P.describe(apps, numeric_columns(apps))


def approx_describe(spark: SparkSession, root: str) -> DataFrame:
    """As ``describe`` with approximate quartiles of bounded memory, for very large tables."""
    apps = distinct_applicants(spark, root)
    return P.describe(apps, numeric_columns(apps), approx_accuracy=10000)


def missing_profile(spark: SparkSession, root: str) -> DataFrame:
    """The fifteen applicant columns with the largest missing share."""
    return P.missing_profile(distinct_applicants(spark, root), top=15)


def nullity_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of the missing-value indicators of the most incomplete applicant columns."""
    apps = distinct_applicants(spark, root)
    top = [r["column_name"] for r in P.missing_profile(apps, top=15).collect()]
    return P.nullity_correlation(apps, top)


def correlated_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Numeric applicant column pairs with 0.7 < |r| < 1."""
    apps = distinct_applicants(spark, root)
    return P.correlated_pairs(apps, numeric_columns(apps, exclude=(ID, LABEL)), threshold=0.7)


def label_correlation(spark: SparkSession, root: str) -> DataFrame:
    """The ten numeric applicant columns most correlated with default."""
    apps = distinct_applicants(spark, root)
    return P.label_correlation(apps, numeric_columns(apps, exclude=(ID, LABEL)), LABEL, top=10)


def class_balance(spark: SparkSession, root: str) -> DataFrame:
    """Count and share of defaulting and repaying applicants."""
    return P.class_balance(distinct_applicants(spark, root), LABEL, CLASS_NAMES)


def histogram(spark: SparkSession, root: str) -> DataFrame:
    """Fifteen equal-width bins of EXT_SOURCE_2 after trimming below q0.01 and above q0.999."""
    return P.histogram(distinct_applicants(spark, root), "EXT_SOURCE_2", 15, trim=(0.01, 0.999))


def _numeric_sql_columns(kind: str) -> list[str]:
    fields = SCHEMAS["application"].fields
    cols = [f.name for f in fields if f.dataType.typeName() in ("long", "double")]
    if kind == "features":
        cols = [c for c in cols if c not in (ID, LABEL)]
    return cols


DESCRIBE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS count, avg(CAST({c} AS DOUBLE)) AS mean,
       stddev_samp(CAST({c} AS DOUBLE)) AS std, min(CAST({c} AS DOUBLE)) AS min,
       quantile_cont(CAST({c} AS DOUBLE), 0.25) AS q25, quantile_cont(CAST({c} AS DOUBLE), 0.5) AS q50,
       quantile_cont(CAST({c} AS DOUBLE), 0.75) AS q75, max(CAST({c} AS DOUBLE)) AS max
FROM (SELECT DISTINCT * FROM application)"""
    for c in _numeric_sql_columns("all")
)

CLASS_BALANCE_SQL = """
WITH d AS (SELECT DISTINCT * FROM application)
SELECT CASE TARGET WHEN 1 THEN 'Default' WHEN 0 THEN 'Repaid' ELSE CAST(TARGET AS VARCHAR) END AS class,
       count(*) AS n, count(*) * 1.0 / (SELECT count(*) FROM d) AS share
FROM d GROUP BY TARGET
"""

LABEL_CORRELATION_SQL = """
WITH d AS (SELECT DISTINCT * FROM application),
r AS (""" + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name,
       CASE WHEN regr_count(CAST(TARGET AS DOUBLE), CAST({c} AS DOUBLE)) >= 2
             AND regr_sxx(CAST(TARGET AS DOUBLE), CAST({c} AS DOUBLE)) > 0
             AND regr_syy(CAST(TARGET AS DOUBLE), CAST({c} AS DOUBLE)) > 0
            THEN regr_sxy(CAST(TARGET AS DOUBLE), CAST({c} AS DOUBLE))
                 / sqrt(regr_sxx(CAST(TARGET AS DOUBLE), CAST({c} AS DOUBLE))
                        * regr_syy(CAST(TARGET AS DOUBLE), CAST({c} AS DOUBLE))) END AS r
FROM d"""
    for c in _numeric_sql_columns("features")
) + """)
SELECT CAST(row_number() OVER (ORDER BY abs(r) DESC, column_name) AS INTEGER) AS rank, column_name, abs(r) AS abs_r
FROM r WHERE r IS NOT NULL ORDER BY rank LIMIT 10
"""

CORRELATED_PAIRS_SQL = """
WITH d AS (SELECT DISTINCT * FROM application),
r AS (""" + "\nUNION ALL\n".join(
    f"""SELECT '{a}' AS col_a, '{b}' AS col_b,
       CASE WHEN regr_count(CAST({b} AS DOUBLE), CAST({a} AS DOUBLE)) >= 2
             AND regr_sxx(CAST({b} AS DOUBLE), CAST({a} AS DOUBLE)) > 0
             AND regr_syy(CAST({b} AS DOUBLE), CAST({a} AS DOUBLE)) > 0
            THEN regr_sxy(CAST({b} AS DOUBLE), CAST({a} AS DOUBLE))
                 / sqrt(regr_sxx(CAST({b} AS DOUBLE), CAST({a} AS DOUBLE))
                        * regr_syy(CAST({b} AS DOUBLE), CAST({a} AS DOUBLE))) END AS r
FROM d"""
    for i, a in enumerate(sorted(_numeric_sql_columns("features")))
    for b in sorted(_numeric_sql_columns("features"))[i + 1:]
) + """)
SELECT col_a, col_b, r FROM r WHERE abs(r) > 0.7 AND abs(r) < 1
"""

HISTOGRAM_SQL = """
WITH x AS (SELECT EXT_SOURCE_2 AS x FROM (SELECT DISTINCT * FROM application) WHERE EXT_SOURCE_2 IS NOT NULL),
q AS (SELECT quantile_cont(x, 0.01) qlo, quantile_cont(x, 0.999) qhi FROM x),
k AS (SELECT x FROM x, q WHERE x BETWEEN qlo AND qhi),
m AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END hi FROM k),
b AS (SELECT (SELECT count(*) FROM range(1, 15) e(i), m WHERE k.x >= m.lo + e.i * (m.hi - m.lo) / 15) AS bin FROM k),
c AS (SELECT bin, count(*) n FROM b GROUP BY bin)
SELECT CAST(g.i AS INTEGER) AS bin, m.lo + g.i * (m.hi - m.lo) / 15 AS lower,
       m.lo + (g.i + 1) * (m.hi - m.lo) / 15 AS upper, CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM range(0, 15) g(i) CROSS JOIN m LEFT JOIN c ON c.bin = g.i
"""

MISSING_PROFILE_SQL = """
WITH d AS (SELECT DISTINCT * FROM application),
l AS (UNPIVOT (SELECT """ + ", ".join(
    f"count(*) - count({c}) AS {c}" for c in [f.name for f in SCHEMAS["application"].fields]
) + """ FROM d) ON COLUMNS(*) INTO NAME column_name VALUE missing)
SELECT CAST(row_number() OVER (ORDER BY missing DESC, column_name) AS INTEGER) AS rank, column_name,
       CAST(missing AS BIGINT) AS missing, missing * 1.0 / (SELECT count(*) FROM d) AS share
FROM l WHERE missing > 0 ORDER BY rank LIMIT 15
"""


def profile_training_data(spark: SparkSession, root: str) -> DataFrame:
    """Profile of the training split as the profiling view shows it (gaps kept), in long form.

    Rows are (profile, item, statistic, value): describe statistics of every
    numeric column, missing shares, nullity and pairwise correlations, label
    correlations, class balance and the 15-bin histogram of EXT_SOURCE_2.
    """
    train, _ = _parts(spark, root)
    view, _ = clean(train, SHIPPED_CLEANING, impute_missing=False, cast=False)
    view = view.persist()
    numeric = numeric_columns(view, exclude=(ID, LABEL))
    parts = []
    described = P.describe(view, numeric)
    parts.append(described.select(
        F.lit("describe").alias("profile"), F.col("column_name").alias("item"),
        F.expr("stack(8, 'count', CAST(count AS DOUBLE), 'mean', mean, 'std', std, 'min', min, "
               "'q25', q25, 'q50', q50, 'q75', q75, 'max', max) AS (statistic, value)"),
    ))
    missing = P.missing_profile(view, top=15)
    parts.append(missing.select(F.lit("missing").alias("profile"), F.col("column_name").alias("item"),
                                F.lit("share").alias("statistic"), F.col("share").alias("value")))
    top = [r["column_name"] for r in missing.collect()]
    for name, pairs in (("nullity_correlation", P.nullity_correlation(view, top)),
                        ("correlated_pairs", P.correlated_pairs(view, numeric, 0.7))):
        parts.append(pairs.select(F.lit(name).alias("profile"), F.concat_ws("|", "col_a", "col_b").alias("item"),
                                  F.lit("r").alias("statistic"), F.col("r").alias("value")))
    parts.append(P.label_correlation(view, numeric, LABEL, top=10).select(
        F.lit("label_correlation").alias("profile"), F.col("column_name").alias("item"),
        F.lit("abs_r").alias("statistic"), F.col("abs_r").alias("value")))
    parts.append(P.class_balance(view, LABEL, CLASS_NAMES).select(
        F.lit("class_balance").alias("profile"), F.col("class").alias("item"),
        F.lit("share").alias("statistic"), F.col("share").alias("value")))
    parts.append(P.histogram(view, "EXT_SOURCE_2", 15, trim=(0.01, 0.999)).select(
        F.lit("histogram_EXT_SOURCE_2").alias("profile"), F.col("bin").cast("string").alias("item"),
        F.lit("n").alias("statistic"), F.col("n").cast("double").alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
