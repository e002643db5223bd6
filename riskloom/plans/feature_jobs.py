"""Named history-feature jobs: the per-applicant rollups of each history table.

Each job takes ``(spark, root)`` and returns a lazy DataFrame; the ``*_SQL``
constants state the same result as SQL over the tables registered as views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.statistics import approx_quantile, dedup_rows as dedup_rows_op
from riskloom.plans import credit_features as cf
from riskloom.plans.common import distinct_applicants
from riskloom.sources.tables import read_table

ID = "SK_ID_CURR"


def bureau_balance_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per bureau credit: oldest reported month and whether any month reports it closed."""
    return cf.bureau_balance_rollup(read_table(spark, root, "bureau_balance"))


BUREAU_BALANCE_ROLLUP_SQL = """
SELECT SK_ID_BUREAU, min(MONTHS_BALANCE) AS OLDEST_BALANCE_MONTH,
       CAST(max(CASE WHEN STATUS = 'C' THEN 1 ELSE 0 END) AS INTEGER) AS EVER_C
FROM bureau_balance WHERE SK_ID_BUREAU IS NOT NULL GROUP BY 1
"""


def bureau_features(spark: SparkSession, root: str) -> DataFrame:
    """Fifteen per-applicant rollups of credits reported by other lenders."""
    return cf.bureau_features(read_table(spark, root, "bureau"), read_table(spark, root, "bureau_balance"))


BUREAU_FEATURES_SQL = """
WITH bb AS (SELECT SK_ID_BUREAU, min(MONTHS_BALANCE) AS OLDEST_BALANCE_MONTH,
                   max(CASE WHEN STATUS = 'C' THEN 1 ELSE 0 END) AS EVER_C
            FROM bureau_balance GROUP BY 1),
c AS (SELECT b.*, bb.OLDEST_BALANCE_MONTH, bb.EVER_C FROM bureau b LEFT JOIN bb ON b.SK_ID_BUREAU = bb.SK_ID_BUREAU)
SELECT SK_ID_CURR,
  CAST(sum(CASE WHEN CREDIT_ACTIVE = 'Closed' THEN 1 ELSE 0 END) AS BIGINT) AS CREDIT_CLOSED_CNT_SUM,
  CAST(sum(CASE WHEN CREDIT_ACTIVE = 'Active' THEN 1 ELSE 0 END) AS BIGINT) AS CREDIT_ACTIVE_CNT_SUM,
  avg(DAYS_CREDIT) AS DAYS_CREDIT_MEAN,
  avg(DAYS_CREDIT_ENDDATE) AS DAYS_CREDIT_ENDDATE_MEAN,
  avg(DAYS_ENDDATE_FACT) AS DAYS_ENDDATE_FACT_MEAN,
  avg(AMT_CREDIT_SUM) AS AMT_CREDIT_SUM_MEAN,
  avg(AMT_CREDIT_SUM_DEBT) AS AMT_CREDIT_SUM_DEBT_MEAN,
  stddev_samp(AMT_CREDIT_SUM_DEBT) AS AMT_CREDIT_SUM_DEBT_STD,
  avg(AMT_CREDIT_SUM_LIMIT) AS AMT_CREDIT_SUM_LIMIT_MEAN,
  CAST(sum(CASE WHEN CREDIT_TYPE = 'Consumer credit' THEN 1 ELSE 0 END) AS BIGINT) AS CREDIT_TYPE_CONSUMER_SUM,
  CAST(sum(CASE WHEN CREDIT_TYPE = 'Consumer credit' THEN 0 ELSE 1 END) AS BIGINT) AS CREDIT_TYPE_NOT_CONSUMER_SUM,
  min(DAYS_CREDIT_UPDATE) AS DAYS_CREDIT_UPDATE_MIN,
  max(CREDIT_DAY_OVERDUE) AS CREDIT_DAY_OVERDUE_MAX,
  min(OLDEST_BALANCE_MONTH) AS OLDEST_BALANCE_MONTH_MIN,
  avg(EVER_C) AS EVER_C_MEAN
FROM c WHERE SK_ID_CURR IS NOT NULL GROUP BY 1
"""


def previous_application_features(spark: SparkSession, root: str) -> DataFrame:
    """Thirteen per-applicant rollups of earlier applications."""
    return cf.previous_application_features(read_table(spark, root, "previous_application"))


PREVIOUS_APPLICATION_FEATURES_SQL = """
WITH cap AS (SELECT quantile_cont(AMT_DOWN_PAYMENT, 0.9) AS c FROM previous_application),
p AS (
  SELECT SK_ID_CURR, NAME_GOODS_CATEGORY,
    CASE WHEN AMT_DOWN_PAYMENT > cap.c THEN cap.c ELSE AMT_DOWN_PAYMENT END AS AMT_DOWN_PAYMENT,
    CASE NAME_YIELD_GROUP WHEN 'XNA' THEN 0 WHEN 'low_action' THEN 1 WHEN 'low_normal' THEN 2
                          WHEN 'middle' THEN 3 WHEN 'high' THEN 4 END AS YIELD_SCORE,
    CASE WHEN AMT_APPLICATION IS NULL OR AMT_CREDIT IS NULL OR AMT_CREDIT = 0 THEN 1.0
         ELSE AMT_APPLICATION / AMT_CREDIT END AS APPLICATION_RATIO,
    CASE WHEN NAME_CONTRACT_STATUS = 'Approved' THEN 1 ELSE 0 END AS A,
    CASE WHEN NAME_CONTRACT_STATUS = 'Refused' THEN 1 ELSE 0 END AS R,
    CASE WHEN NAME_CONTRACT_STATUS = 'Canceled' THEN 1 ELSE 0 END AS C,
    NFLAG_INSURED_ON_APPROVAL, AMT_APPLICATION, RATE_DOWN_PAYMENT, CNT_PAYMENT, DAYS_FIRST_DUE
  FROM previous_application, cap WHERE SK_ID_CURR IS NOT NULL),
g AS (SELECT SK_ID_CURR, NAME_GOODS_CATEGORY, count(*) AS n FROM p
      WHERE NAME_GOODS_CATEGORY IS NOT NULL GROUP BY 1, 2),
top AS (SELECT SK_ID_CURR, arg_min(NAME_GOODS_CATEGORY, (-n, NAME_GOODS_CATEGORY COLLATE "C")) AS TOP_GOODS_CATEGORY
        FROM g GROUP BY 1),
r AS (
  SELECT SK_ID_CURR,
    avg(AMT_DOWN_PAYMENT) AS AMT_DOWN_PAYMENT_MEAN,
    CAST(sum(A) AS BIGINT) AS CNT_CONTSTATUS_APPROVED_SUM,
    CAST(sum(R) AS BIGINT) AS CNT_CONTSTATUS_REFUSED_SUM,
    CAST(sum(C) AS BIGINT) AS CNT_CONTSTATUS_CANCELED_SUM,
    avg(YIELD_SCORE) AS YIELD_SCORE_MEAN,
    avg(NFLAG_INSURED_ON_APPROVAL) AS NFLAG_INSURED_ON_APPROVAL_MEAN,
    avg(AMT_APPLICATION) AS AMT_APPLICATION_MEAN,
    avg(APPLICATION_RATIO) AS APPLICATION_RATIO_MEAN,
    avg(RATE_DOWN_PAYMENT) AS RATE_DOWN_PAYMENT_MEAN,
    avg(CNT_PAYMENT) AS CNT_PAYMENT_MEAN,
    stddev_samp(CNT_PAYMENT) AS CNT_PAYMENT_STD,
    avg(DAYS_FIRST_DUE) AS DAYS_FIRST_DUE_MEAN
  FROM p GROUP BY 1)
SELECT r.*, top.TOP_GOODS_CATEGORY FROM r LEFT JOIN top ON r.SK_ID_CURR = top.SK_ID_CURR
"""


def credit_card_features(spark: SparkSession, root: str) -> DataFrame:
    """Per applicant: mean limit, balance and balance-to-limit ratio; most matured instalments."""
    return cf.credit_card_features(read_table(spark, root, "credit_card_balance"))


CREDIT_CARD_FEATURES_SQL = """
SELECT SK_ID_CURR,
  avg(AMT_CREDIT_LIMIT_ACTUAL) AS AMT_CREDIT_LIMIT_ACTUAL_MEAN,
  avg(AMT_BALANCE) AS AMT_BALANCE_MEAN,
  max(CNT_INSTALMENT_MATURE_CUM) AS CNT_INSTALMENT_MATURE_CUM_MAX,
  avg(CASE WHEN AMT_CREDIT_LIMIT_ACTUAL = 0 THEN NULL ELSE AMT_BALANCE / AMT_CREDIT_LIMIT_ACTUAL END)
    AS BALANCE_LIMIT_RATIO_MEAN
FROM credit_card_balance WHERE SK_ID_CURR IS NOT NULL GROUP BY 1
"""


def installment_features(spark: SparkSession, root: str) -> DataFrame:
    """Per applicant: payment shortfall and lateness statistics and the total paid."""
    return cf.installment_features(read_table(spark, root, "installments_payments"))


INSTALLMENT_FEATURES_SQL = """
SELECT SK_ID_CURR,
  avg(AMT_PAYMENT - AMT_INSTALMENT) AS PAYMENT_DIFF_MEAN,
  stddev_samp(AMT_PAYMENT - AMT_INSTALMENT) AS PAYMENT_DIFF_STD,
  avg(DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT) AS LATE_DAYS_MEAN,
  max(DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT) AS LATE_DAYS_MAX,
  coalesce(sum(AMT_PAYMENT), 0.0) AS AMT_PAYMENT_SUM
FROM installments_payments WHERE SK_ID_CURR IS NOT NULL GROUP BY 1
"""


def pos_cash_features(spark: SparkSession, root: str) -> DataFrame:
    """Per applicant: days-past-due statistics and span and count of monthly records."""
    return cf.pos_cash_features(read_table(spark, root, "pos_cash_balance"))


POS_CASH_FEATURES_SQL = """
SELECT SK_ID_CURR, avg(SK_DPD) AS SK_DPD_MEAN, max(SK_DPD_DEF) AS SK_DPD_DEF_MAX,
  min(MONTHS_BALANCE) AS MONTHS_BALANCE_MIN, max(MONTHS_BALANCE) AS MONTHS_BALANCE_MAX,
  count(MONTHS_BALANCE) AS MONTHS_BALANCE_COUNT
FROM pos_cash_balance WHERE SK_ID_CURR IS NOT NULL GROUP BY 1
"""


def synthetic_features(spark: SparkSession, root: str) -> DataFrame:
    """Per application row: marriage flag and four derived loan amounts."""
    apps = read_table(spark, root, "application").select(
        ID, "NAME_FAMILY_STATUS", "AMT_CREDIT", "AMT_GOODS_PRICE", "AMT_ANNUITY"
    )
    prev = cf.previous_application_features(read_table(spark, root, "previous_application")).select(
        ID, "CNT_PAYMENT_MEAN", "YIELD_SCORE_MEAN"
    )
    rows = cf.with_synthetic_columns(apps.join(prev, ID, "left"))
    return rows.select(ID, *cf.SYNTHETIC_COLUMNS)


SYNTHETIC_FEATURES_SQL = """
WITH p AS (
  SELECT SK_ID_CURR, avg(CNT_PAYMENT) AS CNT_PAYMENT_MEAN,
    avg(CASE NAME_YIELD_GROUP WHEN 'XNA' THEN 0 WHEN 'low_action' THEN 1 WHEN 'low_normal' THEN 2
                              WHEN 'middle' THEN 3 WHEN 'high' THEN 4 END) AS YIELD_SCORE_MEAN
  FROM previous_application GROUP BY 1)
SELECT a.SK_ID_CURR,
  coalesce(a.NAME_FAMILY_STATUS = 'Married', false) AS NAME_FAMILY_STATUS_Married,
  CASE WHEN a.AMT_GOODS_PRICE = 0 THEN NULL ELSE a.AMT_CREDIT / a.AMT_GOODS_PRICE END AS OVERFINANCE_AMOUNT,
  CASE WHEN a.AMT_ANNUITY = 0 THEN NULL ELSE a.AMT_CREDIT / a.AMT_ANNUITY END AS EXPECTED_TERM,
  a.AMT_ANNUITY * p.CNT_PAYMENT_MEAN AS EST_TOTAL_REPAID,
  p.YIELD_SCORE_MEAN * a.AMT_CREDIT AS PROFIT_AMOUNT
FROM application a LEFT JOIN p ON a.SK_ID_CURR = p.SK_ID_CURR
"""


def income_per_year_employed(spark: SparkSession, root: str) -> DataFrame:
    """Per application row: income over the table-wide exact median employment length in years."""
    apps = read_table(spark, root, "application").select(ID, "AMT_INCOME_TOTAL", "DAYS_EMPLOYED")
    return cf.with_income_per_year_employed(apps).select(ID, "INCOME_PER_YEAR_EMPLOYED")


INCOME_PER_YEAR_EMPLOYED_SQL = """
WITH m AS (SELECT quantile_cont(abs(DAYS_EMPLOYED), 0.5) AS m FROM application
           WHERE DAYS_EMPLOYED IS NOT NULL AND DAYS_EMPLOYED <> 365243)
SELECT SK_ID_CURR, CASE WHEN m.m IS NULL OR m.m = 0 THEN NULL ELSE AMT_INCOME_TOTAL / (m.m / 365.0) END
  AS INCOME_PER_YEAR_EMPLOYED
FROM application, m
"""


def approx_income_per_year_employed(spark: SparkSession, root: str) -> DataFrame:
    """As ``income_per_year_employed`` with an approximate median of bounded memory."""
    apps = read_table(spark, root, "application").select(ID, "AMT_INCOME_TOTAL", "DAYS_EMPLOYED")
    days = apps.where(
        F.col("DAYS_EMPLOYED").isNotNull() & (F.col("DAYS_EMPLOYED") != cf.EMPLOYED_SENTINEL)
    ).select(F.abs("DAYS_EMPLOYED").alias("_abs_days"))
    median = approx_quantile(days, "_abs_days", 0.5, "_m")
    return cf.with_income_per_year_employed(apps, median).select(ID, "INCOME_PER_YEAR_EMPLOYED")


def dedup_rows(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct application row once; the removed-copy count is in ``dedup_report``."""
    rows, _ = dedup_rows_op(read_table(spark, root, "application"))
    return rows


def dedup_report(spark: SparkSession, root: str) -> DataFrame:
    """How many exact copies ``dedup_rows`` removes: input rows, output rows and their difference."""
    _, report = dedup_rows_op(read_table(spark, root, "application"))
    return report


DEDUP_ROWS_SQL = "SELECT DISTINCT * FROM application"
DEDUP_REPORT_SQL = """
SELECT CAST((SELECT count(*) FROM application) - (SELECT count(*) FROM (SELECT DISTINCT * FROM application))
            AS BIGINT) AS removed,
       (SELECT count(*) FROM application) AS input_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM application)) AS output_rows
"""


def applicant_features(spark: SparkSession, root: str) -> DataFrame:
    """The wide applicant row: every application row with all 48 history and derived columns."""
    return cf.load_applicant_features(spark, root)


def distinct_applicant_features(spark: SparkSession, root: str) -> DataFrame:
    """Wide applicant rows built from the distinct application rows."""
    apps = distinct_applicants(spark, root)
    t = {n: read_table(spark, root, n) for n in (
        "bureau", "bureau_balance", "previous_application", "credit_card_balance",
        "installments_payments", "pos_cash_balance")}
    return cf.applicant_features(
        apps, t["bureau"], t["bureau_balance"], t["previous_application"], t["credit_card_balance"],
        t["installments_payments"], t["pos_cash_balance"],
    )
