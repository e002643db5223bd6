"""Checks and reconciliations of the raw history tables, before any feature is built."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskloom.session import work_path
from riskloom.sources.tables import CREDIT_TABLES, read_table, table_path

#: The texts that coded columns may hold.
KNOWN_CODES = {
    "application": {"CODE_GENDER": ["F", "M", "XNA"], "FLAG_OWN_CAR": ["Y", "N"]},
    "application_new": {"CODE_GENDER": ["F", "M", "XNA"], "FLAG_OWN_CAR": ["Y", "N"]},
    "previous_application": {"NAME_YIELD_GROUP": ["XNA", "low_action", "low_normal", "middle", "high"]},
}
#: Days and months counted from the application, which history can't lie after.
PAST_TIMES = {
    "bureau": ["DAYS_CREDIT", "DAYS_ENDDATE_FACT", "DAYS_CREDIT_UPDATE"],
    "previous_application": ["DAYS_DECISION"],
    "installments_payments": ["DAYS_ENTRY_PAYMENT"],
    "bureau_balance": ["MONTHS_BALANCE"],
    "credit_card_balance": ["MONTHS_BALANCE"],
    "pos_cash_balance": ["MONTHS_BALANCE"],
}
INSTALMENT = [
    "SK_ID_CURR", "SK_ID_PREV", "NUM_INSTALMENT_VERSION", "NUM_INSTALMENT_NUMBER", "DAYS_INSTALMENT", "AMT_INSTALMENT",
]


def _mark_conflicts(balances: DataFrame, pairs_path: str) -> DataFrame:
    """``balances`` with ``_conflict``, true where the same credit and month also occur with another status.

    The contradictory months are stored, so that Spark knows their size and
    broadcasts them if they are few.
    """
    month = ["SK_ID_BUREAU", "MONTHS_BALANCE"]
    differing = balances.groupBy(*month).agg(F.min("STATUS").alias("low"), F.max("STATUS").alias("high")).where("low <> high")
    differing.select(*month, F.lit(True).alias("_conflict")).write.parquet(pairs_path)
    return balances.join(balances.sparkSession.read.parquet(pairs_path), month, "left").select(*balances.columns, "_conflict")


def screen_table(table: DataFrame, name: str, output: str) -> DataFrame:
    """Write the clean rows of a raw table to ``{output}/clean`` and the others to ``{output}/quarantine``; count them.

    Quarantined rows are unchanged but for ``problems``, a list of (column_name,
    problem). Missing values are no problem. The result has one row per checked
    column: ``table_name``, ``column_name``, ``problem``, ``n_rows``, ``n_bad``.
    """
    spark, columns = table.sparkSession, table.columns
    checks: list[tuple[str, str, Column]] = []
    checks += [(c, "unknown_code", ~F.col(c).isin(known)) for c, known in KNOWN_CODES.get(name, {}).items()]
    checks += [(c, "after_application", F.col(c) > 0) for c in PAST_TIMES.get(name, [])]
    if name == "bureau_balance":
        table = _mark_conflicts(table, f"{output}/conflicts/{name}.parquet")
        checks.append(("STATUS", "conflict", F.col("_conflict") & F.col("STATUS").isNotNull()))

    found = [F.when(bad, F.struct(F.lit(c).alias("column_name"), F.lit(p).alias("problem"))) for c, p, bad in checks]
    flagged = table.select(*columns, F.array_compact(F.array(*found)).alias("problems"))
    flagged.where(F.size("problems") == 0).select(*columns).write.parquet(table_path(f"{output}/clean", name))
    flagged.where(F.size("problems") > 0).write.parquet(table_path(f"{output}/quarantine", name))

    clean, bad = (read_table(spark, f"{output}/{part}", name) for part in ("clean", "quarantine"))
    counts = bad.select(F.explode("problems").alias("p")).groupBy("p.column_name", "p.problem").agg(F.count("*").alias("n"))
    checked = spark.createDataFrame([(name, c, p) for c, p, _ in checks], "table_name string, column_name string, problem string")
    n_rows = clean.count() + bad.count()
    return checked.join(counts, ["column_name", "problem"], "left").select(
        "table_name", "column_name", "problem", F.lit(n_rows).cast("long").alias("n_rows"), F.coalesce("n", F.lit(0)).alias("n_bad")
    )


def screen_raw_tables(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Set aside raw rows that features would misread: unknown codes, events after the application, contradictory statuses.

    ``{output}/clean`` then serves as the tables folder of every other job.
    Without ``output``, a new folder below the shared work folder is used.
    """
    output = output or work_path(spark, "screened", uuid.uuid4().hex)
    return reduce(DataFrame.unionByName, [screen_table(read_table(spark, root, t), t, output) for t in CREDIT_TABLES])


SCREEN_RAW_TABLES_SQL = """
WITH months AS (SELECT SK_ID_BUREAU, MONTHS_BALANCE FROM bureau_balance GROUP BY ALL HAVING count(DISTINCT STATUS) > 1)
SELECT 'application' AS table_name, 'CODE_GENDER' AS column_name, 'unknown_code' AS problem, count(*) AS n_rows,
       count(*) FILTER (CODE_GENDER NOT IN ('F', 'M', 'XNA')) AS n_bad FROM application
UNION ALL SELECT 'application', 'FLAG_OWN_CAR', 'unknown_code', count(*), count(*) FILTER (FLAG_OWN_CAR NOT IN ('Y', 'N')) FROM application
UNION ALL SELECT 'application_new', 'CODE_GENDER', 'unknown_code', count(*), count(*) FILTER (CODE_GENDER NOT IN ('F', 'M', 'XNA')) FROM application_new
UNION ALL SELECT 'application_new', 'FLAG_OWN_CAR', 'unknown_code', count(*), count(*) FILTER (FLAG_OWN_CAR NOT IN ('Y', 'N')) FROM application_new
UNION ALL SELECT 'previous_application', 'NAME_YIELD_GROUP', 'unknown_code', count(*),
       count(*) FILTER (NAME_YIELD_GROUP NOT IN ('XNA', 'low_action', 'low_normal', 'middle', 'high')) FROM previous_application
UNION ALL SELECT 'previous_application', 'DAYS_DECISION', 'after_application', count(*), count(*) FILTER (DAYS_DECISION > 0) FROM previous_application
UNION ALL SELECT 'bureau', 'DAYS_CREDIT', 'after_application', count(*), count(*) FILTER (DAYS_CREDIT > 0) FROM bureau
UNION ALL SELECT 'bureau', 'DAYS_ENDDATE_FACT', 'after_application', count(*), count(*) FILTER (DAYS_ENDDATE_FACT > 0) FROM bureau
UNION ALL SELECT 'bureau', 'DAYS_CREDIT_UPDATE', 'after_application', count(*), count(*) FILTER (DAYS_CREDIT_UPDATE > 0) FROM bureau
UNION ALL SELECT 'installments_payments', 'DAYS_ENTRY_PAYMENT', 'after_application', count(*), count(*) FILTER (DAYS_ENTRY_PAYMENT > 0) FROM installments_payments
UNION ALL SELECT 'bureau_balance', 'MONTHS_BALANCE', 'after_application', count(*), count(*) FILTER (MONTHS_BALANCE > 0) FROM bureau_balance
UNION ALL SELECT 'credit_card_balance', 'MONTHS_BALANCE', 'after_application', count(*), count(*) FILTER (MONTHS_BALANCE > 0) FROM credit_card_balance
UNION ALL SELECT 'pos_cash_balance', 'MONTHS_BALANCE', 'after_application', count(*), count(*) FILTER (MONTHS_BALANCE > 0) FROM pos_cash_balance
UNION ALL SELECT 'bureau_balance', 'STATUS', 'conflict', count(*),
       count(*) FILTER (STATUS IS NOT NULL AND (SK_ID_BUREAU, MONTHS_BALANCE) IN (SELECT (SK_ID_BUREAU, MONTHS_BALANCE) FROM months)) FROM bureau_balance
"""


def settle_instalments(payments: DataFrame) -> DataFrame:
    """One row per instalment: its payments, what is still open, and when and how late it was fully paid.

    Exact copies of a payment count once. Amounts are added up as decimals with
    three places, so the order of rows never matters. An instalment is settled
    on the first day on which the payments so far reach the amount due.
    Payments without a day count as paid but settle nothing.
    """
    amount = lambda name: F.col(name).cast("decimal(18,3)")
    days = (
        payments.select(*INSTALMENT, "DAYS_ENTRY_PAYMENT", "AMT_PAYMENT")
        .distinct()
        .groupBy(*INSTALMENT, "DAYS_ENTRY_PAYMENT")
        .agg(F.count("AMT_PAYMENT").alias("n"), F.sum(amount("AMT_PAYMENT")).alias("sum"))
    )
    # Days come before the window, so it holds one row per instalment and day, however many payments there are.
    so_far = F.sum("sum").over(Window.partitionBy(*INSTALMENT).orderBy(F.col("DAYS_ENTRY_PAYMENT").asc_nulls_last()))
    settled = (F.col("n") > 0) & (F.col("so_far") >= amount("AMT_INSTALMENT"))
    totals = (
        days.withColumn("so_far", so_far)
        .groupBy(*INSTALMENT)
        .agg(
            F.sum("n").alias("n_payments"),
            F.coalesce(F.sum("sum"), F.lit(0)).alias("paid"),
            F.min(F.when(settled, F.col("DAYS_ENTRY_PAYMENT"))).alias("settled_day"),
        )
    )
    still = amount("AMT_INSTALMENT") - F.col("paid")
    return totals.select(
        *INSTALMENT,
        "n_payments",
        F.col("paid").cast("double").alias("paid"),
        F.when(still < 0, 0.0).otherwise(still.cast("double")).alias("open_amount"),
        "settled_day",
        (F.col("settled_day") - F.col("DAYS_INSTALMENT")).alias("late_days"),
    )


def reconcile_instalments(spark: SparkSession, root: str) -> DataFrame:
    """For every instalment due: partial payments added up, the open amount, and how late it was fully paid."""
    return settle_instalments(read_table(spark, root, "installments_payments"))


RECONCILE_INSTALMENTS_SQL = """
WITH payments AS (
  SELECT DISTINCT SK_ID_CURR, SK_ID_PREV, NUM_INSTALMENT_VERSION, NUM_INSTALMENT_NUMBER, DAYS_INSTALMENT, AMT_INSTALMENT,
         DAYS_ENTRY_PAYMENT, AMT_PAYMENT FROM installments_payments),
running AS (
  SELECT *, sum(CAST(AMT_PAYMENT AS DECIMAL(18, 3))) OVER (
    PARTITION BY SK_ID_CURR, SK_ID_PREV, NUM_INSTALMENT_VERSION, NUM_INSTALMENT_NUMBER, DAYS_INSTALMENT, AMT_INSTALMENT
    ORDER BY DAYS_ENTRY_PAYMENT NULLS LAST) AS so_far
  FROM payments),
totals AS (
  SELECT SK_ID_CURR, SK_ID_PREV, NUM_INSTALMENT_VERSION, NUM_INSTALMENT_NUMBER, DAYS_INSTALMENT, AMT_INSTALMENT,
         count(AMT_PAYMENT) AS n_payments, coalesce(sum(CAST(AMT_PAYMENT AS DECIMAL(18, 3))), 0) AS paid,
         min(DAYS_ENTRY_PAYMENT) FILTER (AMT_PAYMENT IS NOT NULL AND so_far >= CAST(AMT_INSTALMENT AS DECIMAL(18, 3))) AS settled_day
  FROM running GROUP BY ALL)
SELECT SK_ID_CURR, SK_ID_PREV, NUM_INSTALMENT_VERSION, NUM_INSTALMENT_NUMBER, DAYS_INSTALMENT, AMT_INSTALMENT, n_payments,
       CAST(paid AS DOUBLE) AS paid,
       CASE WHEN paid > CAST(AMT_INSTALMENT AS DECIMAL(18, 3)) THEN 0 ELSE CAST(CAST(AMT_INSTALMENT AS DECIMAL(18, 3)) - paid AS DOUBLE) END AS open_amount,
       settled_day, settled_day - DAYS_INSTALMENT AS late_days
FROM totals
"""
