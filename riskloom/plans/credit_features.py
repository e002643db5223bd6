"""Credit-history feature tables: six history tables rolled up to one row per applicant.

Each child table is aggregated by its key before any join, so every join is
one-to-one on ``SK_ID_CURR`` and the applicant table keeps its row count. The
whole-table statistics (the down-payment cap and the employment-length median)
are one-row aggregates used as scalar subqueries: Spark computes each once and
substitutes the value, with no join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.expressions import category_flag, lookup, safe_ratio
from riskloom.operators.rollup import entity_rollup, group_contains, top_category
from riskloom.operators.statistics import exact_quantile
from riskloom.sources.tables import read_table

ID = "SK_ID_CURR"
EMPLOYED_SENTINEL = 365243

# Yield group to score: XNA 0, low_action 1, low_normal 2, middle 3, high 4.
YIELD_SCORES = {"XNA": 0, "low_action": 1, "low_normal": 2, "middle": 3, "high": 4}


def bureau_balance_rollup(bureau_balance: DataFrame) -> DataFrame:
    """Per bureau credit: the oldest reported month and whether any month says closed ('C')."""
    return (
        bureau_balance.where(F.col("SK_ID_BUREAU").isNotNull())
        .groupBy("SK_ID_BUREAU")
        .agg(
            F.min("MONTHS_BALANCE").alias("OLDEST_BALANCE_MONTH"),
            group_contains("STATUS", "C").alias("EVER_C"),
        )
    )


BUREAU_COLUMNS = [
    ID, "CREDIT_CLOSED_CNT_SUM", "CREDIT_ACTIVE_CNT_SUM", "DAYS_CREDIT_MEAN",
    "DAYS_CREDIT_ENDDATE_MEAN", "DAYS_ENDDATE_FACT_MEAN", "AMT_CREDIT_SUM_MEAN",
    "AMT_CREDIT_SUM_DEBT_MEAN", "AMT_CREDIT_SUM_DEBT_STD", "AMT_CREDIT_SUM_LIMIT_MEAN",
    "CREDIT_TYPE_CONSUMER_SUM", "CREDIT_TYPE_NOT_CONSUMER_SUM", "DAYS_CREDIT_UPDATE_MIN",
    "CREDIT_DAY_OVERDUE_MAX", "OLDEST_BALANCE_MONTH_MIN", "EVER_C_MEAN",
]


def bureau_features(bureau: DataFrame, bureau_balance: DataFrame) -> DataFrame:
    """Fifteen per-applicant rollups of credits reported by other lenders."""
    credits = bureau.join(bureau_balance_rollup(bureau_balance), "SK_ID_BUREAU", "left").select(
        ID,
        category_flag("CREDIT_ACTIVE", "Closed").alias("CREDIT_CLOSED_CNT"),
        category_flag("CREDIT_ACTIVE", "Active").alias("CREDIT_ACTIVE_CNT"),
        category_flag("CREDIT_TYPE", "Consumer credit").alias("CREDIT_TYPE_CONSUMER"),
        category_flag("CREDIT_TYPE", "Consumer credit", negate=True).alias("CREDIT_TYPE_NOT_CONSUMER"),
        "DAYS_CREDIT", "DAYS_CREDIT_ENDDATE", "DAYS_ENDDATE_FACT", "AMT_CREDIT_SUM",
        "AMT_CREDIT_SUM_DEBT", "AMT_CREDIT_SUM_LIMIT", "DAYS_CREDIT_UPDATE",
        "CREDIT_DAY_OVERDUE", "OLDEST_BALANCE_MONTH", "EVER_C",
    )
    rolled = entity_rollup(
        credits,
        ID,
        {
            "CREDIT_CLOSED_CNT": ["sum"],
            "CREDIT_ACTIVE_CNT": ["sum"],
            "DAYS_CREDIT": ["mean"],
            "DAYS_CREDIT_ENDDATE": ["mean"],
            "DAYS_ENDDATE_FACT": ["mean"],
            "AMT_CREDIT_SUM": ["mean"],
            "AMT_CREDIT_SUM_DEBT": ["mean", "std"],
            "AMT_CREDIT_SUM_LIMIT": ["mean"],
            "CREDIT_TYPE_CONSUMER": ["sum"],
            "CREDIT_TYPE_NOT_CONSUMER": ["sum"],
            "DAYS_CREDIT_UPDATE": ["min"],
            "CREDIT_DAY_OVERDUE": ["max"],
            "OLDEST_BALANCE_MONTH": ["min"],
            "EVER_C": ["mean"],
        },
    )
    return rolled.select(*BUREAU_COLUMNS)


PREVIOUS_COLUMNS = [
    ID, "AMT_DOWN_PAYMENT_MEAN", "CNT_CONTSTATUS_APPROVED_SUM", "CNT_CONTSTATUS_REFUSED_SUM",
    "CNT_CONTSTATUS_CANCELED_SUM", "YIELD_SCORE_MEAN", "NFLAG_INSURED_ON_APPROVAL_MEAN",
    "AMT_APPLICATION_MEAN", "APPLICATION_RATIO_MEAN", "RATE_DOWN_PAYMENT_MEAN",
    "CNT_PAYMENT_MEAN", "CNT_PAYMENT_STD", "DAYS_FIRST_DUE_MEAN", "TOP_GOODS_CATEGORY",
]


def previous_application_features(previous: DataFrame, down_payment_cap: float | None = None) -> DataFrame:
    """Thirteen per-applicant rollups of earlier applications.

    The down payment is capped at the table's exact 90th percentile, unless a
    frozen ``down_payment_cap`` is given.
    """
    if down_payment_cap is None:
        cap = exact_quantile(previous, "AMT_DOWN_PAYMENT", 0.9, "_cap").scalar()
    else:
        cap = F.lit(float(down_payment_cap))
    rows = previous.withColumn("_cap", cap)
    down = F.col("AMT_DOWN_PAYMENT")
    rows = rows.select(
        ID,
        "NAME_GOODS_CATEGORY",
        F.when(down > F.col("_cap"), F.col("_cap")).otherwise(down).alias("AMT_DOWN_PAYMENT"),
        lookup("NAME_YIELD_GROUP", YIELD_SCORES).alias("YIELD_SCORE"),
        safe_ratio("AMT_APPLICATION", "AMT_CREDIT", default=1).alias("APPLICATION_RATIO"),
        category_flag("NAME_CONTRACT_STATUS", "Approved").alias("CNT_CONTSTATUS_APPROVED"),
        category_flag("NAME_CONTRACT_STATUS", "Refused").alias("CNT_CONTSTATUS_REFUSED"),
        category_flag("NAME_CONTRACT_STATUS", "Canceled").alias("CNT_CONTSTATUS_CANCELED"),
        "NFLAG_INSURED_ON_APPROVAL", "AMT_APPLICATION", "RATE_DOWN_PAYMENT", "CNT_PAYMENT",
        "DAYS_FIRST_DUE",
    )
    rolled = entity_rollup(
        rows,
        ID,
        {
            "AMT_DOWN_PAYMENT": ["mean"],
            "CNT_CONTSTATUS_APPROVED": ["sum"],
            "CNT_CONTSTATUS_REFUSED": ["sum"],
            "CNT_CONTSTATUS_CANCELED": ["sum"],
            "YIELD_SCORE": ["mean"],
            "NFLAG_INSURED_ON_APPROVAL": ["mean"],
            "AMT_APPLICATION": ["mean"],
            "APPLICATION_RATIO": ["mean"],
            "RATE_DOWN_PAYMENT": ["mean"],
            "CNT_PAYMENT": ["mean", "std"],
            "DAYS_FIRST_DUE": ["mean"],
        },
    )
    top = top_category(rows, ID, "NAME_GOODS_CATEGORY", "TOP_GOODS_CATEGORY")
    return rolled.join(top, ID, "left").select(*PREVIOUS_COLUMNS)


CREDIT_CARD_COLUMNS = [
    ID, "AMT_CREDIT_LIMIT_ACTUAL_MEAN", "AMT_BALANCE_MEAN", "CNT_INSTALMENT_MATURE_CUM_MAX",
    "BALANCE_LIMIT_RATIO_MEAN",
]


def credit_card_features(credit_card: DataFrame) -> DataFrame:
    """Per applicant: mean limit, balance and balance-to-limit ratio, most matured instalments."""
    rows = credit_card.select(
        ID,
        "AMT_CREDIT_LIMIT_ACTUAL",
        "AMT_BALANCE",
        "CNT_INSTALMENT_MATURE_CUM",
        safe_ratio("AMT_BALANCE", "AMT_CREDIT_LIMIT_ACTUAL").alias("BALANCE_LIMIT_RATIO"),
    )
    rolled = entity_rollup(
        rows,
        ID,
        {
            "AMT_CREDIT_LIMIT_ACTUAL": ["mean"],
            "AMT_BALANCE": ["mean"],
            "CNT_INSTALMENT_MATURE_CUM": ["max"],
            "BALANCE_LIMIT_RATIO": ["mean"],
        },
    )
    return rolled.select(*CREDIT_CARD_COLUMNS)


INSTALLMENT_COLUMNS = [
    ID, "PAYMENT_DIFF_MEAN", "PAYMENT_DIFF_STD", "LATE_DAYS_MEAN", "LATE_DAYS_MAX", "AMT_PAYMENT_SUM",
]


def installment_rows(installments: DataFrame) -> DataFrame:
    """Per payment: shortfall (paid minus due) and lateness (paid day minus due day)."""
    return installments.select(
        ID,
        "AMT_PAYMENT",
        (F.col("AMT_PAYMENT") - F.col("AMT_INSTALMENT")).alias("PAYMENT_DIFF"),
        (F.col("DAYS_ENTRY_PAYMENT") - F.col("DAYS_INSTALMENT")).alias("LATE_DAYS"),
    )


INSTALLMENT_ROLLUP = {
    "PAYMENT_DIFF": ["mean", "std"],
    "LATE_DAYS": ["mean", "max"],
    "AMT_PAYMENT": ["sum"],
}


def installment_features(installments: DataFrame) -> DataFrame:
    """Per applicant: payment shortfall and lateness statistics and the total paid."""
    rolled = entity_rollup(installment_rows(installments), ID, INSTALLMENT_ROLLUP)
    return rolled.select(*INSTALLMENT_COLUMNS)


POS_CASH_COLUMNS = [
    ID, "SK_DPD_MEAN", "SK_DPD_DEF_MAX", "MONTHS_BALANCE_MIN", "MONTHS_BALANCE_MAX",
    "MONTHS_BALANCE_COUNT",
]


def pos_cash_features(pos_cash: DataFrame) -> DataFrame:
    """Per applicant: days-past-due statistics and the span and count of monthly records."""
    rolled = entity_rollup(
        pos_cash,
        ID,
        {"SK_DPD": ["mean"], "SK_DPD_DEF": ["max"], "MONTHS_BALANCE": ["min", "max", "count"]},
    )
    return rolled.select(*POS_CASH_COLUMNS)


SYNTHETIC_COLUMNS = [
    "NAME_FAMILY_STATUS_Married", "OVERFINANCE_AMOUNT", "EXPECTED_TERM", "EST_TOTAL_REPAID",
    "PROFIT_AMOUNT",
]


def with_synthetic_columns(df: DataFrame) -> DataFrame:
    """Marriage flag and four derived loan amounts; a null operand or zero divisor gives null."""
    return df.withColumns(
        {
            "NAME_FAMILY_STATUS_Married": F.col("NAME_FAMILY_STATUS").eqNullSafe("Married"),
            "OVERFINANCE_AMOUNT": safe_ratio("AMT_CREDIT", "AMT_GOODS_PRICE"),
            "EXPECTED_TERM": safe_ratio("AMT_CREDIT", "AMT_ANNUITY"),
            "EST_TOTAL_REPAID": F.col("AMT_ANNUITY") * F.col("CNT_PAYMENT_MEAN"),
            "PROFIT_AMOUNT": F.col("YIELD_SCORE_MEAN") * F.col("AMT_CREDIT"),
        }
    )


def employment_median(application: DataFrame, name: str = "_m") -> DataFrame:
    """One row: the exact median of abs(DAYS_EMPLOYED) over rows without the sentinel."""
    days = application.where(
        F.col("DAYS_EMPLOYED").isNotNull() & (F.col("DAYS_EMPLOYED") != EMPLOYED_SENTINEL)
    ).select(F.abs("DAYS_EMPLOYED").alias("_abs_days"))
    return exact_quantile(days, "_abs_days", 0.5, name)


def with_income_per_year_employed(
    df: DataFrame, median: DataFrame | float | None = None, source: DataFrame | None = None
) -> DataFrame:
    """``AMT_INCOME_TOTAL / (m / 365)`` with ``m`` one table-wide median employment length.

    ``median`` may be a frozen number, a one-row DataFrame with column ``_m``
    (used as a scalar subquery), or None to take it from ``source`` (``df``
    itself by default).
    """
    if median is None:
        median = employment_median(source if source is not None else df)
    if isinstance(median, DataFrame):
        joined = df.withColumn("_m", median.select("_m").scalar())
    else:
        joined = df.withColumn("_m", F.lit(None if median is None else float(median)).cast("double"))
    value = F.try_divide(F.col("AMT_INCOME_TOTAL").cast("double"), F.col("_m") / F.lit(365.0))
    return joined.withColumn("INCOME_PER_YEAR_EMPLOYED", value).drop("_m")


#: History tables in the order in which ``applicant_features`` takes them.
HISTORY_TABLES = (
    "bureau", "bureau_balance", "previous_application", "credit_card_balance", "installments_payments", "pos_cash_balance",
)


def applicant_features(
    application: DataFrame,
    bureau: DataFrame,
    bureau_balance: DataFrame,
    previous: DataFrame,
    credit_card: DataFrame,
    installments: DataFrame,
    pos_cash: DataFrame,
    income_median: DataFrame | float | None = None,
    down_payment_cap: float | None = None,
) -> DataFrame:
    """Seven tables in, one wide row per applicant row out (48 added columns).

    Five rollups are left-joined on ``SK_ID_CURR``; applicants without history
    get nulls, never zero counts. All joins are on the same key, so each
    rollup is shuffled once by that key and the applicant table once.
    """
    wide = (
        application.join(bureau_features(bureau, bureau_balance), ID, "left")
        .join(previous_application_features(previous, down_payment_cap), ID, "left")
        .join(credit_card_features(credit_card), ID, "left")
        .join(installment_features(installments), ID, "left")
        .join(pos_cash_features(pos_cash), ID, "left")
    )
    wide = with_synthetic_columns(wide)
    return with_income_per_year_employed(wide, income_median, source=application)


def load_applicant_features(
    spark: SparkSession, root: str, applicants: str = "application", **kwargs
) -> DataFrame:
    """Read the seven tables below ``root`` and build the wide applicant rows."""
    return applicant_features(*[read_table(spark, root, name) for name in (applicants, *HISTORY_TABLES)], **kwargs)
