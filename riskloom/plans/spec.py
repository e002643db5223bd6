"""The shipped credit-risk spec: model inputs, value mappings, fills, clips, casts, encoders.

The values below define the recipe's model input and must stay as listed for
its results to hold. Operators take a ``CleaningSpec`` argument, so other specs
can be passed without touching this module.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Any

ID_COLUMN = "SK_ID_CURR"
LABEL_COLUMN = "TARGET"
THRESHOLD = 0.5
CV_SPLITS = 5
UNDERSAMPLE_RATIO = 0.3

# The 70 model input columns, in model order: 25 raw applicant columns,
# 39 history rollups and 6 synthetic features.
KEEP_FEATURES = [
    "CODE_GENDER", "FLAG_OWN_CAR", "AMT_INCOME_TOTAL", "AMT_CREDIT", "AMT_ANNUITY",
    "REGION_POPULATION_RELATIVE", "DAYS_BIRTH", "DAYS_EMPLOYED", "DAYS_REGISTRATION",
    "DAYS_ID_PUBLISH", "FLAG_WORK_PHONE", "OCCUPATION_TYPE", "NAME_HOUSING_TYPE",
    "CNT_FAM_MEMBERS", "REGION_RATING_CLIENT", "ORGANIZATION_TYPE", "EXT_SOURCE_1",
    "EXT_SOURCE_2", "EXT_SOURCE_3", "DAYS_LAST_PHONE_CHANGE", "AMT_REQ_CREDIT_BUREAU_YEAR",
    "FLAG_DOCUMENT_3", "HOUR_APPR_PROCESS_START", "OWN_CAR_AGE", "APARTMENTS_AVG",
    # bureau
    "CREDIT_CLOSED_CNT_SUM", "CREDIT_ACTIVE_CNT_SUM", "DAYS_CREDIT_MEAN",
    "DAYS_CREDIT_ENDDATE_MEAN", "AMT_CREDIT_SUM_MEAN", "AMT_CREDIT_SUM_DEBT_MEAN",
    "AMT_CREDIT_SUM_DEBT_STD", "AMT_CREDIT_SUM_LIMIT_MEAN", "DAYS_CREDIT_UPDATE_MIN",
    "DAYS_ENDDATE_FACT_MEAN", "CREDIT_TYPE_CONSUMER_SUM", "CREDIT_TYPE_NOT_CONSUMER_SUM",
    # bureau_balance
    "OLDEST_BALANCE_MONTH_MIN",
    # previous_application
    "AMT_DOWN_PAYMENT_MEAN", "CNT_CONTSTATUS_APPROVED_SUM", "CNT_CONTSTATUS_REFUSED_SUM",
    "CNT_CONTSTATUS_CANCELED_SUM", "YIELD_SCORE_MEAN", "CNT_PAYMENT_MEAN", "CNT_PAYMENT_STD",
    "AMT_APPLICATION_MEAN", "APPLICATION_RATIO_MEAN", "TOP_GOODS_CATEGORY",
    "RATE_DOWN_PAYMENT_MEAN", "DAYS_FIRST_DUE_MEAN",
    # credit_card_balance
    "AMT_CREDIT_LIMIT_ACTUAL_MEAN", "AMT_BALANCE_MEAN", "CNT_INSTALMENT_MATURE_CUM_MAX",
    "BALANCE_LIMIT_RATIO_MEAN",
    # installments_payments
    "PAYMENT_DIFF_MEAN", "PAYMENT_DIFF_STD", "LATE_DAYS_MEAN", "LATE_DAYS_MAX", "AMT_PAYMENT_SUM",
    # pos_cash_balance
    "SK_DPD_MEAN", "SK_DPD_DEF_MAX", "MONTHS_BALANCE_MIN", "MONTHS_BALANCE_MAX",
    "MONTHS_BALANCE_COUNT",
    # synthetic
    "OVERFINANCE_AMOUNT", "NAME_FAMILY_STATUS_Married", "EXPECTED_TERM", "EST_TOTAL_REPAID",
    "PROFIT_AMOUNT", "INCOME_PER_YEAR_EMPLOYED",
]

# Value mappings: gender and car ownership to 0/1; the employment sentinel to missing.
VALUE_MAPPINGS: dict[str, dict[Any, Any]] = {
    "CODE_GENDER": {"F": 1, "M": 0, "XNA": 0},
    "FLAG_OWN_CAR": {"Y": 1, "N": 0},
    "DAYS_EMPLOYED": {365243: None},
}

# Fill rule per column: a keyword ('mean', 'median', 'mode', 'prior', 'drop') or a constant.
# The first three are rules of the shipped spec for columns the wide row does not have.
MISSING_HANDLING: dict[str, Any] = {
    "DAYS_LAST_PHONE_CHANGE": "mode",
    "AMT_REQ_CREDIT_BUREAU_YEAR": "mean",
    "EXT_SOURCE_1": -1,
    "EXT_SOURCE_2": -1,
    "EXT_SOURCE_3": -1,
    "CNT_FAM_MEMBERS": "mean",
    "AMT_ANNUITY": "mean",
    "OCCUPATION_TYPE": "Unknown",
    "HOUR_APPR_PROCESS_START": "mode",
    "NAME_HOUSING_TYPE": "mode",
    "DAYS_EMPLOYED": "mean",
    "CREDIT_CLOSED_CNT_SUM": 0,
    "CREDIT_ACTIVE_CNT_SUM": 0,
    "DAYS_CREDIT_MEAN": "mean",
    "DAYS_CREDIT_ENDDATE_MEAN": "mean",
    "AMT_CREDIT_SUM_MEAN": "mean",
    "AMT_CREDIT_SUM_DEBT_MEAN": "mean",
    "AMT_CREDIT_SUM_DEBT_STD": "mean",
    "AMT_CREDIT_SUM_LIMIT_MEAN": "mean",
    "DAYS_CREDIT_UPDATE_MIN": "mean",
    "DAYS_ENDDATE_FACT_MEAN": "mean",
    "CREDIT_TYPE_CONSUMER_SUM": "mean",
    "CREDIT_TYPE_NOT_CONSUMER_SUM": "mean",
    "OLDEST_BALANCE_MONTH_MIN": 1,
    "AMT_DOWN_PAYMENT_MEAN": "mean",
    "CNT_CONTSTATUS_APPROVED": 0,
    "CNT_CONTSTATUS_REFUSED": 0,
    "CNT_CONTSTATUS_CANCELED": 0,
    "YIELD_SCORE_MEAN": "mean",
    "CNT_CONTSTATUS_APPROVED_SUM": 0,
    "CNT_CONTSTATUS_REFUSED_SUM": 0,
    "CNT_CONTSTATUS_CANCELED_SUM": 0,
    "CNT_PAYMENT_MEAN": "mean",
    "CNT_PAYMENT_STD": "mean",
    "AMT_APPLICATION_MEAN": "mean",
    "APPLICATION_RATIO_MEAN": "mean",
    "TOP_GOODS_CATEGORY": "Unknown",
    "RATE_DOWN_PAYMENT_MEAN": "mean",
    "DAYS_FIRST_DUE_MEAN": "mean",
    "AMT_CREDIT_LIMIT_ACTUAL_MEAN": -1,
    "AMT_BALANCE_MEAN": -1,
    "CNT_INSTALMENT_MATURE_CUM_MAX": -1,
    "BALANCE_LIMIT_RATIO_MEAN": -1,
    "PAYMENT_DIFF_MEAN": "mean",
    "PAYMENT_DIFF_STD": "mean",
    "LATE_DAYS_MEAN": "mean",
    "LATE_DAYS_MAX": 0,
    "AMT_PAYMENT_SUM": 0,
    "SK_DPD_MEAN": 0,
    "SK_DPD_DEF_MAX": 0,
    "MONTHS_BALANCE_MIN": "mean",
    "MONTHS_BALANCE_MAX": "mean",
    "MONTHS_BALANCE_COUNT": "median",
    "OVERFINANCE_AMOUNT": "mean",
    "EXPECTED_TERM": "mean",
    "EST_TOTAL_REPAID": "mean",
    "PROFIT_AMOUNT": "mean",
    "INCOME_PER_YEAR_EMPLOYED": "mean",
    "OWN_CAR_AGE": -1,
    "APARTMENTS_AVG": 0,
}

# Money text columns to parse, and rare-category merges as {column: [percent, name]}: none shipped.
MONEY_COLUMNS: list[str] = []
RARE_CATEGORIES: dict[str, tuple[float, str]] = {}
# Winsorising bounds in percent.
CLIP_FEATURES: dict[str, tuple[float, float]] = {"DAYS_CREDIT_UPDATE_MIN": (1, 99)}
# Casts applied after imputation.
TYPE_COERCION: dict[str, str] = {
    "CREDIT_TYPE_CONSUMER_SUM": "int",
    "CREDIT_TYPE_NOT_CONSUMER_SUM": "int",
    "CNT_FAM_MEMBERS": "int",
    "DAYS_LAST_PHONE_CHANGE": "int",
    "OWN_CAR_AGE": "int",
}

# Encoder routing: only target encoding is used by the shipped spec.
TARGET_COLUMNS = ["OCCUPATION_TYPE", "ORGANIZATION_TYPE", "NAME_HOUSING_TYPE", "TOP_GOODS_CATEGORY"]

# The ten history columns that come from instalment payments and point-of-sale loans.
INSTALLMENT_POS_COLUMNS = [
    "PAYMENT_DIFF_MEAN", "PAYMENT_DIFF_STD", "LATE_DAYS_MEAN", "LATE_DAYS_MAX", "AMT_PAYMENT_SUM",
    "SK_DPD_MEAN", "SK_DPD_DEF_MAX", "MONTHS_BALANCE_MIN", "MONTHS_BALANCE_MAX",
    "MONTHS_BALANCE_COUNT",
]


@dataclass(frozen=True)
class CleaningSpec:
    """Declarative cleaning rules; each stage skips columns the table lacks unless noted."""

    keep_features: list[str] = field(default_factory=lambda: list(KEEP_FEATURES))
    value_mappings: dict[str, dict[Any, Any]] = field(default_factory=lambda: dict(VALUE_MAPPINGS))
    missing_handling: dict[str, Any] = field(default_factory=lambda: dict(MISSING_HANDLING))
    money_columns: list[str] = field(default_factory=lambda: list(MONEY_COLUMNS))
    rare_categories: dict[str, tuple[float, str]] = field(default_factory=lambda: dict(RARE_CATEGORIES))
    type_coercion: dict[str, str] = field(default_factory=lambda: dict(TYPE_COERCION))
    clip_features: dict[str, tuple[float, float]] = field(default_factory=lambda: dict(CLIP_FEATURES))
    label: str = LABEL_COLUMN
    id_column: str = ID_COLUMN


@dataclass(frozen=True)
class EncodingSpec:
    """Column lists per encoder; columns not listed pass through."""

    scale: list[str] = field(default_factory=list)
    onehot: list[str] = field(default_factory=list)
    frequency: list[str] = field(default_factory=list)
    target: list[str] = field(default_factory=lambda: list(TARGET_COLUMNS))
    ordinal: list[str] = field(default_factory=list)
    binned: list[str] = field(default_factory=list)


SHIPPED_CLEANING = CleaningSpec()
SHIPPED_ENCODING = EncodingSpec()
