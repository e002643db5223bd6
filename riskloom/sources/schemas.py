"""Declared schemas of the credit tables, used when reading untyped exports (CSV)."""

from __future__ import annotations

from pyspark.sql import types as T

_APPLICANT_COLUMNS = (
    "NAME_CONTRACT_TYPE string, CODE_GENDER string, FLAG_OWN_CAR string, CNT_CHILDREN bigint, "
    "AMT_INCOME_TOTAL double, AMT_CREDIT double, AMT_ANNUITY double, AMT_GOODS_PRICE double, "
    "NAME_FAMILY_STATUS string, NAME_HOUSING_TYPE string, REGION_POPULATION_RELATIVE double, "
    "DAYS_BIRTH bigint, DAYS_EMPLOYED bigint, DAYS_REGISTRATION double, DAYS_ID_PUBLISH bigint, "
    "OWN_CAR_AGE double, FLAG_WORK_PHONE bigint, OCCUPATION_TYPE string, CNT_FAM_MEMBERS double, "
    "REGION_RATING_CLIENT bigint, HOUR_APPR_PROCESS_START bigint, ORGANIZATION_TYPE string, "
    "EXT_SOURCE_1 double, EXT_SOURCE_2 double, EXT_SOURCE_3 double, APARTMENTS_AVG double, "
    "DAYS_LAST_PHONE_CHANGE double, FLAG_DOCUMENT_3 bigint, AMT_REQ_CREDIT_BUREAU_YEAR double, "
    "INCOME_DECLARED_TEXT string"
)

SCHEMA_DDL = {
    "application": "SK_ID_CURR bigint, TARGET bigint, " + _APPLICANT_COLUMNS,
    "application_new": "SK_ID_CURR bigint, " + _APPLICANT_COLUMNS,
    "bureau": (
        "SK_ID_BUREAU bigint, SK_ID_CURR bigint, CREDIT_ACTIVE string, CREDIT_CURRENCY string, "
        "DAYS_CREDIT bigint, CREDIT_DAY_OVERDUE bigint, DAYS_CREDIT_ENDDATE double, "
        "DAYS_ENDDATE_FACT double, AMT_CREDIT_SUM double, AMT_CREDIT_SUM_DEBT double, "
        "AMT_CREDIT_SUM_LIMIT double, CREDIT_TYPE string, DAYS_CREDIT_UPDATE bigint"
    ),
    "bureau_balance": "SK_ID_BUREAU bigint, MONTHS_BALANCE bigint, STATUS string",
    "previous_application": (
        "SK_ID_PREV bigint, SK_ID_CURR bigint, NAME_CONTRACT_TYPE string, AMT_ANNUITY double, "
        "AMT_APPLICATION double, AMT_CREDIT double, AMT_DOWN_PAYMENT double, AMT_GOODS_PRICE double, "
        "RATE_DOWN_PAYMENT double, NAME_CONTRACT_STATUS string, DAYS_DECISION bigint, "
        "NAME_GOODS_CATEGORY string, NAME_YIELD_GROUP string, CNT_PAYMENT double, "
        "DAYS_FIRST_DUE double, NFLAG_INSURED_ON_APPROVAL double"
    ),
    "credit_card_balance": (
        "SK_ID_PREV bigint, SK_ID_CURR bigint, MONTHS_BALANCE bigint, AMT_BALANCE double, "
        "AMT_CREDIT_LIMIT_ACTUAL double, AMT_DRAWINGS_CURRENT double, AMT_INST_MIN_REGULARITY double, "
        "AMT_PAYMENT_CURRENT double, CNT_INSTALMENT_MATURE_CUM double, NAME_CONTRACT_STATUS string, "
        "SK_DPD bigint, SK_DPD_DEF bigint"
    ),
    "installments_payments": (
        "SK_ID_PREV bigint, SK_ID_CURR bigint, NUM_INSTALMENT_VERSION double, "
        "NUM_INSTALMENT_NUMBER bigint, DAYS_INSTALMENT double, DAYS_ENTRY_PAYMENT double, "
        "AMT_INSTALMENT double, AMT_PAYMENT double"
    ),
    "pos_cash_balance": (
        "SK_ID_PREV bigint, SK_ID_CURR bigint, MONTHS_BALANCE bigint, CNT_INSTALMENT double, "
        "CNT_INSTALMENT_FUTURE double, NAME_CONTRACT_STATUS string, SK_DPD bigint, SK_DPD_DEF bigint"
    ),
}

_TYPES = {"bigint": T.LongType(), "double": T.DoubleType(), "string": T.StringType()}


def _struct(ddl: str) -> T.StructType:
    fields = []
    for item in ddl.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


SCHEMAS: dict[str, T.StructType] = {name: _struct(ddl) for name, ddl in SCHEMA_DDL.items()}
