"""Readers for the applicant and history tables.

Tables live as one Parquet file (or folder) per name below a root folder, or as
headered CSV exports. CSV reads take an explicit schema so that types never
depend on inference; empty fields and the usual marks of missing values become null.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.sources.schemas import SCHEMAS

#: Whole texts of a CSV field that mean a missing value.
CSV_NULL_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

CREDIT_TABLES = (
    "application",
    "application_new",
    "bureau",
    "bureau_balance",
    "previous_application",
    "credit_card_balance",
    "installments_payments",
    "pos_cash_balance",
)


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table ``{root}/{name}.parquet``; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, names=CREDIT_TABLES) -> dict[str, DataFrame]:
    return {name: read_table(spark, root, name) for name in names}


def nan_to_null(df: DataFrame) -> DataFrame:
    """Turn floating NaN into null, so aggregates skip it instead of returning NaN."""
    exprs: list[Column] = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            exprs.append(F.nanvl(F.col(field.name), F.lit(None)).alias(field.name))
        else:
            exprs.append(F.col(field.name))
    return df.select(*exprs)


def read_csv_table(spark: SparkSession, path: str, table: str | T.StructType) -> DataFrame:
    """A headered CSV export with the columns and types of ``table``, a credit table's name or a schema.

    Columns are found by their name in the header, in any order; others are left out, and a
    missing one is an error. Text keeps its commas, quotes, line breaks and outer white space.
    A field is null if its whole text is one of ``CSV_NULL_TOKENS``. A number that can't be
    read is an error too. A file with line breaks in its fields can't be split, so each file
    is read by one task: large exports should come as folders of many files.
    """
    schema = SCHEMAS[table] if isinstance(table, str) else table
    options = {"header": True, "multiLine": True, "quote": '"', "escape": '"', "enforceSchema": False}
    raw = spark.read.options(**options).csv(path)
    absent = [f.name for f in schema.fields if f.name not in raw.columns]
    if absent:
        raise ValueError(f"{path} lacks the columns {', '.join(absent)}")
    columns = []
    for field in schema.fields:
        text = F.col(f"`{field.name}`")
        known = F.when(~text.isin(CSV_NULL_TOKENS), text)
        columns.append(_parsed(known, field).alias(field.name))
    return raw.select(*columns)


def _parsed(text: Column, field: T.StructField) -> Column:
    """``text`` in the field's type. Exports write whole numbers with gaps as ``3.0``, which is an integer as well."""
    if isinstance(field.dataType, T.StringType):
        return text
    value = text.try_cast(field.dataType)
    if isinstance(field.dataType, T.IntegralType):
        real = text.try_cast("double")
        value = F.coalesce(value, F.when(real == F.floor(real), real.try_cast(field.dataType)))
    problem = F.raise_error(F.concat(F.lit(f"{field.name} is no {field.dataType.simpleString()}: "), text))
    return F.when(text.isNull(), None).otherwise(F.coalesce(value, problem.cast(field.dataType)))
