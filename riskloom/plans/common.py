"""Inputs shared by the named jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.sources.tables import read_table

ID = "SK_ID_CURR"


def distinct_applicants(spark: SparkSession, root: str, table: str = "application") -> DataFrame:
    """The distinct rows of an applicant table: exact copies collapse to one row.

    The applicant tables guarantee that rows sharing an id are exact copies,
    so one row per id is the same as one row per distinct row. Deduplicating
    on the id keeps the shuffle key small and lets Spark read only the columns
    a job uses (``dedup_rows`` keeps the general all-column form).
    """
    return read_table(spark, root, table).dropDuplicates([ID])
