"""Whether new applicants still look like those that the models were trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.drift import column_drift
from riskloom.plans import credit_features as cf
from riskloom.plans.common import distinct_applicants
from riskloom.plans.spec import KEEP_FEATURES
from riskloom.session import shared_folder
from riskloom.sources.tables import read_table


def feature_drift(spark: SparkSession, root: str) -> DataFrame:
    """Gaps and distance of every model input between the training applicants and the new ones, before cleaning."""
    shared_folder(spark)

    def features(table: str) -> DataFrame:
        median = cf.employment_median(read_table(spark, root, table))
        history = [read_table(spark, root, name) for name in cf.HISTORY_TABLES]
        return cf.applicant_features(distinct_applicants(spark, root, table), *history, income_median=median)

    drift = column_drift(features("application"), features("application_new"), KEEP_FEATURES)
    return drift.withColumnsRenamed({"missing_first": "missing_train", "missing_second": "missing_new"})
