"""Named splitting and resampling jobs over the distinct training applicants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import neighbors as N
from riskloom.operators import sampling as S
from riskloom.plans.common import distinct_applicants
from riskloom.plans.spec import UNDERSAMPLE_RATIO

ID = "SK_ID_CURR"
LABEL = "TARGET"


def stratified_split(spark: SparkSession, root: str) -> DataFrame:
    """Seeded 80/20 split that keeps the default rate in both parts."""
    apps = distinct_applicants(spark, root).select(ID, LABEL)
    return S.stratified_split(apps, LABEL, ID, 0.2).select(ID, LABEL, "split")


def stratified_kfold(spark: SparkSession, root: str) -> DataFrame:
    """Five shuffled folds whose class counts differ by at most one."""
    apps = distinct_applicants(spark, root).select(ID, LABEL)
    return S.stratified_folds(apps, LABEL, ID, 5).select(ID, LABEL, "fold")


def undersample(spark: SparkSession, root: str) -> DataFrame:
    """All defaulters plus floor(n_min / 0.3) randomly chosen repaying applicants."""
    apps = distinct_applicants(spark, root).select(ID, LABEL)
    return S.undersample(apps, LABEL, ID, UNDERSAMPLE_RATIO).select(ID, LABEL)


def balanced_weights(spark: SparkSession, root: str) -> DataFrame:
    """Class weight n / (2 n_c) per applicant."""
    apps = distinct_applicants(spark, root).select(ID, LABEL)
    return S.balanced_weights(apps, LABEL).select(ID, LABEL, "weight")


BALANCED_WEIGHTS_SQL = """
WITH d AS (SELECT DISTINCT SK_ID_CURR, TARGET FROM application),
c AS (SELECT TARGET, count(*) nc FROM d GROUP BY 1)
SELECT d.SK_ID_CURR, d.TARGET, (SELECT count(*) FROM d) * 1.0 / (2 * c.nc) AS weight
FROM d JOIN c ON d.TARGET = c.TARGET
"""


def sample_rows(spark: SparkSession, root: str) -> DataFrame:
    """A seeded random sample of exactly five applicants."""
    apps = distinct_applicants(spark, root).select(ID, LABEL, "AMT_CREDIT")
    return S.sample_rows(apps, ID, 5).select(ID, LABEL, "AMT_CREDIT")


# Unscaled numeric features the neighbour-based resamplers measure distance on.
NEIGHBOUR_FEATURES = ["AMT_INCOME_TOTAL", "AMT_CREDIT", "DAYS_BIRTH", "REGION_POPULATION_RELATIVE"]


def smote(spark: SparkSession, root: str) -> DataFrame:
    """All applicants plus synthetic defaulters interpolated toward one of their five nearest defaulters."""
    apps = distinct_applicants(spark, root).select(ID, LABEL, *NEIGHBOUR_FEATURES).dropna(subset=NEIGHBOUR_FEATURES)
    out = N.smote(apps, ID, LABEL, NEIGHBOUR_FEATURES, ratio=UNDERSAMPLE_RATIO, k=5)
    return out.select(ID, *NEIGHBOUR_FEATURES, LABEL, "synthetic")


def edited_nearest_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """Applicants whose three nearest other applicants all share their label."""
    apps = distinct_applicants(spark, root).select(ID, LABEL, *NEIGHBOUR_FEATURES).dropna(subset=NEIGHBOUR_FEATURES)
    return N.edited_nearest_neighbours(apps, ID, LABEL, NEIGHBOUR_FEATURES, k=3).select(ID, LABEL)
