"""Named encoder jobs: fitted on the distinct training applicants, applied to new applicants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import encoding as E
from riskloom.operators.sampling import stratified_folds
from riskloom.plans.common import distinct_applicants
from riskloom.plans.spec import EncodingSpec

ID = "SK_ID_CURR"
LABEL = "TARGET"


def _train_new(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return distinct_applicants(spark, root, "application"), distinct_applicants(spark, root, "application_new")


def standard_scale(spark: SparkSession, root: str) -> DataFrame:
    """Income, credit amount and main external score standardised with training mean and population sd."""
    train, new = _train_new(spark, root)
    cols = ["AMT_INCOME_TOTAL", "AMT_CREDIT", "EXT_SOURCE_2"]
    return E.fit_standard_scaler(train, cols).transform(new).select(ID, *cols)


STANDARD_SCALE_SQL = """
WITH t AS (SELECT DISTINCT * FROM application), n AS (SELECT DISTINCT * FROM application_new),
s AS (SELECT avg(AMT_INCOME_TOTAL) mi, stddev_pop(AMT_INCOME_TOTAL) si, avg(AMT_CREDIT) mc,
             stddev_pop(AMT_CREDIT) sc, avg(EXT_SOURCE_2) me, stddev_pop(EXT_SOURCE_2) se FROM t)
SELECT SK_ID_CURR,
       (AMT_INCOME_TOTAL - mi) / CASE WHEN coalesce(si, 0) = 0 THEN 1 ELSE si END AS AMT_INCOME_TOTAL,
       (AMT_CREDIT - mc) / CASE WHEN coalesce(sc, 0) = 0 THEN 1 ELSE sc END AS AMT_CREDIT,
       (EXT_SOURCE_2 - me) / CASE WHEN coalesce(se, 0) = 0 THEN 1 ELSE se END AS EXT_SOURCE_2
FROM n, s
"""


def one_hot_encode(spark: SparkSession, root: str) -> DataFrame:
    """Long one-hot flags of housing type: one row per (new applicant, training category)."""
    train, new = _train_new(spark, root)
    model = E.fit_one_hot(train, ["NAME_HOUSING_TYPE"])
    return model.transform_long(new, "NAME_HOUSING_TYPE", [ID])


ONE_HOT_ENCODE_SQL = """
WITH v AS (SELECT DISTINCT NAME_HOUSING_TYPE AS category FROM application),
n AS (SELECT DISTINCT * FROM application_new)
SELECT n.SK_ID_CURR, v.category, CAST(n.NAME_HOUSING_TYPE IS NOT DISTINCT FROM v.category AS INTEGER) AS flag
FROM n CROSS JOIN v
"""


def frequency_encode(spark: SparkSession, root: str) -> DataFrame:
    """Housing type replaced by its share of training applicants; unseen types get 0."""
    train, new = _train_new(spark, root)
    return E.fit_frequency(train, ["NAME_HOUSING_TYPE"]).transform(new).select(ID, "NAME_HOUSING_TYPE")


FREQUENCY_ENCODE_SQL = """
WITH t AS (SELECT DISTINCT * FROM application), n AS (SELECT DISTINCT * FROM application_new),
f AS (SELECT NAME_HOUSING_TYPE v, count(*) * 1.0 / (SELECT count(*) FROM t) share FROM t GROUP BY 1)
SELECT n.SK_ID_CURR, coalesce(f.share, 0.0) AS NAME_HOUSING_TYPE
FROM n LEFT JOIN f ON n.NAME_HOUSING_TYPE IS NOT DISTINCT FROM f.v
"""

TARGET_COLUMNS = ["OCCUPATION_TYPE", "ORGANIZATION_TYPE", "NAME_HOUSING_TYPE"]


def target_encode(spark: SparkSession, root: str) -> DataFrame:
    """Occupation, employer type and housing type as shrunken training default rates."""
    train, new = _train_new(spark, root)
    return E.fit_target(train, TARGET_COLUMNS, LABEL).transform(new).select(ID, *TARGET_COLUMNS)


def _target_sql(col: str) -> str:
    return f"""(SELECT CASE WHEN g.n IS NULL THEN p.M
                       WHEN g.n * p.M * (1 - p.M) + g.m * (1 - g.m) = 0 THEN p.M
                       ELSE (g.n * p.M * (1 - p.M)) / (g.n * p.M * (1 - p.M) + g.m * (1 - g.m)) * g.m
                            + (1 - (g.n * p.M * (1 - p.M)) / (g.n * p.M * (1 - p.M) + g.m * (1 - g.m))) * p.M END
        FROM p LEFT JOIN (SELECT {col} v, count(*) n, avg(TARGET) m FROM t GROUP BY 1) g
          ON x.{col} IS NOT DISTINCT FROM g.v)"""


TARGET_ENCODE_SQL = """
WITH t AS (SELECT DISTINCT * FROM application), p AS (SELECT avg(TARGET) M FROM t)
SELECT x.SK_ID_CURR, """ + ",\n".join(f"{_target_sql(c)} AS {c}" for c in TARGET_COLUMNS) + """
FROM (SELECT DISTINCT * FROM application_new) x
"""


def target_encode_oof(spark: SparkSession, root: str) -> DataFrame:
    """Cross-fitted target codes over five stratified folds of the distinct training applicants."""
    train = distinct_applicants(spark, root, "application")
    folded = stratified_folds(train.select(ID, LABEL, *TARGET_COLUMNS), LABEL, ID, k=5)
    encoded = E.target_encode_out_of_fold(folded, TARGET_COLUMNS, LABEL, "fold")
    return encoded.select(ID, "fold", *TARGET_COLUMNS)


def ordinal_encode(spark: SparkSession, root: str) -> DataFrame:
    """Family status as its index in the sorted training vocabulary; unseen -1, null stays null."""
    train, new = _train_new(spark, root)
    return E.fit_ordinal(train, ["NAME_FAMILY_STATUS"]).transform(new).select(ID, "NAME_FAMILY_STATUS")


ORDINAL_ENCODE_SQL = """
WITH v AS (SELECT s, CAST(row_number() OVER (ORDER BY s) - 1 AS DOUBLE) AS idx
           FROM (SELECT DISTINCT NAME_FAMILY_STATUS s FROM application WHERE NAME_FAMILY_STATUS IS NOT NULL))
SELECT n.SK_ID_CURR, CASE WHEN n.NAME_FAMILY_STATUS IS NULL THEN NULL ELSE coalesce(v.idx, -1.0) END
  AS NAME_FAMILY_STATUS
FROM (SELECT DISTINCT * FROM application_new) n LEFT JOIN v ON n.NAME_FAMILY_STATUS = v.s
"""


def quantile_bin(spark: SparkSession, root: str) -> DataFrame:
    """Income in five equal-frequency bins with edges from exact training quantiles."""
    train, new = _train_new(spark, root)
    return E.fit_quantile_bins(train, ["AMT_INCOME_TOTAL"], 5).transform(new).select(ID, "AMT_INCOME_TOTAL")


QUANTILE_BIN_SQL = """
WITH t AS (SELECT DISTINCT * FROM application),
e AS (SELECT list_sort(list_distinct([quantile_cont(AMT_INCOME_TOTAL, 0.0), quantile_cont(AMT_INCOME_TOTAL, 0.2),
        quantile_cont(AMT_INCOME_TOTAL, 0.4), quantile_cont(AMT_INCOME_TOTAL, 0.6),
        quantile_cont(AMT_INCOME_TOTAL, 0.8), quantile_cont(AMT_INCOME_TOTAL, 1.0)])) AS edges FROM t),
i AS (SELECT list_slice(edges, 2, len(edges) - 1) AS inner_edges FROM e)
SELECT n.SK_ID_CURR, CASE WHEN n.AMT_INCOME_TOTAL IS NULL THEN NULL
       ELSE CAST(len(list_filter(inner_edges, lambda x: x <= n.AMT_INCOME_TOTAL)) AS DOUBLE) END AS AMT_INCOME_TOTAL
FROM (SELECT DISTINCT * FROM application_new) n, i
"""

# Routing used by ``encode_columns``: every encoder gets a column.
EXAMPLE_ROUTING = EncodingSpec(
    scale=["AMT_INCOME_TOTAL", "AMT_CREDIT"],
    onehot=["NAME_HOUSING_TYPE"],
    frequency=["ORGANIZATION_TYPE"],
    target=["OCCUPATION_TYPE"],
    ordinal=["NAME_FAMILY_STATUS"],
    binned=["AMT_ANNUITY"],
)


def encode_columns(spark: SparkSession, root: str) -> DataFrame:
    """Six encoders fitted on training applicants applied to new ones; other columns pass through."""
    train, new = _train_new(spark, root)
    model = E.fit_column_encoder(train.drop(LABEL), EXAMPLE_ROUTING, label=None, keep=[ID])
    target = E.fit_target(train, EXAMPLE_ROUTING.target, LABEL)
    model.target = target
    return model.transform(new)
