"""Named cleaning and column-statistics jobs over the applicant tables.

Each job takes ``(spark, root)``, where ``root`` holds one Parquet file per
table, and returns a lazy DataFrame. The ``*_SQL`` constants state the same
result as SQL over the tables registered as views; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.expressions import parse_money as parse_money_expr
from riskloom.functions.expressions import sanitize_text
from riskloom.operators import cleaning as C
from riskloom.operators.quantiles import exact_quantiles, stored_columns
from riskloom.operators.statistics import column_statistics as column_statistics_op
from riskloom.operators.statistics import top_k as top_k_op
from riskloom.operators.statistics import value_frequencies as value_frequencies_op
from riskloom.plans.common import distinct_applicants
from riskloom.plans.credit_features import EMPLOYED_SENTINEL, load_applicant_features
from riskloom.plans.spec import KEEP_FEATURES, SHIPPED_CLEANING, VALUE_MAPPINGS
from riskloom.session import shared_folder
from riskloom.sources.tables import read_table

ID = "SK_ID_CURR"


def select_features(spark: SparkSession, root: str) -> DataFrame:
    """The whitelisted model inputs of every application row, in whitelist order."""
    return C.select_features(read_table(spark, root, "application"), KEEP_FEATURES)


def map_values(spark: SparkSession, root: str) -> DataFrame:
    """Gender and car ownership to 0/1 and the employment sentinel to null."""
    apps = distinct_applicants(spark, root)
    mapped = C.apply_mappings(apps, VALUE_MAPPINGS, label="TARGET")
    return mapped.select(ID, "CODE_GENDER", "FLAG_OWN_CAR", "DAYS_EMPLOYED")


MAP_VALUES_SQL = """
SELECT SK_ID_CURR,
       CAST(CASE CODE_GENDER WHEN 'F' THEN 1 WHEN 'M' THEN 0 WHEN 'XNA' THEN 0 END AS BIGINT) AS CODE_GENDER,
       CAST(CASE FLAG_OWN_CAR WHEN 'Y' THEN 1 WHEN 'N' THEN 0 END AS BIGINT) AS FLAG_OWN_CAR,
       CASE WHEN DAYS_EMPLOYED = 365243 THEN NULL ELSE DAYS_EMPLOYED END AS DAYS_EMPLOYED
FROM (SELECT DISTINCT * FROM application)
"""


def null_sentinels(spark: SparkSession, root: str) -> DataFrame:
    """The exact text 'NaN' in three category columns and the day count 365243 become null."""
    apps = distinct_applicants(spark, root)
    return apps.select(
        ID,
        F.nullif("OCCUPATION_TYPE", F.lit("NaN")).alias("OCCUPATION_TYPE"),
        F.nullif("ORGANIZATION_TYPE", F.lit("NaN")).alias("ORGANIZATION_TYPE"),
        F.nullif("NAME_HOUSING_TYPE", F.lit("NaN")).alias("NAME_HOUSING_TYPE"),
        F.nullif("DAYS_EMPLOYED", F.lit(EMPLOYED_SENTINEL)).alias("DAYS_EMPLOYED"),
    )


NULL_SENTINELS_SQL = """
SELECT SK_ID_CURR,
       NULLIF(OCCUPATION_TYPE, 'NaN') AS OCCUPATION_TYPE,
       NULLIF(ORGANIZATION_TYPE, 'NaN') AS ORGANIZATION_TYPE,
       NULLIF(NAME_HOUSING_TYPE, 'NaN') AS NAME_HOUSING_TYPE,
       NULLIF(DAYS_EMPLOYED, 365243) AS DAYS_EMPLOYED
FROM (SELECT DISTINCT * FROM application)
"""


def parse_money(spark: SparkSession, root: str) -> DataFrame:
    """Declared income text parsed into a number; unreadable text becomes null."""
    apps = distinct_applicants(spark, root)
    return apps.select(ID, parse_money_expr("INCOME_DECLARED_TEXT").alias("INCOME_DECLARED_TEXT"))


PARSE_MONEY_SQL = r"""
SELECT SK_ID_CURR,
       CASE WHEN regexp_matches(trim(replace(replace(INCOME_DECLARED_TEXT, '$', ''), ',', '')),
                                '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
            THEN CAST(trim(replace(replace(INCOME_DECLARED_TEXT, '$', ''), ',', '')) AS DOUBLE) END
         AS INCOME_DECLARED_TEXT
FROM (SELECT DISTINCT * FROM application)
"""


def coerce_types(spark: SparkSession, root: str) -> DataFrame:
    """Count-like double columns cast to integers, truncating toward zero."""
    apps = distinct_applicants(spark, root)
    cols = ["CNT_FAM_MEMBERS", "DAYS_LAST_PHONE_CHANGE", "OWN_CAR_AGE"]
    return C.coerce_types(apps.select(ID, *cols), {c: "int" for c in cols})


COERCE_TYPES_SQL = """
SELECT SK_ID_CURR,
       CAST(trunc(CNT_FAM_MEMBERS) AS INTEGER) AS CNT_FAM_MEMBERS,
       CAST(trunc(DAYS_LAST_PHONE_CHANGE) AS INTEGER) AS DAYS_LAST_PHONE_CHANGE,
       CAST(trunc(OWN_CAR_AGE) AS INTEGER) AS OWN_CAR_AGE
FROM (SELECT DISTINCT * FROM application)
"""


def coerce_flags(spark: SparkSession, root: str) -> DataFrame:
    """Text and number columns as flags: true unless empty or 0; gaps stay gaps."""
    cols = ["OCCUPATION_TYPE", "INCOME_DECLARED_TEXT", "CNT_CHILDREN", "OWN_CAR_AGE"]
    return C.coerce_types(distinct_applicants(spark, root).select(ID, *cols), {c: "bool" for c in cols})


COERCE_FLAGS_SQL = """
SELECT SK_ID_CURR, length(OCCUPATION_TYPE) > 0 AS OCCUPATION_TYPE, length(INCOME_DECLARED_TEXT) > 0 AS INCOME_DECLARED_TEXT,
       CNT_CHILDREN <> 0 AS CNT_CHILDREN, OWN_CAR_AGE <> 0 AS OWN_CAR_AGE
FROM (SELECT DISTINCT * FROM application)
"""


def sanitize_columns(spark: SparkSession, root: str) -> DataFrame:
    """Safe one-hot column names for housing types; two values with one name fail the job."""
    values = read_table(spark, root, "application").select(F.col("NAME_HOUSING_TYPE").alias("category")).distinct()
    named = values.withColumn(
        "column_name",
        sanitize_text(F.concat(F.lit("oneh__NAME_HOUSING_TYPE_"), F.coalesce(F.col("category"), F.lit("nan")))),
    )
    clashes = named.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(F.coalesce("category", F.lit("nan"))).alias("_a"),
        F.max(F.coalesce("category", F.lit("nan"))).alias("_b"),
    )
    checked = named.join(clashes, "column_name").withColumn(
        "column_name",
        F.when(
            F.col("_n") > 1,
            F.raise_error(F.concat(F.lit("sanitize_columns: '"), F.col("_a"), F.lit("' and '"), F.col("_b"),
                                   F.lit("' give the same column name "), F.col("column_name"))),
        ).otherwise(F.col("column_name")),
    )
    return checked.select("category", "column_name")


def impute_constant(spark: SparkSession, root: str) -> DataFrame:
    """Fixed fills: -1 for external scores and car age, 0 for apartment size, 'Unknown' for occupation."""
    apps = distinct_applicants(spark, root)
    rules = {"EXT_SOURCE_1": -1, "EXT_SOURCE_2": -1, "EXT_SOURCE_3": -1, "OWN_CAR_AGE": -1,
             "APARTMENTS_AVG": 0, "OCCUPATION_TYPE": "Unknown"}
    cols = list(rules)
    filled, _ = C.impute(apps.select(ID, *cols), rules)
    return filled.select(ID, *cols)


IMPUTE_CONSTANT_SQL = """
SELECT SK_ID_CURR,
       coalesce(EXT_SOURCE_1, -1.0) AS EXT_SOURCE_1,
       coalesce(EXT_SOURCE_2, -1.0) AS EXT_SOURCE_2,
       coalesce(EXT_SOURCE_3, -1.0) AS EXT_SOURCE_3,
       coalesce(OWN_CAR_AGE, -1.0) AS OWN_CAR_AGE,
       coalesce(APARTMENTS_AVG, 0.0) AS APARTMENTS_AVG,
       coalesce(NULLIF(OCCUPATION_TYPE, 'NaN'), 'Unknown') AS OCCUPATION_TYPE
FROM (SELECT DISTINCT * FROM application)
"""


def impute_mean(spark: SparkSession, root: str) -> DataFrame:
    """Numeric gaps filled with the column mean of this batch; the employment sentinel counts as a gap."""
    apps = distinct_applicants(spark, root)
    cols = ["AMT_ANNUITY", "CNT_FAM_MEMBERS", "AMT_REQ_CREDIT_BUREAU_YEAR", "DAYS_EMPLOYED"]
    rows = apps.select(ID, *cols).withColumn("DAYS_EMPLOYED", F.nullif("DAYS_EMPLOYED", F.lit(EMPLOYED_SENTINEL)))
    filled, _ = C.impute(rows, {c: "mean" for c in cols})
    return filled.select(ID, *[F.col(c).cast("double").alias(c) for c in cols])


IMPUTE_MEAN_SQL = """
WITH a AS (SELECT SK_ID_CURR, AMT_ANNUITY, CNT_FAM_MEMBERS, AMT_REQ_CREDIT_BUREAU_YEAR,
                  CAST(NULLIF(DAYS_EMPLOYED, 365243) AS DOUBLE) AS DAYS_EMPLOYED
           FROM (SELECT DISTINCT * FROM application))
SELECT SK_ID_CURR,
       coalesce(AMT_ANNUITY, (SELECT avg(AMT_ANNUITY) FROM a)) AS AMT_ANNUITY,
       coalesce(CNT_FAM_MEMBERS, (SELECT avg(CNT_FAM_MEMBERS) FROM a)) AS CNT_FAM_MEMBERS,
       coalesce(AMT_REQ_CREDIT_BUREAU_YEAR, (SELECT avg(AMT_REQ_CREDIT_BUREAU_YEAR) FROM a)) AS AMT_REQ_CREDIT_BUREAU_YEAR,
       coalesce(DAYS_EMPLOYED, (SELECT avg(DAYS_EMPLOYED) FROM a)) AS DAYS_EMPLOYED
FROM a
"""


def impute_median(spark: SparkSession, root: str) -> DataFrame:
    """Missing point-of-sale month counts filled with the exact median count over applicants."""
    apps = distinct_applicants(spark, root).select(ID)
    counts = (
        read_table(spark, root, "pos_cash_balance")
        .groupBy(ID)
        .agg(F.count("MONTHS_BALANCE").alias("MONTHS_BALANCE_COUNT"))
    )
    rows = apps.join(counts, ID, "left").withColumn(
        "MONTHS_BALANCE_COUNT", F.col("MONTHS_BALANCE_COUNT").cast("double")
    )
    filled, _ = C.impute(rows, {"MONTHS_BALANCE_COUNT": "median"})
    return filled.select(ID, "MONTHS_BALANCE_COUNT")


IMPUTE_MEDIAN_SQL = """
WITH a AS (
  SELECT d.SK_ID_CURR, CAST(p.n AS DOUBLE) AS MONTHS_BALANCE_COUNT
  FROM (SELECT DISTINCT SK_ID_CURR FROM application) d
  LEFT JOIN (SELECT SK_ID_CURR, count(MONTHS_BALANCE) AS n FROM pos_cash_balance GROUP BY 1) p
    ON d.SK_ID_CURR = p.SK_ID_CURR)
SELECT SK_ID_CURR, coalesce(MONTHS_BALANCE_COUNT, (SELECT quantile_cont(MONTHS_BALANCE_COUNT, 0.5) FROM a))
         AS MONTHS_BALANCE_COUNT
FROM a
"""


def impute_mode(spark: SparkSession, root: str) -> DataFrame:
    """Gaps filled with the most frequent value (smallest on a tie), for numbers and text."""
    apps = distinct_applicants(spark, root)
    cols = ["DAYS_LAST_PHONE_CHANGE", "HOUR_APPR_PROCESS_START", "NAME_HOUSING_TYPE"]
    filled, _ = C.impute(apps.select(ID, *cols), {c: "mode" for c in cols})
    return filled.select(ID, *cols)


IMPUTE_MODE_SQL = """
WITH a AS (SELECT SK_ID_CURR, DAYS_LAST_PHONE_CHANGE, HOUR_APPR_PROCESS_START,
                  NULLIF(NAME_HOUSING_TYPE, 'NaN') AS NAME_HOUSING_TYPE
           FROM (SELECT DISTINCT * FROM application))
SELECT SK_ID_CURR,
  coalesce(DAYS_LAST_PHONE_CHANGE, (SELECT v FROM (SELECT DAYS_LAST_PHONE_CHANGE v, count(*) n FROM a
           WHERE DAYS_LAST_PHONE_CHANGE IS NOT NULL GROUP BY 1) ORDER BY n DESC, v LIMIT 1)) AS DAYS_LAST_PHONE_CHANGE,
  coalesce(HOUR_APPR_PROCESS_START, (SELECT v FROM (SELECT HOUR_APPR_PROCESS_START v, count(*) n FROM a
           WHERE HOUR_APPR_PROCESS_START IS NOT NULL GROUP BY 1) ORDER BY n DESC, v LIMIT 1)) AS HOUR_APPR_PROCESS_START,
  coalesce(NAME_HOUSING_TYPE, (SELECT v FROM (SELECT NAME_HOUSING_TYPE v, count(*) n FROM a
           WHERE NAME_HOUSING_TYPE IS NOT NULL GROUP BY 1) ORDER BY n DESC, v COLLATE "C" LIMIT 1)) AS NAME_HOUSING_TYPE
FROM a
"""


def impute_prior(spark: SparkSession, root: str) -> DataFrame:
    """Missing occupations drawn, seeded per applicant, from the observed occupation shares."""
    apps = distinct_applicants(spark, root).select(ID, "OCCUPATION_TYPE")
    filled, _ = C.impute(apps, {"OCCUPATION_TYPE": "prior"}, id_col=ID)
    return filled.select(ID, "OCCUPATION_TYPE")


def drop_missing(spark: SparkSession, root: str) -> DataFrame:
    """Drop applicants without the main external score, then fill annuity gaps from the survivors."""
    apps = distinct_applicants(spark, root).select(ID, "TARGET", "EXT_SOURCE_2", "AMT_ANNUITY")
    filled, _ = C.impute(apps, {"EXT_SOURCE_2": "drop", "AMT_ANNUITY": "mean"})
    return filled.select(ID, "TARGET", "EXT_SOURCE_2", "AMT_ANNUITY")


DROP_MISSING_SQL = """
WITH a AS (SELECT SK_ID_CURR, TARGET, EXT_SOURCE_2, AMT_ANNUITY FROM (SELECT DISTINCT * FROM application)
           WHERE EXT_SOURCE_2 IS NOT NULL)
SELECT SK_ID_CURR, TARGET, EXT_SOURCE_2, coalesce(AMT_ANNUITY, (SELECT avg(AMT_ANNUITY) FROM a)) AS AMT_ANNUITY
FROM a
"""


def _update_min_per_applicant(spark: SparkSession, root: str) -> DataFrame:
    apps = distinct_applicants(spark, root).select(ID)
    mins = read_table(spark, root, "bureau").groupBy(ID).agg(
        F.min("DAYS_CREDIT_UPDATE").cast("double").alias("DAYS_CREDIT_UPDATE_MIN")
    )
    return apps.join(mins, ID, "left")


def clip_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Each applicant's minimum bureau update day winsorised to its exact 1st and 99th percentiles."""
    rows = _update_min_per_applicant(spark, root)
    bounds = C.fit_clip_bounds(rows, {"DAYS_CREDIT_UPDATE_MIN": (1, 99)})
    return C.clip(rows, bounds).select(ID, "DAYS_CREDIT_UPDATE_MIN")


CLIP_QUANTILES_SQL = """
WITH a AS (
  SELECT d.SK_ID_CURR, CAST(b.m AS DOUBLE) AS x
  FROM (SELECT DISTINCT SK_ID_CURR FROM application) d
  LEFT JOIN (SELECT SK_ID_CURR, min(DAYS_CREDIT_UPDATE) m FROM bureau GROUP BY 1) b ON d.SK_ID_CURR = b.SK_ID_CURR),
q AS (SELECT quantile_cont(x, 0.01) lo, quantile_cont(x, 0.99) hi FROM a)
SELECT SK_ID_CURR, CASE WHEN x IS NULL THEN NULL ELSE least(greatest(x, lo), hi) END AS DAYS_CREDIT_UPDATE_MIN
FROM a, q
"""


def approx_clip_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """As ``clip_quantiles`` with approximate bounds of bounded memory, for very large tables."""
    rows = _update_min_per_applicant(spark, root)
    bounds = C.fit_clip_bounds_approx(rows, {"DAYS_CREDIT_UPDATE_MIN": (1, 99)})
    return C.clip(rows, bounds).select(ID, "DAYS_CREDIT_UPDATE_MIN")


def merge_rare_categories(spark: SparkSession, root: str) -> DataFrame:
    """Employer types holding at most 1% of applicants become 'Rare'."""
    apps = distinct_applicants(spark, root).select(ID, "ORGANIZATION_TYPE")
    merged, _ = C.merge_rare(apps, {"ORGANIZATION_TYPE": (1.0, "Rare")})
    return merged


MERGE_RARE_CATEGORIES_SQL = """
WITH a AS (SELECT SK_ID_CURR, ORGANIZATION_TYPE FROM (SELECT DISTINCT * FROM application)),
f AS (SELECT ORGANIZATION_TYPE v, count(*) * 1.0 / (SELECT count(ORGANIZATION_TYPE) FROM a) s
      FROM a WHERE ORGANIZATION_TYPE IS NOT NULL GROUP BY 1)
SELECT a.SK_ID_CURR, CASE WHEN a.ORGANIZATION_TYPE IS NULL THEN NULL
                          WHEN f.s <= 0.01 THEN 'Rare' ELSE a.ORGANIZATION_TYPE END AS ORGANIZATION_TYPE
FROM a LEFT JOIN f ON a.ORGANIZATION_TYPE = f.v
"""


def _wide_rows(spark: SparkSession, root: str) -> DataFrame:
    """The applicant columns to clean, joined and stored once: fills, rare values and clip bounds each read them."""
    shared_folder(spark)
    spec = SHIPPED_CLEANING
    wide = load_applicant_features(spark, root, applicants="application")
    return C.select_features(wide, spec.keep_features, carry=[c for c in (spec.id_column, spec.label) if c]).checkpoint()


def cleaning_sequence(spark: SparkSession, root: str) -> DataFrame:
    """The shipped cleaning spec applied, with this batch's statistics, to the wide applicant rows."""
    cleaned, _ = C.clean(_wide_rows(spark, root), SHIPPED_CLEANING)
    return cleaned


def profiling_view(spark: SparkSession, root: str) -> DataFrame:
    """The cleaning sequence without imputation and casting, so gaps stay visible."""
    cleaned, _ = C.clean(_wide_rows(spark, root), SHIPPED_CLEANING, impute_missing=False, cast=False)
    return cleaned


def quantile_trim(spark: SparkSession, root: str) -> DataFrame:
    """Applicants whose income lies within its exact 1st to 99th percentiles, both inclusive."""
    apps = distinct_applicants(spark, root).select(ID, "AMT_INCOME_TOTAL").where(F.col("AMT_INCOME_TOTAL").isNotNull())
    apps = stored_columns(apps, apps.columns)
    lo, hi = exact_quantiles(apps, {"AMT_INCOME_TOTAL": [0.01, 0.99]})["AMT_INCOME_TOTAL"]
    return apps.where(F.col("AMT_INCOME_TOTAL").between(F.lit(lo), F.lit(hi)))


QUANTILE_TRIM_SQL = """
WITH a AS (SELECT SK_ID_CURR, AMT_INCOME_TOTAL FROM (SELECT DISTINCT * FROM application)
           WHERE AMT_INCOME_TOTAL IS NOT NULL),
q AS (SELECT quantile_cont(AMT_INCOME_TOTAL, 0.01) lo, quantile_cont(AMT_INCOME_TOTAL, 0.99) hi FROM a)
SELECT SK_ID_CURR, AMT_INCOME_TOTAL FROM a, q WHERE AMT_INCOME_TOTAL BETWEEN lo AND hi
"""

STATISTIC_COLUMNS = [
    "AMT_INCOME_TOTAL", "AMT_CREDIT", "AMT_ANNUITY", "EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3",
    "DAYS_LAST_PHONE_CHANGE", "HOUR_APPR_PROCESS_START",
]


def column_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Mean, exact median, mode and exact 90th percentile of eight applicant columns."""
    return column_statistics_op(distinct_applicants(spark, root), STATISTIC_COLUMNS)


COLUMN_STATISTICS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, avg(CAST({c} AS DOUBLE)) AS mean,
       quantile_cont(CAST({c} AS DOUBLE), 0.5) AS median,
       (SELECT v FROM (SELECT CAST({c} AS DOUBLE) v, count(*) n FROM (SELECT DISTINCT * FROM application)
                       WHERE {c} IS NOT NULL GROUP BY 1) ORDER BY n DESC, v LIMIT 1) AS mode,
       quantile_cont(CAST({c} AS DOUBLE), 0.9) AS q90
FROM (SELECT DISTINCT * FROM application)"""
    for c in STATISTIC_COLUMNS
)


def value_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Count and share of applicants per exact occupation text."""
    return value_frequencies_op(distinct_applicants(spark, root), "OCCUPATION_TYPE")


VALUE_FREQUENCIES_SQL = """
WITH a AS (SELECT OCCUPATION_TYPE FROM (SELECT DISTINCT * FROM application) WHERE OCCUPATION_TYPE IS NOT NULL)
SELECT OCCUPATION_TYPE AS value, count(*) AS n, count(*) * 1.0 / (SELECT count(*) FROM a) AS share
FROM a GROUP BY 1
"""


def top_k(spark: SparkSession, root: str) -> DataFrame:
    """The ten applicants with the largest total income, ties by id."""
    apps = distinct_applicants(spark, root)
    return top_k_op(apps, "AMT_INCOME_TOTAL", 10, ID, [ID, "AMT_INCOME_TOTAL"])


TOP_K_SQL = """
SELECT CAST(row_number() OVER (ORDER BY AMT_INCOME_TOTAL DESC NULLS LAST, SK_ID_CURR) AS INTEGER) AS rank,
       SK_ID_CURR, AMT_INCOME_TOTAL
FROM (SELECT DISTINCT * FROM application)
ORDER BY AMT_INCOME_TOTAL DESC NULLS LAST, SK_ID_CURR LIMIT 10
"""

SELECT_FEATURES_SQL = """
SELECT CODE_GENDER, FLAG_OWN_CAR, AMT_INCOME_TOTAL, AMT_CREDIT, AMT_ANNUITY, REGION_POPULATION_RELATIVE,
       DAYS_BIRTH, DAYS_EMPLOYED, DAYS_REGISTRATION, DAYS_ID_PUBLISH, FLAG_WORK_PHONE, OCCUPATION_TYPE,
       NAME_HOUSING_TYPE, CNT_FAM_MEMBERS, REGION_RATING_CLIENT, ORGANIZATION_TYPE, EXT_SOURCE_1, EXT_SOURCE_2,
       EXT_SOURCE_3, DAYS_LAST_PHONE_CHANGE, AMT_REQ_CREDIT_BUREAU_YEAR, FLAG_DOCUMENT_3,
       HOUR_APPR_PROCESS_START, OWN_CAR_AGE, APARTMENTS_AVG
FROM application
"""
