"""Properties of the jobs without a fixed output: exact counts, determinism, bounds and brute-force checks."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from riskloom.operators.neighbors import nearest_neighbors
from riskloom.plans import cleaning_jobs as cj
from riskloom.plans import encoding_jobs as nj
from riskloom.plans import feature_jobs as fj
from riskloom.plans import profiling_jobs as pj
from riskloom.plans import sampling_jobs as sj
from riskloom.plans.common import distinct_applicants
from tests.conftest import data_dir

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_split_quotas_and_folds(spark, scale):
    root = data_dir(scale)
    apps = distinct_applicants(spark, root)
    n = apps.count()
    split = sj.stratified_split(spark, root)
    assert split.count() == n and split.select("SK_ID_CURR").distinct().count() == n
    assert split.where("split = 'validation'").count() == math.ceil(0.2 * n)
    folds = sj.stratified_kfold(spark, root).groupBy("TARGET", "fold").count().collect()
    for label in {r.TARGET for r in folds}:
        sizes = [r["count"] for r in folds if r.TARGET == label]
        assert max(sizes) - min(sizes) <= 1


@pytest.mark.parametrize("scale", SCALES)
def test_undersample_and_sample_rows(spark, scale):
    root = data_dir(scale)
    counts = {r.TARGET: r["count"] for r in distinct_applicants(spark, root).groupBy("TARGET").count().collect()}
    n_min = min(counts.values())
    kept = {r.TARGET: r["count"] for r in sj.undersample(spark, root).groupBy("TARGET").count().collect()}
    assert sorted(kept.values()) == sorted([n_min, math.floor(n_min / 0.3)])
    first = [r.SK_ID_CURR for r in sj.sample_rows(spark, root).collect()]
    again = [r.SK_ID_CURR for r in sj.sample_rows(spark, root).collect()]
    assert len(first) == 5 and sorted(first) == sorted(again)


def test_impute_prior_draws_observed_values(spark):
    root = data_dir("sf0.01")
    original = distinct_applicants(spark, root).select("SK_ID_CURR", F.nullif("OCCUPATION_TYPE", F.lit("NaN")).alias("o"))
    filled = cj.impute_prior(spark, root)
    assert filled.where(F.col("OCCUPATION_TYPE").isNull()).count() == 0
    joined = original.join(filled, "SK_ID_CURR")
    assert joined.where(F.col("o").isNotNull() & (F.col("o") != F.col("OCCUPATION_TYPE"))).count() == 0
    observed = {r.o: r["count"] for r in original.where(F.col("o").isNotNull()).groupBy("o").count().collect()}
    total = sum(observed.values())
    drawn = {r.OCCUPATION_TYPE: r["count"] for r in joined.where(F.col("o").isNull()).groupBy("OCCUPATION_TYPE").count().collect()}
    m = sum(drawn.values())
    for value, count in drawn.items():
        assert value in observed
        p = observed[value] / total
        assert abs(count - m * p) <= 4 * math.sqrt(m * p * (1 - p)) + 1
    assert sorted(filled.collect()) == sorted(cj.impute_prior(spark, root).collect())


def test_approximate_quantile_jobs_within_rank_error(spark):
    root = data_dir("sf0.01")
    exact = {r.column_name: r for r in pj.describe(spark, root).collect()}
    approx = {r.column_name: r for r in pj.approx_describe(spark, root).collect()}
    apps = distinct_applicants(spark, root)
    for name in ("AMT_INCOME_TOTAL", "EXT_SOURCE_2", "DAYS_BIRTH"):
        assert approx[name]["count"] == exact[name]["count"]
        values = np.array([r[0] for r in apps.select(name).dropna().collect()], dtype=float)
        n = len(values)
        for q, key in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            v = approx[name][key]
            assert v in set(values)
            assert (values < v).sum() - 0.01 * n <= q * n <= (values <= v).sum() + 0.01 * n
    a = {r.SK_ID_CURR: r.INCOME_PER_YEAR_EMPLOYED for r in fj.approx_income_per_year_employed(spark, root).collect()}
    assert len(a) > 0 and all(v is None or v > 0 for v in a.values())


def test_target_encode_oof_folds(spark):
    out = nj.target_encode_oof(spark, data_dir("sf0.01"))
    assert out.select("SK_ID_CURR").distinct().count() == out.count()
    assert out.where(F.col("OCCUPATION_TYPE").isNull()).count() == 0


def test_nearest_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(7)
    # Made-up points with a dense cluster, exact duplicates and a far outlier.
    pts = np.vstack([rng.normal(0, 1, (60, 3)), rng.normal(0, 0.01, (20, 3)), [[0, 0, 0]] * 3, [[50, 50, 50]]])
    rows = [(i, *map(float, p)) for i, p in enumerate(pts)]
    df = spark.createDataFrame(rows, "id long, a double, b double, c double")
    got = nearest_neighbors(df, df, "id", ["a", "b", "c"], 4).toPandas()
    d = np.sqrt(((pts[:, None, :] - pts[None, :, :]) ** 2).sum(-1))
    for i in range(len(pts)):
        want = sorted((j for j in range(len(pts)) if j != i), key=lambda j: (d[i, j], j))[:4]
        assert got[got.id == i].sort_values("rank").neighbor_id.tolist() == want


def test_smote_and_enn_counts(spark):
    root = data_dir("sf0.01")
    apps = distinct_applicants(spark, root).dropna(subset=sj.NEIGHBOUR_FEATURES)
    counts = {r.TARGET: r["count"] for r in apps.groupBy("TARGET").count().collect()}
    n_min, n_maj = min(counts.values()), max(counts.values())
    out = sj.smote(spark, root)
    assert out.where("synthetic").count() == math.floor(0.3 * n_maj - n_min)
    assert out.where("synthetic AND SK_ID_CURR IS NOT NULL").count() == 0
    kept = sj.edited_nearest_neighbours(spark, root)
    assert 0 < kept.count() <= apps.count()


def test_sanitize_columns_names(spark):
    rows = {r.category: r.column_name for r in cj.sanitize_columns(spark, data_dir("sf0.01")).collect()}
    assert rows["House / apartment"] == "oneh__NAME_HOUSING_TYPE_House___apartment"
