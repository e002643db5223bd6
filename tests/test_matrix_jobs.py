"""Profiles of the encoded training matrix against the matrix itself."""

import os

import numpy as np

from riskloom.plans import cleaning_jobs, matrix_jobs, model_jobs


def test_profiles_match_the_matrix(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    matrix = model_jobs.prepare_data(spark, root).where("split = 'train'").toPandas()
    matrix = matrix.rename(columns=lambda c: c.replace("remainder__", "pass__"))
    profile = matrix_jobs.profile_model_matrix(spark, root).toPandas().set_index("column_name")
    assert len(profile) == 70
    for name in ("pass__EXT_SOURCE_2", "targ__OCCUPATION_TYPE"):
        values = matrix[name].astype(float)
        expected = [len(values), values.mean(), values.std(), values.min(), *values.quantile([0.25, 0.5, 0.75]), values.max()]
        assert np.allclose(profile.loc[name, ["count", "mean", "std", "min", "q25", "q50", "q75", "max"]].astype(float), expected)
        assert np.isclose(profile.loc[name, "abs_r"], abs(values.corr(matrix["TARGET"].astype(float))))

    pairs = spark.read.parquet(matrix_jobs.correlated_inputs_path(spark, root)).collect()
    r = matrix.drop(columns="TARGET").select_dtypes(["number", "bool"]).astype(float).corr().abs()
    strong = {(a, b) for a in r for b in r if a < b and 0.7 < r.loc[a, b] < 1 - 1e-9}
    assert strong and strong <= {(p.col_a, p.col_b) for p in pairs}
    assert all(0.7 < abs(p.r) < 1 for p in pairs)

    bins = matrix_jobs.feature_histograms(spark, root).toPandas()
    assert len(bins) == 90
    assert (bins[~bins.trimmed].groupby("column_name").n.sum() == len(matrix)).all()
    own = bins[(bins.column_name == "pass__EXT_SOURCE_2")].sort_values("bin")
    values = matrix["pass__EXT_SOURCE_2"].astype(float)
    kept = values[values.between(values.quantile(0.01), values.quantile(0.999))]
    assert own.n.sum() == len(kept)
    assert np.isclose(own.lower.min(), kept.min()) and np.isclose(own.upper.max(), kept.max())


def test_cleaning_fills_the_gaps_that_the_profiling_view_shows(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    view = cleaning_jobs.profiling_view(spark, root).toPandas().drop_duplicates("SK_ID_CURR").set_index("SK_ID_CURR").sort_index()
    cleaned = cleaning_jobs.cleaning_sequence(spark, root).toPandas().drop_duplicates("SK_ID_CURR").set_index("SK_ID_CURR").sort_index()
    assert list(view.columns) == list(cleaned.columns) and view.index.equals(cleaned.index)
    gaps = view.isna()
    assert gaps.any().any() and not cleaned.loc[:, ~gaps.all()].isna().any().any()
    known = ~gaps["EXT_SOURCE_3"]
    assert (cleaned.EXT_SOURCE_3[known] == view.EXT_SOURCE_3[known]).all()
    assert cleaned.EXT_SOURCE_3[~known].nunique() == 1
