"""Exact quantiles against numpy, with small limits so that every branch of the search runs."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import count_if

from riskloom.operators import quantiles
from riskloom.operators.profiling import correlated_pairs, pairwise_correlations

PROBS = [0.0, 0.25, 0.5, 0.999]


@pytest.mark.parametrize("gather", [20, 50_000])
def test_quantiles_equal_numpy(spark, monkeypatch, gather):
    monkeypatch.setattr(quantiles, "GATHER", gather)
    monkeypatch.setattr(quantiles, "ACCURACY", 50)
    pick = random.Random(2)
    columns = {
        "smooth": [pick.gauss(0, 1e6) for _ in range(3000)],
        "ties": [float(pick.choice([0, 0, 0, 0, 5, 7])) for _ in range(3000)],
        "one": [4.0] * 3000,
        "gaps": [pick.random() if i % 7 else None for i in range(3000)],
        "none": [None] * 3000,
    }
    df = spark.createDataFrame(list(zip(*columns.values())), ", ".join(f"{c} double" for c in columns)).repartition(5)
    found = quantiles.exact_quantiles(quantiles.stored_columns(df, df.columns), {c: PROBS for c in columns})
    assert found.pop("none") == [None] * len(PROBS)
    for name, values in found.items():
        expected = np.quantile([v for v in columns[name] if v is not None], PROBS)
        assert values == pytest.approx(expected, rel=1e-12), name


def test_empty_table_and_no_columns(spark):
    empty = spark.createDataFrame([], "x double")
    assert quantiles.exact_quantiles(empty, {"x": [0.5]}) == {"x": [None]}
    assert quantiles.exact_quantiles(empty, {}) == {}


def test_correlations_equal_numpy_and_hide_perfect_pairs(spark):
    pick = random.Random(4)
    rows = []
    for i in range(500):
        a = pick.gauss(1e6, 3)
        rows.append((a, a * 3 - 7, a + pick.gauss(0, 1), None if i % 3 else a, 0.1, float(i) if i == 5 else None))
    df = spark.createDataFrame(rows, "a double, b double, c double, d double, e double, f double").repartition(4)
    found = {(r.col_a, r.col_b): r.r for r in pairwise_correlations(df, df.columns).collect()}
    x = np.array(rows, float)
    assert len(found) == 15
    assert found["a", "c"] == pytest.approx(np.corrcoef(x[:, 0], x[:, 2])[0, 1], abs=1e-12)
    kept = ~np.isnan(x[:, 3])
    assert found["c", "d"] == pytest.approx(np.corrcoef(x[kept, 2], x[kept, 3])[0, 1], abs=1e-12)
    assert all(r is None for pair, r in found.items() if {"e", "f"} & set(pair))
    assert {(r.col_a, r.col_b) for r in correlated_pairs(df, df.columns).collect()} == {("a", "c"), ("b", "c"), ("c", "d")}


def test_all_quantiles_of_a_column_share_one_summary(spark, monkeypatch):
    summaries = []
    summary = quantiles.F.percentile_approx
    monkeypatch.setattr(quantiles, "GATHER", 1000)
    monkeypatch.setattr(quantiles.F, "percentile_approx", lambda *a: summaries.append(a) or summary(*a))
    df = spark.range(3000).selectExpr("CAST(id AS DOUBLE) AS x")
    assert quantiles.exact_quantiles(df, {"x": [0.25, 0.5, 0.75]}) == {"x": [749.75, 1499.5, 2249.25]}
    assert len(summaries) == 1


def test_counting_takes_no_test_per_row_and_cut(spark, monkeypatch):
    tests = []
    monkeypatch.setattr(quantiles, "GATHER", 100)
    monkeypatch.setattr(quantiles.F, "count_if", lambda test: tests.append(test) or count_if(test))
    df = spark.range(2000).selectExpr("CAST(id AS DOUBLE) AS x", "IF(id % 4 = 0, NULL, CAST(-id AS DOUBLE)) AS y")
    found = quantiles.exact_quantiles(df, {"x": [0.25, 0.75], "y": [0.5]})
    assert found == {"x": [499.75, 1499.25], "y": [-1000.0]} and not tests


def test_counts_treat_nan_as_the_largest_value(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (2.0,), (float("nan"),), (None,)], "x double").repartition(3)
    assert quantiles._counted(df, [("x", 2.0), ("x", float("nan")), ("x", 0.0)]) == [(1, 3), (3, 4), (0, 0)]
