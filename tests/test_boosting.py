"""Boosted trees against MLlib's, and models grown over many tasks against those grown in one."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from riskloom.operators import boosting as B

NAMES = ["a", "b", "c"]


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(5)
    x = rng.integers(0, 12, (600, 3)).astype(float)
    label = (x[:, 0] * 2 + x[:, 1] ** 1.3 + rng.normal(0, 6, 600) > 22).astype(int)
    return spark.createDataFrame(pd.DataFrame(x, columns=NAMES).assign(id=range(600), label=label, weight=1.0 + label)).repartition(5)


def test_boosted_trees_equal_mllib(spark, rows):
    setting = B.BoostingSetting(trees=6, depth=3, rate=0.2, min_rows=5)
    model = B.fit_boosted([rows], [NAMES], [setting], "label", "weight")[0]
    vectors = VectorAssembler(inputCols=NAMES, outputCol="features").transform(rows)
    peer = GBTClassifier(maxIter=6, maxDepth=3, stepSize=0.2, minInstancesPerNode=5, weightCol="weight", seed=1).fit(vectors)
    both = peer.transform(vectors).select(model.probability(NAMES).alias("p"), vector_to_array("probability")[1].alias("q"))
    assert both.agg(F.max(F.abs(F.col("p") - F.col("q")))).first()[0] < 1e-9


def test_many_spread_models_equal_single_ones(spark, rows, monkeypatch):
    settings = [B.BoostingSetting(trees=t, depth=3, rows=0.8, features=0.7, seed=t) for t in (3, 12)]
    alone = [B.fit_boosted([rows], [NAMES], [s], "label")[0] for s in settings]
    monkeypatch.setattr(B, "LOCAL_ROWS", 0)
    monkeypatch.setattr(B, "TASK_ROWS", 200)
    together = B.fit_boosted([rows, rows], [NAMES, NAMES], settings, "label")
    for one, other in zip(alone, together, strict=True):
        assert (one.feature == other.feature).all() and np.allclose(one.value, other.value)


def test_stored_trees_come_back(spark, rows, tmp_path):
    model = B.fit_boosted([rows], [NAMES], [B.BoostingSetting(trees=2, depth=2)], "label")[0]
    model.save(spark, str(tmp_path / "trees"))
    assert np.array_equal(B.BoostedTrees.load(spark, str(tmp_path / "trees")).threshold, model.threshold)


def test_a_model_of_many_rows_needs_few_jobs(spark):
    rows = spark.range(60_000).select((F.col("id") % 97).alias("a"), (F.col("id") % 89).alias("b"), (F.col("id") % 3 == 0).cast("int").alias("y"))
    spark.sparkContext.setJobGroup("one boosted model", "")
    B.fit_boosted([rows], [["a", "b"]], [B.BoostingSetting(trees=20, depth=3)], "y")
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("one boosted model")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(jobs) < 20


def test_inputs_are_counted_in_pairs(monkeypatch):
    draw, n = np.random.default_rng(3), 4000
    sizes = np.array([33, 7, 20, 1, 33])
    bins = np.stack([draw.integers(0, size, n) for size in sizes]).astype(np.uint8)
    model = B._Growing(B.BoostingSetting(depth=2), [np.arange(size - 1.0) for size in sizes])
    model.new_tree()
    model.trees[0][0][0], model.trees[0][1][0] = 2, 9
    counted, bincount = [], np.bincount
    monkeypatch.setattr(B.np, "bincount", lambda *a: counted.append(1) or bincount(*a))

    def found(least):
        counted.clear()
        monkeypatch.setattr(B, "PAIRED_ROWS", least)
        sample = B._Sample(0, bins, np.ones(n), bins[0] - 3.0)
        return dict(B._histograms(sample, model.level(0), 1, np.array([True, False]))), len(counted)

    (paired, few), (single, many) = found(1), found(n)
    assert (few, many) == (9, 15) and list(paired) == list(single) == [(0, 1)]
    assert np.array_equal(paired[0, 1], single[0, 1]) and paired[0, 1][0, :33].sum() == (bins[2] <= 9).sum()
