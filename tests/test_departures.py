"""Edge cases of the operators: columns without values, odd text, changed tables and interrupted writes."""

from __future__ import annotations

import math
import random
import shutil

import pytest
from pyspark.sql import functions as F

from riskloom.functions.expressions import coerce, map_values, parse_money
from riskloom.operators import cleaning as C
from riskloom.operators import encoding as E
from riskloom.operators import metrics as M
from riskloom.operators import profiling as P
from riskloom.operators.neighbors import nearest_neighbors
from riskloom.plans import model_jobs as mj
from riskloom.plans.profiling_jobs import HISTORY_LINKS, check_history_links
from riskloom.sources.sinks import exists


def test_unmapped_numeric_text_fails(spark):
    text = spark.createDataFrame([("F",), ("7",)], "v string")
    assert text.where("v = 'F'").select(map_values("v", {"F": 1}, "int", "v")).first()[0] == 1
    with pytest.raises(Exception, match="unmapped value"):
        text.select(map_values("v", {"F": 1}, "int", "v")).collect()


def test_money_with_no_break_spaces(spark):
    assert spark.createDataFrame([(" $1,234.50 ",)], "v string").select(parse_money("v")).first()[0] == 1234.5


def test_text_flags(spark):
    rows = spark.createDataFrame([("0", 0.0), ("", -0.5), (" ", 2.0), (None, None)], "t string, n double")
    found = rows.select(coerce("t", "bool"), coerce("n", "bool")).collect()
    assert [tuple(r) for r in found] == [(True, False), (False, True), (True, True), (None, None)]


def test_columns_without_values(spark):
    rows = spark.createDataFrame([(1, None, None, 1), (2, None, None, 0)], "id long, c string, s double, y long")
    assert [r.c for r in C.impute_prior(rows, "c", "id").collect()] == [None, None]
    assert M.roc_auc(rows, "y", "s").first()["Roc_auc"] is None


def test_perfectly_correlated_pairs_are_hidden(spark):
    pick = random.Random(0)
    rows = [(x := pick.random() * 1e6, x / 3, -x * 7.7 + 1, x + pick.random() * 3e5) for _ in range(500)]
    found = P.correlated_pairs(spark.createDataFrame(rows, "a double, b double, c double, d double"), list("abcd"))
    assert {(r.col_a, r.col_b) for r in found.collect()} == {("a", "d"), ("b", "d"), ("c", "d")}


def test_one_hot_keeps_every_category(spark):
    rows = spark.range(1500).select(F.col("id").cast("string").alias("c"))
    assert len(E.fit_one_hot(rows, ["c"]).vocab["c"]) == 1500


def test_neighbours_with_an_extreme_value_equal_brute_force(spark):
    pick = random.Random(2)
    rows = [(i, pick.gauss(0, 1), pick.gauss(0, 1)) for i in range(150)] + [(150, 1e9, 0.0), (151, 0.5, 0.5), (152, 0.5, 0.5)]
    frame = spark.createDataFrame(rows, "id long, x double, y double")
    found = {(r.id, r.rank): r.neighbor_id for r in nearest_neighbors(frame, frame, "id", ["x", "y"], 3).collect()}
    for i, x, y in rows:
        near = sorted((math.sqrt((x - a) ** 2 + (y - b) ** 2), j) for j, a, b in rows if j != i)[:3]
        assert [found[i, r] for r in (1, 2, 3)] == [j for _, j in near]


def test_unfinished_writes_do_not_count(spark, tmp_path):
    (tmp_path / "empty").mkdir()
    spark.range(3).write.parquet(str(tmp_path / "full"))
    assert exists(spark, str(tmp_path / "full")) and not exists(spark, str(tmp_path / "empty"))


def test_changed_tables_have_their_own_results(spark, sf001, tmp_path):
    folder = tmp_path / "tables"
    shutil.copytree(sf001, folder)
    before = mj.dataset_path(spark, str(folder))
    assert mj.dataset_path(spark, str(folder)) == before
    (folder / "bureau.parquet").chmod(0o644)
    folder.chmod(0o755)
    shutil.copy(f"{sf001}/bureau_balance.parquet", folder / "bureau.parquet")
    assert mj.dataset_path(spark, str(folder)) != before


def test_unknown_model_name_fails(spark, sf001):
    with pytest.raises(ValueError, match="no model is stored"):
        mj.load_or_fit(spark, sf001, "random_forrest")


def test_history_links(spark, odd):
    tables = {n: spark.read.parquet(f"{odd}/{n}.parquet") for link in HISTORY_LINKS for n in (link[0], *link[2])}
    for row in check_history_links(spark, odd).collect():
        parents = next(p for c, k, p in HISTORY_LINKS if (c, k) == (row.child_table, row.key_column))
        keys = [r[0] for r in tables[row.child_table].select(row.key_column).collect()]
        known = {r[0] for p in parents for r in tables[p].select(row.key_column).collect()} - {None}
        lost = [k for k in keys if k is not None and k not in known]
        assert tuple(row)[2:] == (len(keys), keys.count(None), len(lost), len(set(lost)), len(known - set(keys)))
