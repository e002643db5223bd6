"""Codes looked up for many columns at once, and the encoders built on them, against plain Python."""

from __future__ import annotations

import random

import pytest

from riskloom.operators import encoding as E
from riskloom.operators.ranking import sorted_positions
from riskloom.operators.value_codes import ValueCodes, attach_codes, code_sizes
from riskloom.plans.spec import EncodingSpec


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 400, 0])
def test_codes_do_not_depend_on_what_is_broadcast(spark, broadcast_bytes):
    pick = random.Random(3)
    rows = [(i % 90, pick.choice(["a", "b", "", None, "new"]), pick.choice([None, *range(40)]), i % 2) for i in range(300)]
    frame = spark.createDataFrame(rows, "id long, c string, n int, fold int")
    known = {("c", v, f): float(len(v or "xyz") + f) for v in ("a", "", None) for f in (0, 1)}
    known |= {("n", str(v), f): float(v * 10 + f) for v in range(30) for f in (0, 1)}
    table = spark.createDataFrame([(*k, v) for k, v in known.items()], "column_name string, value string, fold int, code double")
    sizes = code_sizes(table)
    wanted = [ValueCodes(c, f"{c}_code", table.where(table.column_name == c), sizes[c]) for c in ("c", "n")]
    assert sizes["c"] > 0 and sizes["c"] <= 400 < sizes["n"]
    found = attach_codes(frame, wanted, by=["fold"], broadcast_bytes=broadcast_bytes).collect()
    expected = [(*r, known.get(("c", r[1], r[3])), known.get(("n", None if r[2] is None else str(r[2]), r[3]))) for r in rows]
    by_text = {"key": repr}
    assert sorted(((r.id, r.c, r.n, r.fold, r.c_code, r.n_code) for r in found), **by_text) == sorted(expected, **by_text)


def test_positions_over_many_tasks(spark):
    pick = random.Random(4)
    rows = {("wide", str(pick.random())) for _ in range(5000)} | {("small", "b"), ("small", "a"), ("small", "é")}
    frame = spark.createDataFrame(list(rows), "g string, v string").repartition(16)
    found = {(r.g, r.v): r.at for r in sorted_positions(frame, "g", "v", "at").collect()}
    for group in ("wide", "small"):
        ordered = sorted((v for g, v in rows if g == group), key=lambda v: v.encode())
        assert [found[group, v] for v in ordered] == list(range(len(ordered)))
    assert sorted_positions(frame.where("false"), "g", "v", "at").count() == 0


def test_routed_columns(spark):
    train = [(1, 1.0, "x", "p", "s", 1), (2, 3.0, "y", "p", "t", 0), (3, 5.0, None, "q", None, 0), (4, 7.0, "x", None, "u", 1)]
    new = [(8, 4.0, "x", "p", "u", 0), (9, None, "z", None, "other", 0), (9, 4.0, None, "r", None, 0)]
    schema = "id long, num double, hot string, freq string, ord string, rest int"
    spec = EncodingSpec(scale=["num"], onehot=["hot"], frequency=["freq", "hot"], target=[], ordinal=["ord"], binned=[])
    model = E.fit_column_encoder(spark.createDataFrame(train, schema), spec, label=None, keep=["id"])
    encoded = model.transform(spark.createDataFrame(new, schema))
    assert encoded.columns == [
        "id", "nums__num", "oneh__hot_x", "oneh__hot_y", "oneh__hot_nan", "freq__freq", "freq__hot", "ordi__ord", "remainder__rest",
    ]
    rows = sorted((tuple(r) for r in encoded.collect()), key=repr)
    assert rows == sorted(
        [
            (8, 0.0, 1, 0, 0, 0.5, 0.5, 2.0, 0),
            (9, None, 0, 0, 0, 0.25, 0.0, -1.0, 0),
            (9, 0.0, 0, 0, 1, 0.0, 0.25, None, 0),
        ],
        key=repr,
    )
