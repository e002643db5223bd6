"""Wide applicant rows against the single rollups, and resampling against all pairs in plain Python."""

from __future__ import annotations

import math
import random

import numpy as np

from riskloom.operators import neighbors as N
from riskloom.plans import feature_jobs as fj
from tests.conftest import data_dir

ID = "SK_ID_CURR"


def test_wide_rows_hold_every_rollup(spark):
    root = data_dir("sf0.001")
    wide = fj.applicant_features(spark, root).collect()
    applicants = [r[0] for r in spark.read.parquet(f"{root}/application.parquet").select(ID).distinct().collect()]
    assert sorted({r[ID] for r in wide}) == sorted(applicants)
    rollups = [
        fj.bureau_features, fj.previous_application_features, fj.credit_card_features,
        fj.installment_features, fj.pos_cash_features,
    ]
    for rollup in rollups:
        table = rollup(spark, root)
        added = [c for c in table.columns if c != ID]
        assert added and set(added) <= set(wide[0].asDict())
        known = {r[ID]: [r[c] for c in added] for r in table.collect()}
        for row in wide:
            for value, expected in zip([row[c] for c in added], known.get(row[ID], [None] * len(added)), strict=True):
                assert value == expected or math.isclose(value, expected, rel_tol=1e-9), (rollup.__name__, row[ID])


def _points(seed: int) -> list[tuple[int, float, float, int]]:
    pick = random.Random(seed)
    return [(i, pick.gauss(i % 5 == 0, 0.7), pick.gauss(0, 1), int(i % 5 == 0)) for i in range(120)]


def _nearest(point: tuple, others: list[tuple], k: int) -> list[tuple]:
    return sorted((o for o in others if o[0] != point[0]), key=lambda o: (math.dist(point[1:3], o[1:3]), o[0]))[:k]


def test_edited_neighbours_equal_all_pairs(spark):
    rows = _points(5)
    frame = spark.createDataFrame(rows, "id long, x double, y double, label int")
    kept = {r.id for r in N.edited_nearest_neighbours(frame, "id", "label", ["x", "y"], k=3).collect()}
    expected = {p[0] for p in rows if all(o[3] == p[3] for o in _nearest(p, rows, 3))}
    assert kept == expected and 0 < len(kept) < len(rows)


def test_synthetic_rows_lie_between_neighbours(spark):
    rows = _points(6)
    frame = spark.createDataFrame(rows, "id long, x double, y double, label int")
    out = N.smote(frame, "id", "label", ["x", "y"], ratio=0.6, k=4).collect()
    assert sorted((r.id, r.x, r.y, r.label) for r in out if not r.synthetic) == rows
    made = [r for r in out if r.synthetic]
    assert len(made) == math.floor(0.6 * 96 - 24 + 1e-9) and {r.label for r in made} == {1} and {r.id for r in made} == {None}
    rare = [p for p in rows if p[3]]
    segments = [(p[1:3], o[1:3]) for p in rare for o in _nearest(p, rare, 4)]
    for r in made:
        assert any(abs(math.dist(a, (r.x, r.y)) + math.dist((r.x, r.y), b) - math.dist(a, b)) < 1e-9 for a, b in segments)


def test_box_search_equals_all_pairs(spark, monkeypatch):
    monkeypatch.setattr("riskloom.operators.box_neighbors.BOX_ROWS", 20)
    rng = np.random.default_rng(8)
    x = np.concatenate([rng.normal(0, 1, (150, 2)), rng.normal(50, 0.01, (100, 2)), np.repeat([[3.0, 4.0]], 50, axis=0)])
    frame = spark.createDataFrame([(i, *map(float, row)) for i, row in enumerate(x)], "id long, x double, y double")
    found = {(r.id, r.rank): r.neighbor_id for r in N.nearest_neighbors(frame, frame, "id", ["x", "y"], 3).collect()}
    far = np.sqrt((x[:, None, 0] - x[:, 0]) ** 2 + (x[:, None, 1] - x[:, 1]) ** 2)
    np.fill_diagonal(far, np.inf)
    nearest = np.argsort(far, axis=1, kind="stable")
    assert found == {(i, r + 1): nearest[i, r] for i in range(len(x)) for r in range(3)}
