"""CSV exports, drift between tables, neighbours over many columns, and oversampling."""

from __future__ import annotations

import csv
import random

import numpy as np
import pytest

from riskloom.operators.drift import column_drift
from riskloom.operators.models import TrainingOptions
from riskloom.operators.neighbors import oversample_and_clean
from riskloom.operators.pivot_neighbors import _nearest, nearest_by_pivots
from riskloom.plans.import_jobs import import_csv_exports


def test_csv_import_keeps_text_and_finds_columns_by_name(spark, tmp_path):
    # Made-up statuses with everything that text fields may hold.
    texts = ['a,b', 'say "hi"', "back\\slash", "two\nlines", "cr\r\nlf", " outer ", " NaN", "NaN", "n/a", "", None, "#N/A N/A", '"', "é"]
    with open(tmp_path / "bureau_balance.csv", "w", newline="") as file:
        writer = csv.writer(file, lineterminator="\n")
        writer.writerow(["STATUS", "EXTRA", "SK_ID_BUREAU", "MONTHS_BALANCE"])
        writer.writerows([text, "x", i, "-3.0" if i else "NULL"] for i, text in enumerate(texts))
    report = import_csv_exports(spark, str(tmp_path), str(tmp_path / "tables"), ("bureau_balance",)).collect()
    table = spark.read.parquet(str(tmp_path / "tables/bureau_balance.parquet"))
    assert table.dtypes == [("SK_ID_BUREAU", "bigint"), ("MONTHS_BALANCE", "bigint"), ("STATUS", "string")]
    missing = {"NaN", "n/a", "", None, "#N/A N/A"}
    assert {tuple(r) for r in table.collect()} == {(i, -3 if i else None, None if t in missing else t) for i, t in enumerate(texts)}
    assert {tuple(r)[1:] for r in report} == {("SK_ID_BUREAU", 14, 0, 14), ("MONTHS_BALANCE", 14, 1, 1), ("STATUS", 14, 5, 9)}


def test_csv_import_fails_on_missing_columns_and_bad_numbers(spark, tmp_path):
    (tmp_path / "a").mkdir()
    (tmp_path / "a/bureau_balance.csv").write_text("SK_ID_BUREAU,STATUS\n1,C\n")
    with pytest.raises(ValueError, match="MONTHS_BALANCE"):
        import_csv_exports(spark, str(tmp_path / "a"), str(tmp_path / "t"), ("bureau_balance",))
    (tmp_path / "a/bureau_balance.csv").write_text("SK_ID_BUREAU,STATUS,MONTHS_BALANCE\n1,C,soon\n")
    with pytest.raises(Exception, match="MONTHS_BALANCE is no bigint: soon"):
        import_csv_exports(spark, str(tmp_path / "a"), str(tmp_path / "u"), ("bureau_balance",))


def test_drift_equals_direct_computation(spark):
    draw = random.Random(1)
    schema = "n double, small double, flag boolean, t string, gone long, same long, apart long"

    def rows(size: int, shift: int) -> list[tuple]:
        return [
            (draw.choice([None, 1.0, 2.5, draw.gauss(shift, 1) * 1e6]), draw.random() ** (1 + shift), draw.random() < 0.3,
             draw.choice(["a", "A", "b", None][shift:]), None, i % 5, i + 1000 * shift)
            for i in range(size)
        ]

    a, b = rows(400, 0), rows(300, 1)
    frames = [spark.createDataFrame(x, schema) for x in (a, b)]
    names = frames[0].columns
    found = {r.column_name: r for r in column_drift(*frames, names).collect()}
    swapped = {r.column_name: r.distance for r in column_drift(*reversed(frames), names).collect()}
    for i, name in enumerate(names):
        x, y = ([r[i] for r in t if r[i] is not None] for t in (a, b))
        assert found[name].missing_first == pytest.approx(1 - len(x) / 400) and found[name].missing_second == pytest.approx(1 - len(y) / 300)
        if not x:
            assert found[name].distance is None
            continue
        if name == "t":
            expected = sum(abs(x.count(v) / len(x) - y.count(v) / len(y)) for v in {*x, *y}) / 2
        else:
            expected = max(abs(np.mean(np.array(x) <= v) - np.mean(np.array(y) <= v)) for v in {*x, *y})
        assert found[name].distance == pytest.approx(expected) == pytest.approx(swapped[name])
    assert found["same"].distance == pytest.approx(0) and found["apart"].distance == pytest.approx(1)


@pytest.mark.parametrize("block", [4096, 16])
def test_pivot_neighbours_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr("riskloom.operators.pivot_neighbors.BLOCK", block)
    random_ = np.random.default_rng(2)
    x = np.round(random_.normal(size=(150, 12)) * np.logspace(0, 5, 12), 1)
    x[40:50] = x[40]  # repeated points, whose neighbours tie
    names = [f"f{i}" for i in range(12)]
    df = spark.createDataFrame([(i, *map(float, row)) for i, row in enumerate(x)], ["id", *names])
    found = {(r.id, r.rank): (r.neighbor_id, r.distance) for r in nearest_by_pivots(df, df, "id", names, 4).collect()}
    assert len(found) == 600
    for i in range(150):
        distance = np.sqrt(((x - x[i]) ** 2).sum(axis=1))
        order = [j for j in np.lexsort((np.arange(150), distance)) if j != i][:4]
        assert [found[i, rank][0] for rank in range(1, 5)] == order
        assert [found[i, rank][1] for rank in range(1, 5)] == pytest.approx(distance[order])


def test_pivot_search_answers_many_queries_at_once():
    random_ = np.random.default_rng(3)
    x = np.round(random_.normal(size=(4000, 70)) * np.logspace(0, 5, 70), 1)
    query, row, distance = _nearest(x[:1000], x, np.eye(1000, 4000, dtype=bool), 3)
    assert (query == np.repeat(np.arange(1000), 3)).all()
    for i in range(0, 1000, 50):
        far = np.sqrt(((x - x[i]) ** 2).sum(axis=1))
        far[i] = np.inf
        assert (row[3 * i : 3 * i + 3] == np.argsort(far, kind="stable")[:3]).all()
        assert (distance[3 * i : 3 * i + 3] == np.sort(far)[:3]).all()


def test_oversampling_adds_minority_rows_and_cleans(spark):
    draw = random.Random(4)
    names = [f"f{i}" for i in range(10)]
    rows = [(i, int(i < 10), *[draw.gauss(9 * (i < 10), 1) for _ in names]) for i in range(110)]
    rows.append((110, 0, *[9.0] * 10))  # a majority row amid the minority
    out = oversample_and_clean(spark.createDataFrame(rows, ["id", "y", *names]), "id", "y", names).collect()
    assert sum(r.y == 0 for r in out) == 100 and 110 not in {r.id for r in out}
    assert sum(r.id is None for r in out) > 0 and all(r.y == 1 for r in out if r.id is None)
    with pytest.raises(ValueError, match="sideways"):
        TrainingOptions(resample="sideways")
