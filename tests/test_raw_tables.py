"""Screening of raw tables and reconciliation of instalments, on stored and on small made-up rows."""

from __future__ import annotations

import pytest

from riskloom.plans import raw_table_jobs as rj
from riskloom.sources.tables import CREDIT_TABLES, read_table
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_clean_and_quarantined_rows_are_the_table(spark, tmp_path, scale):
    root, output = data_dir(scale), str(tmp_path)
    report = rj.screen_raw_tables(spark, root, output).collect()
    assert len(report) == 14
    for name in CREDIT_TABLES:
        table, clean, bad = (read_table(spark, folder, name) for folder in (root, f"{output}/clean", f"{output}/quarantine"))
        both = clean.unionAll(bad.drop("problems"))
        assert both.exceptAll(table).isEmpty() and table.exceptAll(both).isEmpty()
        assert clean.schema == table.schema


def test_a_row_keeps_all_its_problems(spark, tmp_path):
    rows = [(1, -1, "C"), (1, -1, "0"), (1, -1, "0"), (1, -1, None), (2, -1, "0"), (2, -1, "0"), (3, 4, "0"), (3, 4, "1"), (None, -1, "0"), (None, -1, "1")]
    table = spark.createDataFrame(rows, "SK_ID_BUREAU long, MONTHS_BALANCE long, STATUS string")
    report = {r.column_name: (r.n_rows, r.n_bad) for r in rj.screen_table(table, "bureau_balance", str(tmp_path)).collect()}
    assert report == {"STATUS": (10, 5), "MONTHS_BALANCE": (10, 2)}
    bad = read_table(spark, f"{tmp_path}/quarantine", "bureau_balance")
    assert sorted((r.SK_ID_BUREAU, len(r.problems)) for r in bad.collect()) == [(1, 1), (1, 1), (1, 1), (3, 2), (3, 2)]


def test_instalments_are_settled_by_partial_payments(spark):
    due = (1, 1, 1.0, 1, -30.0, 100.0)
    later = (1, 1, 1.0, 2, -10.0, 0.3)
    unpaid = (1, 1, 1.0, 3, -5.0, 50.0)
    undated = (1, 1, 1.0, 4, -5.0, 10.0)
    rows = [(*due, -35.0, 60.0), (*due, -20.0, 40.0), (*due, -20.0, 40.0), (*later, -12.0, 0.1), (*later, -11.0, 0.2)]
    rows += [(*unpaid, -5.0, None), (*undated, None, 12.0), (*undated, -1.0, 4.0)]
    schema = ", ".join(f"{c} {'double' if c[:3] in ('NUM', 'DAY', 'AMT') else 'long'}" for c in rj.INSTALMENT)
    schema = schema.replace("NUM_INSTALMENT_NUMBER double", "NUM_INSTALMENT_NUMBER long")
    payments = spark.createDataFrame(rows, schema + ", DAYS_ENTRY_PAYMENT double, AMT_PAYMENT double")
    found = {r.NUM_INSTALMENT_NUMBER: tuple(r)[6:] for r in rj.settle_instalments(payments).collect()}
    assert found == {
        1: (2, 100.0, 0.0, -20.0, 10.0),
        2: (2, 0.3, 0.0, -11.0, -1.0),
        3: (0, 0.0, 50.0, None, None),
        4: (2, 16.0, 0.0, None, None),
    }
