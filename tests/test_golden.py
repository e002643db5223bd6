"""Hand-worked cases for the operators, on small rows built here (including nulls and ties)."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from riskloom.functions.expressions import parse_money
from riskloom.operators import cleaning as C
from riskloom.operators import encoding as E
from riskloom.operators import metrics as M
from riskloom.operators import profiling as P
from riskloom.operators.rollup import top_category
from riskloom.operators.sampling import balanced_weights, split_quotas, stratified_split, undersample
from riskloom.plans import credit_features as cf


def close(a, b, tol=1e-6):
    return a is not None and math.isclose(a, b, rel_tol=tol, abs_tol=tol)


def test_bureau_features_two_applicants(spark):
    bureau = spark.createDataFrame(
        [(10, 1, "Closed", "Consumer credit", 10.0), (11, 1, "Active", None, 30.0), (20, 2, "Sold", "Car loan", 5.0)],
        "SK_ID_BUREAU long, SK_ID_CURR long, CREDIT_ACTIVE string, CREDIT_TYPE string, AMT_CREDIT_SUM_DEBT double",
    )
    for c, t in [("DAYS_CREDIT", "long"), ("DAYS_CREDIT_ENDDATE", "double"), ("DAYS_ENDDATE_FACT", "double"),
                 ("AMT_CREDIT_SUM", "double"), ("AMT_CREDIT_SUM_LIMIT", "double"), ("DAYS_CREDIT_UPDATE", "long"),
                 ("CREDIT_DAY_OVERDUE", "long")]:
        bureau = bureau.withColumn(c, F.lit(0).cast(t))
    balance = spark.createDataFrame([(10, -3, "C"), (10, -7, "0"), (20, -1, "X")],
                                    "SK_ID_BUREAU long, MONTHS_BALANCE long, STATUS string")
    rows = {r["SK_ID_CURR"]: r for r in cf.bureau_features(bureau, balance).collect()}
    a = rows[1]
    assert (a.CREDIT_CLOSED_CNT_SUM, a.CREDIT_ACTIVE_CNT_SUM) == (1, 1)
    assert (a.CREDIT_TYPE_CONSUMER_SUM, a.CREDIT_TYPE_NOT_CONSUMER_SUM) == (1, 1)
    assert close(a.AMT_CREDIT_SUM_DEBT_MEAN, 20) and close(a.AMT_CREDIT_SUM_DEBT_STD, 14.142136)
    assert a.OLDEST_BALANCE_MONTH_MIN == -7 and close(a.EVER_C_MEAN, 1)
    b = rows[2]
    assert (b.CREDIT_CLOSED_CNT_SUM, b.CREDIT_ACTIVE_CNT_SUM, b.CREDIT_TYPE_CONSUMER_SUM) == (0, 0, 0)
    assert b.CREDIT_TYPE_NOT_CONSUMER_SUM == 1 and b.AMT_CREDIT_SUM_DEBT_STD is None and close(b.EVER_C_MEAN, 0)


def _previous(spark, rows):
    schema = ("SK_ID_CURR long, AMT_APPLICATION double, AMT_CREDIT double, AMT_DOWN_PAYMENT double, "
              "NAME_YIELD_GROUP string, NAME_GOODS_CATEGORY string")
    df = spark.createDataFrame(rows, schema)
    for c in ("NFLAG_INSURED_ON_APPROVAL", "RATE_DOWN_PAYMENT", "CNT_PAYMENT", "DAYS_FIRST_DUE"):
        df = df.withColumn(c, F.lit(None).cast("double"))
    return df.withColumn("NAME_CONTRACT_STATUS", F.lit("Approved"))


def test_previous_ratio_cap_and_yield(spark):
    ratios = _previous(spark, [(1, 100.0, 200.0, 0.0, "high", None), (1, 100.0, 0.0, 10.0, "XNA", None),
                               (1, 0.0, 0.0, 20.0, "middle", None), (1, None, 50.0, 100.0, "unlisted", None),
                               (1, 1.0, 1.0, None, None, None)])
    row = cf.previous_application_features(ratios).first()
    assert close(row.APPLICATION_RATIO_MEAN, (0.5 + 1 + 1 + 1 + 1) / 5)
    assert close(row.AMT_DOWN_PAYMENT_MEAN, 26.5)  # cap 76 on 0, 10, 20, 100
    assert close(row.YIELD_SCORE_MEAN, 7 / 3)


def test_top_category_ties_and_nulls(spark):
    df = spark.createDataFrame([(1, v) for v in ["Mobile", "Audio", "Mobile", "Audio", None, None, None]],
                               "k long, c string")
    assert top_category(df, "k", "c", "top").first().top == "Audio"


def test_credit_card_and_installments(spark):
    cc = spark.createDataFrame([(1, 50.0, 100.0, 1.0), (1, 20.0, 0.0, None), (None, 1.0, 1.0, 1.0)],
                               "SK_ID_CURR long, AMT_BALANCE double, AMT_CREDIT_LIMIT_ACTUAL double, "
                               "CNT_INSTALMENT_MATURE_CUM double")
    rows = cf.credit_card_features(cc).collect()
    assert len(rows) == 1
    r = rows[0]
    assert close(r.BALANCE_LIMIT_RATIO_MEAN, 0.5) and close(r.AMT_BALANCE_MEAN, 35) and close(r.AMT_CREDIT_LIMIT_ACTUAL_MEAN, 50)
    inst = spark.createDataFrame([(1, 100.0, 100.0), (1, 50.0, 100.0), (1, 110.0, 100.0), (2, None, 100.0)],
                                 "SK_ID_CURR long, AMT_PAYMENT double, AMT_INSTALMENT double")
    inst = inst.withColumn("DAYS_ENTRY_PAYMENT", F.lit(1.0)).withColumn("DAYS_INSTALMENT", F.lit(0.0))
    out = {r.SK_ID_CURR: r for r in cf.installment_features(inst).collect()}
    assert close(out[1].PAYMENT_DIFF_MEAN, -13.333333) and close(out[1].PAYMENT_DIFF_STD, 32.145503)
    assert close(out[1].AMT_PAYMENT_SUM, 260) and out[2].AMT_PAYMENT_SUM == 0 and out[2].PAYMENT_DIFF_MEAN is None


def test_income_per_year_employed(spark):
    df = spark.createDataFrame([(1, 100.0, -365), (2, 100.0, -1095), (3, 100.0, 365243)],
                               "SK_ID_CURR long, AMT_INCOME_TOTAL double, DAYS_EMPLOYED long")
    values = [r.INCOME_PER_YEAR_EMPLOYED for r in cf.with_income_per_year_employed(df).collect()]
    assert all(close(v, 50) for v in values)


def test_parse_money(spark):
    # Made-up typed income texts, including unreadable ones.
    df = spark.createDataFrame([("$1,234.50",), (" $7 ",), ("",), ("(5)",), ("5d",), (None,), ("n/a",), ("nan",)], "t string")
    assert [r[0] for r in df.select(parse_money("t")).collect()] == [1234.5, 7.0, None, None, None, None, None, None]


def test_impute_mean_median_mode_and_drop(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([1.0, 1.0, 3.0, 3.0, 12.0, None])], "id long, x double")
    fills = C.fit_fills(df, {"x": "mean"}) | {"med": C.fit_fills(df, {"x": "median"})["x"]}
    fills["mode"] = C.fit_fills(df, {"x": "mode"})["x"]
    assert (fills["x"], fills["med"], fills["mode"]) == (4.0, 3.0, 1.0)
    dropped, _ = C.impute(df.withColumn("y", F.col("x")), {"x": "drop", "y": "mean"})
    assert dropped.count() == 5


def test_clip_keeps_nulls(spark):
    df = spark.createDataFrame([(float(i),) for i in range(1, 102)] + [(None,)], "x double")
    bounds = C.fit_clip_bounds(df, {"x": (1, 99)})
    assert bounds["x"] == (2.0, 100.0)
    out = [r.x for r in C.clip(df, bounds).collect()]
    assert min(v for v in out if v is not None) == 2 and max(v for v in out if v is not None) == 100 and None in out


def test_merge_rare(spark):
    df = spark.createDataFrame([("a",)] * 7 + [("b",)] * 2 + [("c",), (None,)], "v string")
    merged, keep = C.merge_rare(df, {"v": (10.0, "Rare")})
    counts = {r.v: r["count"] for r in merged.groupBy("v").count().collect()}
    assert counts == {"a": 7, "b": 2, "Rare": 1, None: 1}


def test_map_values_fails_on_unmapped_text(spark):
    df = spark.createDataFrame([("F",), ("M",), ("XNA",), (None,), ("Q",)], "CODE_GENDER string")
    with pytest.raises(Exception, match="CODE_GENDER"):
        C.apply_mappings(df, {"CODE_GENDER": {"F": 1, "M": 0, "XNA": 0}}).collect()


def test_encoders(spark):
    df = spark.createDataFrame([(1.0,), (3.0,)], "x double")
    assert [r.x for r in E.fit_standard_scaler(df, ["x"]).transform(df).collect()] == [-1.0, 1.0]
    labels = [("a", 1), ("a", 1), ("a", 0), ("b", 0), ("b", 0), ("b", 0), ("c", 1), ("c", 0)]
    train = spark.createDataFrame(labels, "cat string, y long")
    model = E.fit_target(train, ["cat"], "y")
    new = spark.createDataFrame([("a",), ("b",), ("c",), ("z",)], "cat string")
    codes = {r.cat: r.code for r in model.transform(new, prefix="").select("cat", F.col("cat").alias("code")).collect()}
    got = {r[0]: r[1] for r in model.transform(new.withColumn("orig", F.col("cat")), prefix="enc_").select("orig", "enc_cat").collect()}
    assert close(got["a"], 0.596623) and close(got["b"], 0.0) and close(got["c"], 0.456522) and close(got["z"], 0.375)
    assert codes
    bins = E.fit_quantile_bins(spark.createDataFrame([(float(i),) for i in range(1, 11)], "x double"), ["x"])
    assert [round(e, 6) for e in bins.edges["x"][1:-1]] == [2.8, 4.6, 6.4, 8.2]


def test_target_encode_out_of_fold_ignores_own_label(spark):
    rows = [(i, "a" if i % 3 else "b", i % 2, i % 5) for i in range(40)]
    df = spark.createDataFrame(rows, "id long, cat string, y long, fold int")
    before = {r.id: r.cat_code for r in E.target_encode_out_of_fold(df, ["cat"], "y", "fold", prefix="").select("id", F.col("cat").alias("cat_code")).collect()}
    flipped = df.withColumn("y", F.when(F.col("id") == 7, 1 - F.col("y")).otherwise(F.col("y")))
    after = {r.id: r.cat_code for r in E.target_encode_out_of_fold(flipped, ["cat"], "y", "fold", prefix="").select("id", F.col("cat").alias("cat_code")).collect()}
    assert before[7] == after[7]


def test_split_and_undersample_counts(spark):
    rows = [(i, 1 if i < 10 else 0) for i in range(100)]
    df = spark.createDataFrame(rows, "id long, y long")
    assert split_quotas({0: 90, 1: 10}, 0.2) == {0: 72, 1: 8}
    split = stratified_split(df, "y", "id", 0.2)
    val = {r.y: r["count"] for r in split.where("split = 'validation'").groupBy("y").count().collect()}
    assert val == {0: 18, 1: 2}
    kept = undersample(df, "y", "id", 0.3)
    assert {r.y: r["count"] for r in kept.groupBy("y").count().collect()} == {0: 33, 1: 10}
    weights = {r.y: r.weight for r in balanced_weights(kept, "y").select("y", "weight").distinct().collect()}
    assert close(weights[0], 0.651515) and close(weights[1], 2.15)


def test_metrics_with_ties(spark):
    scored = spark.createDataFrame([(1, 0.9), (0, 0.8), (1, 0.5), (0, 0.5), (0, 0.3), (0, 0.1)], "y long, s double")
    row = M.all_metrics(scored, "y", "s", 0.5).first()
    assert close(row.Accuracy, 0.666667) and close(row.F1, 0.666667) and close(row.Precision, 0.5)
    assert close(row.Recall, 1.0) and close(row.Roc_auc, 0.8125)
    cells = {(r.actual, r.predicted): r.n for r in M.confusion_matrix(scored, "y", "s").collect()}
    assert cells == {(0, 0): 2, (0, 1): 2, (1, 0): 0, (1, 1): 2}


def test_histogram_edges(spark):
    df = spark.createDataFrame([(float(i),) for i in range(11)], "x double")
    assert [r.n for r in P.histogram(df, "x", 5).orderBy("bin").collect()] == [2, 2, 2, 2, 3]
    const = spark.createDataFrame([(2.0,), (2.0,)], "x double")
    rows = P.histogram(const, "x", 5).orderBy("bin").collect()
    assert close(rows[0].lower, 1.5) and close(rows[-1].upper, 2.5) and sum(r.n for r in rows) == 2


def test_custom_steps_run_after_selection(spark):
    from riskloom.plans.spec import CleaningSpec

    spec = CleaningSpec(keep_features=["x"], value_mappings={}, missing_handling={}, type_coercion={},
                        clip_features={}, label="y", id_column="id")
    df = spark.createDataFrame([(1, 0, 2.0, "drop me")], "id long, y long, x double, other string")
    out, _ = C.clean(df, spec, steps=[lambda d: d.withColumn("x", F.col("x") * 10)])
    assert out.columns == ["id", "y", "x"] and out.first().x == 20.0


def test_csv_reader_declares_types_and_nulls(spark, tmp_path):
    from riskloom.sources.tables import read_csv_table

    # A made-up export with empty fields, NA tokens and text in a numeric column.
    path = tmp_path / "bureau_balance.csv"
    path.write_text("SK_ID_BUREAU,MONTHS_BALANCE,STATUS\n1,-1,C\n1,,X\n2,NA,\n3,n/a,0\n")
    df = read_csv_table(spark, str(path), "bureau_balance")
    assert [f.dataType.typeName() for f in df.schema.fields] == ["long", "long", "string"]
    rows = sorted(df.collect(), key=lambda r: (r.SK_ID_BUREAU, r.MONTHS_BALANCE is None))
    assert [(r.SK_ID_BUREAU, r.MONTHS_BALANCE, r.STATUS) for r in rows] == [
        (1, -1, "C"), (1, None, "X"), (2, None, None), (3, None, "0")]
