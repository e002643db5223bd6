"""Model round trips, scoring laws and streaming results on the smallest tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from riskloom.operators.models import RiskModel, fit_risk_model
from riskloom.plans import feature_jobs as fj
from riskloom.plans import model_jobs as mj
from riskloom.plans import stream_jobs as tj
from riskloom.session import work_path
from riskloom.sources.tables import read_table
from riskloom.streaming import jobs as S
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def small():
    return data_dir("sf0.001")


def test_split_dataset_is_stored_once(spark, small):
    first = mj.prepare_training_data(spark, small)
    n = read_table(spark, small, "application").dropDuplicates(["SK_ID_CURR"]).count()
    assert first.count() == n
    assert set(r.split for r in first.select("split").distinct().collect()) == {"train", "validation"}


@pytest.mark.parametrize("learner", ["logistic_regression", "random_forest"])
def test_save_load_keeps_scores(spark, small, learner):
    train, validation = mj._parts(spark, small)
    model = fit_risk_model(train, learner, mj.SETTINGS[learner])
    path = work_path(spark, "test-models", learner)
    model.save(spark, path)
    loaded = RiskModel.load(spark, path)
    a = {r.SK_ID_CURR: r.probability for r in model.score(validation).collect()}
    b = {r.SK_ID_CURR: r.probability for r in loaded.score(validation).collect()}
    assert a.keys() == b.keys() and all(abs(a[k] - b[k]) < 1e-12 for k in a)
    assert all(0.0 <= v <= 1.0 for v in a.values())
    doubled = model.score(validation.unionByName(validation)).groupBy("SK_ID_CURR").agg(
        F.countDistinct("probability").alias("n"))
    assert doubled.where("n > 1").count() == 0


def test_missing_model_fails_clearly(spark, small):
    with pytest.raises(FileNotFoundError, match="no saved model"):
        RiskModel.load(spark, work_path(spark, "test-models", "absent"))


def test_batch_scores_keep_repeated_rows(spark, small):
    with pytest.raises(FileNotFoundError, match="no saved model"):
        mj.batch_score_applicants(spark, small, "never_saved")
    mj.load_or_fit(spark, small, "logistic_regression")
    scores = mj.batch_score_applicants(spark, small, "logistic_regression")
    raw = read_table(spark, small, "application_new")
    assert scores.count() == raw.count()
    assert scores.where((F.col("TARGET") < 0) | (F.col("TARGET") > 1) | F.col("TARGET").isNull()).count() == 0


def test_stream_rollup_equals_batch_and_survives_restart(spark, small):
    out = tj.stream_installment_features(spark, small)
    batch = fj.installment_features(spark, small)
    assert out.count() == batch.count() and out.exceptAll(batch).count() == 0
    again = tj.stream_installment_features(spark, small)
    assert again.exceptAll(batch).count() == 0


def test_stream_scoring_scores_every_row(spark, small):
    scored = tj.stream_batch_score(spark, small, "logistic_regression")
    assert scored.count() == read_table(spark, small, "application_new").count()
    assert scored.where(F.col("TARGET").isNull()).count() == 0


def test_stream_rollup_takes_all_waiting_files_at_once(spark, tmp_path):
    values = {"SK_ID_CURR": F.col("id") % 7, "AMT_PAYMENT": F.lit(4)}
    columns = [values.get(f.name, F.lit(1)).cast(f.dataType).alias(f.name) for f in S.SCHEMAS["installments_payments"]]
    spark.range(40).select(*columns).repartition(4).write.parquet(str(tmp_path / "installments_payments.parquet"))
    found = tj.stream_installment_features(spark, str(tmp_path))
    assert {(r.SK_ID_CURR, r.AMT_PAYMENT_SUM) for r in found.collect()} == {(i, 4.0 * len(range(i, 40, 7))) for i in range(7)}
    batches = f"{work_path(spark, 'streams', mj.folder_slug(str(tmp_path)), 'installment_features')}/checkpoint/commits"
    assert [name for name in os.listdir(batches) if name.isdigit()] == ["0"]


def test_stream_scoring_takes_all_waiting_files_at_once(spark, small, tmp_path, monkeypatch):
    for name in os.listdir(small):
        if name != "application_new.parquet":
            os.symlink(f"{small}/{name}", tmp_path / name)
    new = read_table(spark, small, "application_new")
    new.repartition(3).write.parquet(str(tmp_path / "application_new.parquet"))
    monkeypatch.setattr(tj, "load_or_fit", lambda spark, root, name: mj.load_or_fit(spark, small, name))
    assert tj.stream_batch_score(spark, str(tmp_path), "logistic_regression").count() == new.count()
    scores = f"{work_path(spark, 'streams', mj.folder_slug(str(tmp_path)), 'scores-logistic_regression')}/scores"
    assert [name for name in os.listdir(scores) if name.startswith("batch_id=")] == ["batch_id=0"]


def test_stream_source_path_for_a_table_file(small):
    assert S.stream_source_path(small, "installments_payments").endswith("parque[t]")
