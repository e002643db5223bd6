"""Named streaming jobs: run the stream over everything available, then return its result table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.plans.model_jobs import folder_slug, load_or_fit
from riskloom.session import work_path
from riskloom.sources.tables import read_table
from riskloom.streaming import jobs as S


def stream_installment_features(spark: SparkSession, root: str) -> DataFrame:
    """Per-applicant payment statistics kept current while payment rows stream in."""
    base = work_path(spark, "streams", folder_slug(root), "installment_features")
    payments = S.read_table_stream(spark, root, "installments_payments")
    query = S.installment_rollup_stream(payments, f"{base}/table", f"{base}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{base}/table")


def stream_batch_score(spark: SparkSession, root: str, model_name: str = "random_forest") -> DataFrame:
    """Score new applicants as their rows arrive, with a stored model and static history tables.

    The income median and down-payment cap are frozen from the training
    tables, as are the model's cleaning statistics, so a score does not depend
    on which micro-batch carries the row.
    """
    model = load_or_fit(spark, root, model_name)
    base = work_path(spark, "streams", folder_slug(root), f"scores-{model_name}")
    cap = S.frozen_down_payment_cap(read_table(spark, root, "previous_application"))
    history = S.store_history(spark, root, f"{base}/history", down_payment_cap=cap)
    median = S.frozen_income_median(read_table(spark, root, "application"))
    applicants = S.read_table_stream(spark, root, "application_new")
    query = S.scoring_stream(spark, applicants, model, history, median, f"{base}/scores", f"{base}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{base}/scores").select("SK_ID_CURR", "TARGET")
