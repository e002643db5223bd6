"""Structured Streaming jobs: continuously maintained payment rollups and continuous scoring.

Both read an append-only file source (a landing folder, or a table's file)
and keep their progress in a checkpoint folder below the session's shared
checkpoint folder, so a restarted query neither loses nor repeats input files.

- ``installment_rollup_stream`` keeps one row per applicant with the same
  statistics as the batch rollup. The aggregation state holds, per applicant,
  the mergeable partial aggregates (counts, sums, sums of squares, maxima), so
  rows may arrive in any order and late rows simply update their applicant.
  Each trigger rewrites the current result table from the complete output.
- ``scoring_stream`` scores arriving applicants with a stored model. History
  rollups are computed once from the static tables and stored; each
  micro-batch joins them, derives the features with statistics frozen from the
  model's training data, and writes its scores under its batch id, so a
  replayed batch overwrites its own output instead of appending twice.
"""

from __future__ import annotations

import glob as _glob
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.operators.models import RiskModel
from riskloom.operators.rollup import entity_rollup
from riskloom.operators.statistics import exact_quantile
from riskloom.plans import credit_features as cf
from riskloom.sources.schemas import SCHEMAS
from riskloom.sources.tables import read_table, table_path

ID = "SK_ID_CURR"


def stream_source_path(root: str, name: str) -> str:
    """A path the file-stream source can watch: the table's folder, or a glob matching its file."""
    path = table_path(root, name)
    if os.path.isdir(path):
        return path
    return _glob.escape(path[:-1]) + f"[{path[-1]}]"


def read_table_stream(spark: SparkSession, root: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(stream_source_path(root, name))


# ---------------------------------------------------------------- payment rollups


def installment_rollup_stream(
    payments: DataFrame, output: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start the per-applicant payment rollup over a streaming payments frame."""
    rolled = entity_rollup(cf.installment_rows(payments), ID, cf.INSTALLMENT_ROLLUP).select(
        *cf.INSTALLMENT_COLUMNS
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output)

    writer = (
        rolled.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .queryName(f"installment-rollup-{abs(hash(output)) % 10**8}")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


# ---------------------------------------------------------------- scoring


def store_history(spark: SparkSession, root: str, path: str, down_payment_cap: float | None = None) -> dict[str, str]:
    """Compute the five history rollups once and store them as Parquet tables."""
    t = {n: read_table(spark, root, n) for n in (
        "bureau", "bureau_balance", "previous_application", "credit_card_balance",
        "installments_payments", "pos_cash_balance")}
    tables = {
        "bureau": cf.bureau_features(t["bureau"], t["bureau_balance"]),
        "previous": cf.previous_application_features(t["previous_application"], down_payment_cap),
        "credit_card": cf.credit_card_features(t["credit_card_balance"]),
        "installments": cf.installment_features(t["installments_payments"]),
        "pos_cash": cf.pos_cash_features(t["pos_cash_balance"]),
    }
    paths = {}
    for name, df in tables.items():
        paths[name] = f"{path}/{name}"
        df.write.mode("overwrite").parquet(paths[name])
    return paths


def scoring_stream(
    spark: SparkSession,
    applicants: DataFrame,
    model: RiskModel,
    history_paths: dict[str, str],
    income_median: float | None,
    output: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start scoring a stream of raw applicant rows; scores land under ``{output}/batch_id=N``."""
    history = {k: spark.read.parquet(v) for k, v in history_paths.items()}

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        wide = batch
        for name in ("bureau", "previous", "credit_card", "installments", "pos_cash"):
            wide = wide.join(history[name], ID, "left")
        wide = cf.with_synthetic_columns(wide)
        years = F.lit(income_median).cast("double") / F.lit(365.0)
        wide = wide.withColumn("INCOME_PER_YEAR_EMPLOYED", F.try_divide(F.col("AMT_INCOME_TOTAL").cast("double"), years))
        scores = model.score(wide, stats="frozen").select(ID, F.col("probability").alias("TARGET"))
        scores.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    writer = (
        applicants.writeStream.foreachBatch(score_batch)
        .option("checkpointLocation", checkpoint)
        .queryName(f"scoring-{abs(hash(output)) % 10**8}")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def frozen_income_median(application: DataFrame) -> float | None:
    """The employment-length median of the training applicants, as a number."""
    return cf.employment_median(application).first()["_m"]


def frozen_down_payment_cap(previous: DataFrame) -> float | None:
    return exact_quantile(previous, "AMT_DOWN_PAYMENT", 0.9, "_cap").first()["_cap"]
