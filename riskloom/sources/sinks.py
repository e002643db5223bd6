"""Sinks: headered CSV scores, small JSON documents and dataset checkpoints on any Hadoop file system.

Everything is written through Spark writers, so paths may be local folders or
shared storage the cluster names; nothing uses a machine-local temporary folder.
"""

from __future__ import annotations

import json
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def write_json(spark: SparkSession, obj: Any, path: str) -> None:
    """Write one JSON document as a single-line text file below ``path``."""
    text = json.dumps(obj, default=str, sort_keys=True)
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("overwrite").text(path)


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a document written by ``write_json``; FileNotFoundError when there is none."""
    try:
        rows = spark.read.text(path).collect()
    except AnalysisException as exc:
        raise FileNotFoundError(f"nothing stored at {path}") from exc
    if not rows:
        raise FileNotFoundError(f"nothing stored at {path}")
    return json.loads(rows[0]["value"])


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a finished table or document is stored at ``path``.

    Spark's writers leave a ``_SUCCESS`` file when they are done, so an empty
    folder or an interrupted write does not count.
    """
    mark = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return mark.getFileSystem(spark._jsc.hadoopConfiguration()).exists(mark)


def write_scores_csv(scores: DataFrame, path: str, id_col: str, label: str) -> None:
    """Write (id, probability) as headered CSV; the probability column takes the label's name."""
    (
        scores.select(id_col, scores["probability"].alias(label))
        .write.mode("overwrite")
        .option("header", True)
        .csv(path)
    )


def store_dataset(df: DataFrame, path: str, partition_by: str | None = "split") -> None:
    """Persist a prepared dataset as Parquet, partitioned by its split column."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def load_dataset(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        raise FileNotFoundError(f"no stored dataset at {path}") from exc
