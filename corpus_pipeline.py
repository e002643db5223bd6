"""From raw documents to training sequences in five stages.

Each stage takes all documents that the one before kept and returns those that
go on, with the same columns; the last returns the packed sequences. Stages are
written to the session's shared folder and read again, so a lost executor never
costs an earlier stage.

Every row is a document of its own, also if its id is null or repeated: stages
tell rows apart by a key of their own, never by ``doc_id``.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.bpe import tokenizer_file
from riskloom.llm.contamination import find_contamination
from riskloom.llm.near_duplicates import near_duplicate_classes
from riskloom.llm.secret_ownership import find_secrets, redacted
from riskloom.llm.sequence_packing import pack_sequences
from riskloom.llm.stored_tables import with_row_keys
from riskloom.llm.text_quality import judge_quality
from riskloom.session import work_path


KEY = "_row_key"


def _only(rows: DataFrame, kept: DataFrame) -> DataFrame:
    """Rows whose key is among the ``doc_id`` of ``kept``."""
    return rows.join(kept.select(F.col("doc_id").alias(KEY)), KEY, "left_semi").drop(KEY)


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    rows = with_row_keys(docs, KEY)
    return _only(rows, judge_quality(rows, KEY).where("kept"))


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the least id of each near-duplicate class; one without an id only if none has one."""
    rows = with_row_keys(docs, KEY)
    classes = near_duplicate_classes(rows, KEY).select(F.col("doc_id").alias(KEY), "class_id")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", KEY)
    first = classes.join(rows.select(KEY, "doc_id"), KEY).groupBy("class_id").agg(F.min(order)[KEY].alias("doc_id"))
    return _only(rows, first)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold too much of the benchmark."""
    rows = with_row_keys(docs, KEY)
    judged = find_contamination(rows, spark.read.parquet(f"{folder}/benchmark.parquet"), KEY)
    return _only(rows, judged.where("not contaminated"))


def redact_live_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials that look live; widely copied examples stay, and so does every document."""
    rows = with_row_keys(docs, KEY)
    found = find_secrets(rows, KEY).select(F.col("doc_id").alias(KEY), F.filter("secrets", lambda s: s["live"]).alias("_live"))
    marked = rows.join(found.where(F.size("_live") > 0), KEY, "left")
    text = F.when(F.col("_live").isNull(), F.col("text")).otherwise(redacted(F.col("text"), F.col("_live")))
    return marked.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token sequences without padding, each within one document."""
    return pack_sequences(docs, tokenizer_file("word_bpe_49k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", keep_good_quality),
    ("near duplicates", keep_one_of_each_class),
    ("benchmark decontamination", drop_contaminated),
    ("secret scan", redact_live_secrets),
    ("sequence packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; the packed sequences."""
    path = work_path(spark, "corpus", uuid.uuid4().hex)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
