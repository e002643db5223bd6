"""Spark session helpers and the shared work folder.

Jobs that must cut lineage or persist intermediate tables write below the
folder the cluster names in ``spark.checkpoint.dir``. That setting is read from
the running session; a caller sets it only when it is unset (tests, local runs).
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(
    app_name: str = "riskloom",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with adaptive execution on and the UI off.

    ``checkpoint_dir`` is applied only when the cluster has not named one.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark, checkpoint_dir)
    return spark


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str | None:
    """Return the session's checkpoint folder, setting ``fallback`` only if none is named."""
    current = spark.conf.get(CHECKPOINT_CONF, None)
    if not current and fallback:
        spark.conf.set(CHECKPOINT_CONF, fallback)
        current = fallback
    if current:
        spark.sparkContext.setCheckpointDir(current)
    return current


def shared_folder(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, also registered for ``DataFrame.checkpoint``.

    A cluster names it in ``spark.checkpoint.dir``. Only a local-mode session
    without it gets a fresh scratch folder of its own; on a cluster a missing
    setting is an error, as a machine-local folder is not shared by executors.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_CONF} is not set; name a shared folder for job outputs")
        root = tempfile.mkdtemp(prefix="riskloom-")
    return ensure_checkpoint_dir(spark, root)


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared checkpoint folder for tables and models a job keeps."""
    return os.path.join(shared_folder(spark), "riskloom", *parts)
