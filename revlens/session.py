"""Session helpers: where jobs may write, and how to build a session."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "revlens", **conf: str) -> SparkSession:
    """A session with settings that suit these jobs.

    AQE with skew-join splitting is on, times are UTC, the web UI is off,
    and streaming state lives in RocksDB (the deduplication state of the
    review streams grows with the number of distinct reviews). On a cluster,
    pass the cluster's master and leave partition sizing to AQE.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    The setting is read from the session. Only a local session without one gets
    a fresh folder of its own; a cluster session without one is an error,
    because a machine-local folder would be lost with its executor.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if root:
        return root.rstrip("/")
    master = spark.conf.get("spark.master", "")
    if not master.startswith("local"):
        raise ValueError(
            f"set {CHECKPOINT_CONF} to a shared folder; jobs write their tables and checkpoints there"
        )
    root = tempfile.mkdtemp(prefix="run-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the checkpoint root for tables a job stores."""
    return "/".join([checkpoint_root(spark), "revlens", *parts])


def fresh_work_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused path under the checkpoint root (one per call)."""
    return work_path(spark, *parts, uuid.uuid4().hex)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``SparkContext.checkpoint`` has a directory, and return it."""
    root = checkpoint_root(spark)
    try:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
    except Exception:
        spark.sparkContext.setCheckpointDir(root)
    return root


def is_local_path(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def local_exists(path: str) -> bool:
    p = path[len("file:"):] if path.startswith("file:") else path
    return os.path.exists(p)
