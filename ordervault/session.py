"""Spark session settings and shared storage locations.

Every job in this package is a lazy DataFrame plan; the session decides how it
runs. The settings below are the ones the plans are written against: adaptive
execution (partition coalescing and skew-join splitting), UTC session time and
ANSI arithmetic, so that decimal overflow raises instead of wrapping. Spark
also removes a checkpoint's files once no DataFrame refers to it, so the
rounds of a long graph loop do not pile up in the shared checkpoint folder.

Jobs that write tables (replication, publishing, streaming sinks) write under a
shared folder taken from the session's ``spark.checkpoint.dir``. On a cluster
that folder is the shared storage the cluster names; it is never a
machine-local temporary folder. Only when the setting is absent (a laptop or a
test) do we pick a fresh local folder ourselves.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every plan in the package assumes.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "ordervault",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the package's settings.

    On a cluster, leave ``master`` unset and let spark-submit choose it; size
    ``shuffle_partitions`` so one shuffle partition is roughly 128-256 MB of
    the largest shuffled table (AQE coalesces smaller ones at run time).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, choosing a local one only if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to storage that all executors share")
        configured = tempfile.mkdtemp(prefix="ordervault-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def shared_root(spark: SparkSession) -> str:
    """The shared folder for tables this package writes (see module docstring)."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    ckpt = ensure_checkpoint_dir(spark)
    # getCheckpointDir adds a per-application sub-folder; write beside it.
    return ckpt.rstrip("/").rsplit("/", 1)[0]


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared root, unique to this run and purpose."""
    return f"{shared_root(spark)}/ordervault/{purpose}-{uuid.uuid4().hex[:12]}"
