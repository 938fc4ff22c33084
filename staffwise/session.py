"""Spark session settings the jobs rely on.

The jobs are written for large clusters: adaptive execution coalesces small
shuffles and splits skewed join partitions at run time, timestamps are kept
as wall clock without zone, and lineage is cut into the cluster's shared
checkpoint folder (``spark.checkpoint.dir``), never into machine-local space.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

# Settings every job assumes; callers may override any of them.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
    # Stream deduplication must remember every page id ever seen; RocksDB keeps
    # that state on local disk with checkpointed snapshots instead of the heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "staffwise", conf: dict | None = None) -> SparkSession:
    """Create or fetch a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """Return the shared checkpoint folder the cluster names.

    The folder comes from ``spark.checkpoint.dir``.  Only when the session
    names none (a local test session) is ``fallback`` used, and it must be
    given explicitly.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    chosen = configured or fallback
    if not chosen:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for it")
    sc.setCheckpointDir(chosen)
    return sc.getCheckpointDir() or chosen


def warehouse_dir(spark: SparkSession) -> str:
    """The folder where jobs keep table snapshots, reports and caches.

    ``spark.staffwise.warehouse`` when set, else a ``staffwise`` folder in the
    shared checkpoint folder, so that every executor and later runs see it.
    """
    base = spark.conf.get("spark.staffwise.warehouse", None)
    if base:
        return base
    ensure_checkpoint_dir(spark)
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = os.path.dirname(_strip_scheme(spark.sparkContext.getCheckpointDir()))
    return os.path.join(_strip_scheme(root), "staffwise")


def _strip_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path
