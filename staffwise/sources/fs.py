"""Folder listing through Hadoop's FileSystem, so shared stores (HDFS, S3A, ...) work too."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def finished(spark: SparkSession, folder: str) -> DataFrame | None:
    """The table that ``built_once`` saved under ``folder``, or None if no build finished."""
    for name in sorted(list_names(spark, folder)):
        if exists(spark, f"{folder}/{name}/_SUCCESS"):
            return spark.read.parquet(f"{folder}/{name}")
    return None


def built_once(spark: SparkSession, folder: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The table saved under ``folder``, built and saved first if no earlier build finished.

    Every build writes to a folder of its own, so one that was stopped blocks
    no later one.
    """
    found = finished(spark, folder)
    if found is not None:
        return found
    path = f"{folder}/{uuid.uuid4().hex}"
    build().write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
