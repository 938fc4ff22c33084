"""Intermediate tables in the cluster's shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from staffwise.session import ensure_checkpoint_dir


def shared_path(spark: SparkSession, purpose: str) -> str:
    """A fresh path in the folder that ``spark.checkpoint.dir`` names."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet to shared storage and read it back.

    The table cuts the lineage, so later steps neither repeat the work nor lose
    it with an executor.
    """
    path = shared_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
