"""Hand labels kept as a CSV file with a header: task key, then pipe-separated skills."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staffwise.operators.labels import read_hand_labels, require_rows
from staffwise.sources import fs

LABELS_CSV_SCHEMA = "task_key string, skills string"


def read_labels_csv(spark: SparkSession, path: str) -> DataFrame:
    """(task_key, labels) from a label CSV; fails when the file is missing or holds no rows."""
    if not fs.exists(spark, path):
        raise FileNotFoundError(path)
    raw = spark.read.csv(path, header=True, schema=LABELS_CSV_SCHEMA)
    return read_hand_labels(require_rows(raw, f"label file {path}"))
