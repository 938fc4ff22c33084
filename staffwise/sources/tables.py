"""Stored tables: schemas, readers and never-overwrite snapshot writers.

Tables are Parquet folders.  A job that changes a table writes a new snapshot
next to the old ones instead of overwriting the folder it reads, so a failed
or repeated run never destroys its own input.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from staffwise.sources import fs

SKILL_LEVEL = T.StructType([
    T.StructField("skill", T.StringType()),
    T.StructField("level", T.DoubleType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])
TASK_SKILL = T.StructType([
    T.StructField("skill", T.StringType()),
    T.StructField("hours", T.DoubleType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])
CANDIDATE = T.StructType([
    T.StructField("employee_code", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])

TASKS_SCHEMA = T.StructType([
    T.StructField("task_id", T.LongType()),
    T.StructField("task_key", T.StringType()),
    T.StructField("changed_at", T.TimestampNTZType()),
    T.StructField("spent_seconds", T.LongType()),
    T.StructField("spent_hours", T.DoubleType()),
    T.StructField("estimated_hours", T.DoubleType()),
    T.StructField("on_estimate", T.BooleanType()),
    T.StructField("project_code", T.StringType()),
    T.StructField("assignee_code", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("issue_type", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("candidates", T.ArrayType(CANDIDATE)),
    T.StructField("skills", T.ArrayType(TASK_SKILL)),
    T.StructField("assignee_in_candidates", T.BooleanType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])
EMPLOYEES_SCHEMA = T.StructType([
    T.StructField("employee_id", T.LongType()),
    T.StructField("employee_code", T.StringType()),
    T.StructField("employee_name", T.StringType()),
    T.StructField("skills", T.ArrayType(SKILL_LEVEL)),
    T.StructField("is_active", T.BooleanType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])
PROJECTS_SCHEMA = T.StructType([
    T.StructField("project_id", T.LongType()),
    T.StructField("project_code", T.StringType()),
    T.StructField("project_name", T.StringType()),
    T.StructField("required_skills", T.ArrayType(SKILL_LEVEL)),
    T.StructField("updated_at", T.TimestampNTZType()),
])
ISSUE_PAGES_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("run_id", T.IntegerType()),
    T.StructField("project_key", T.StringType()),
    T.StructField("key_from", T.LongType()),
    T.StructField("start_at", T.IntegerType()),
    T.StructField("max_results", T.IntegerType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("error", T.StringType()),
    T.StructField("body", T.StringType()),
])
TASK_LABELS_SCHEMA = T.StructType([
    T.StructField("task_key", T.StringType()),
    T.StructField("skills", T.StringType()),
])

SCHEMAS = {
    "tasks": TASKS_SCHEMA,
    "employees": EMPLOYEES_SCHEMA,
    "projects": PROJECTS_SCHEMA,
    "issue_pages": ISSUE_PAGES_SCHEMA,
    "task_labels": TASK_LABELS_SCHEMA,
}

_SNAPSHOT = re.compile(r"^snapshot=(\d+)$")


def table_path(data_dir: str, name: str) -> str:
    """Path of a table stored as ``<data_dir>/<name>.parquet``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema.

    Parquet gives column pruning and filter pushdown: callers select what
    they need and Catalyst pushes it into the scan.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class TableStore:
    """Versioned table snapshots over a read-only base folder.

    ``read(name)`` returns the newest snapshot written to ``warehouse`` or,
    when there is none, the base table.  ``write(name, df)`` adds snapshot
    ``n + 1`` and refuses to replace an existing folder.
    """

    def __init__(self, spark: SparkSession, base_dir: str, warehouse: str):
        self.spark = spark
        self.base_dir = base_dir
        self.warehouse = warehouse

    def _versions(self, name: str, finished: bool = True) -> list[int]:
        folder = os.path.join(self.warehouse, name)
        found = []
        for entry in fs.list_names(self.spark, folder):
            m = _SNAPSHOT.match(entry)
            if m and (not finished or fs.exists(self.spark, os.path.join(folder, entry, "_SUCCESS"))):
                found.append(int(m.group(1)))
        return sorted(found)

    def latest_path(self, name: str) -> str:
        versions = self._versions(name)
        if versions:
            return os.path.join(self.warehouse, name, f"snapshot={versions[-1]}")
        return table_path(self.base_dir, name)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.latest_path(name))

    def write(self, name: str, df: DataFrame) -> str:
        """Write ``df`` as the next snapshot of ``name`` and return its path.

        Folders that a stopped write left behind keep their number.
        """
        versions = self._versions(name, finished=False)
        nxt = (versions[-1] + 1) if versions else 1
        path = os.path.join(self.warehouse, name, f"snapshot={nxt}")
        df.select([f.name for f in SCHEMAS[name].fields]).write.mode("errorifexists").parquet(path)
        return path

    def rows(self, name: str) -> int:
        """Rows of the newest version, from the counts that writing left in the Parquet footers."""
        return self.spark.read.parquet(self.latest_path(name)).count()
