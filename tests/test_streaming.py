"""Streaming ingest: pages land in landed_at order across several triggers,
with a stop and restart in between; the end state equals the batch jobs."""

from __future__ import annotations

import json
import os
from datetime import datetime

from pyspark.sql import Window
from pyspark.sql import functions as F

from staffwise.plans import ingest as I
from staffwise.sources.tables import ISSUE_PAGES_SCHEMA, TableStore
from staffwise.streaming import pages as SP
from tests.conftest import data_root


def _land_in_slices(spark, data_dir, landing, slices=4):
    """Write the page table as files in landed_at order (a made-up arrival schedule for the test)."""
    pages = spark.read.parquet(os.path.join(data_dir, "issue_pages.parquet"))
    ordered = pages.withColumn("_slice", F.ntile(slices).over(Window.orderBy("landed_at", "page_id")))
    files = []
    for i in range(1, slices + 1):
        path = os.path.join(landing, f"slice-{i}")
        ordered.where(F.col("_slice") == i).drop("_slice").coalesce(1).write.parquet(path)
        files.append(path)
    return files


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_stream_jobs_resume_where_they_stopped(spark, small_dir, tmp_path):
    """The registered jobs run over a landing folder that grows between two runs."""
    staged = _land_in_slices(spark, small_dir, str(tmp_path / "staged"), slices=2)
    source = tmp_path / "source"
    (source / "issue_pages.parquet").mkdir(parents=True)
    for name in ("tasks", "employees", "projects"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(str(source / f"{name}.parquet"))
    for i, folder in enumerate(staged):
        for name in os.listdir(folder):
            if name.endswith(".parquet"):
                os.link(os.path.join(folder, name), source / "issue_pages.parquet" / f"part-{i}-{name}")
        health = SP.stream_fetch_health(spark, str(source))
        merged = SP.stream_ingest_tracker_pages(spark, str(source))
    want = I.ingest_fetch_health(spark, small_dir)
    assert _rows(health, want.columns) == _rows(want, want.columns)
    columns = ["task_key", "changed_at", "spent_seconds", "project_code", "assignee_code", "status", "text"]
    assert _rows(merged, columns) == _rows(I.ingest_tracker_pages(spark, small_dir), columns)
    landed = spark.read.parquet(os.path.join(SP.stream_folder(spark, "ingest", str(source)), "landed"))
    assert landed.count() == landed.select("page_id", "position").distinct().count()


def test_stream_survives_restart_and_matches_batch(spark, sf_dir, tmp_path):
    slices = _land_in_slices(spark, sf_dir, str(tmp_path / "staged"))
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    root, store = str(tmp_path / "ingest"), TableStore(spark, sf_dir, str(tmp_path / "tables"))
    health_sink, health_checkpoint = str(tmp_path / "health"), str(tmp_path / "health_checkpoint")
    ids = {}
    for i, folder in enumerate(slices):
        for name in os.listdir(folder):
            if name.endswith(".parquet"):
                os.link(os.path.join(folder, name), os.path.join(landing, f"part-{i}-{name}"))
        # Each slice is one run of the queries: a stop after every slice, a restart from the checkpoints.
        SP.ingest_pages(SP.read_landing(spark, landing), store, root).awaitTermination()
        SP.fetch_health_stream(SP.read_landing(spark, landing), health_sink, health_checkpoint).awaitTermination()
        # A task keeps the id that it was given first.
        now = {r["task_key"]: r["task_id"] for r in store.read("tasks").select("task_key", "task_id").collect()}
        assert ids.items() <= now.items() and len(set(now.values())) == len(now)
        ids = now
    # A replay with nothing new changes nothing.
    tables = store.latest_path("tasks")
    SP.ingest_pages(SP.read_landing(spark, landing), store, root).awaitTermination()
    SP.merge_remaining(store, root)
    assert store.latest_path("tasks") == tables

    batch_health = I.ingest_fetch_health(spark, sf_dir)
    cols = batch_health.columns
    assert _rows(SP.latest_epoch(spark, health_sink), cols) == _rows(batch_health, cols)

    batch_store = TableStore(spark, sf_dir, str(tmp_path / "batch_tables"))
    batch = I.ingest_stage(spark, spark.read.parquet(f"{sf_dir}/issue_pages.parquet"), batch_store, str(tmp_path / "batch"))
    cols = ["task_key", "changed_at", "spent_seconds", "project_code", "assignee_code", "status", "issue_type", "text"]
    assert sorted(_rows(store.read("tasks"), cols), key=repr) == sorted(_rows(batch.tasks, cols), key=repr)
    for table, cols in (("employees", ["employee_name", "employee_code", "is_active"]), ("projects", ["project_name", "project_code"])):
        assert sorted(map(repr, store.read(table).select(cols).collect())) == sorted(map(repr, getattr(batch, table).select(cols).collect()))
    stored_ids = {r["task_key"]: r["task_id"] for r in spark.read.parquet(f"{sf_dir}/tasks.parquet").select("task_key", "task_id").collect()}
    assert stored_ids.items() <= ids.items()
    assert SP.quarantine(spark, root).select("page_id").distinct().count() == I.validate_issue_pages(spark, sf_dir).count()


def test_tables_are_current_after_each_trigger(spark, small_dir, tmp_path):
    """Pages made up for the test: a late older run, a run that fails in the end, a newer run."""
    landing, root = str(tmp_path / "landing"), str(tmp_path / "ingest")
    store = TableStore(spark, small_dir, str(tmp_path / "tables"))
    at = datetime(2026, 1, 1)

    def land(*replies):
        rows = []
        for page_id, run, start, status, spent in replies:
            issues = [] if spent is None else [{"key": "MADEUP-1", "fields": {"timespent": spent, "project": {"key": "MADEUP"}}}]
            body = json.dumps({"startAt": start, "total": 2, "issues": issues}) if status == 200 else "no"
            rows.append((page_id, run, "MADEUP", 0, start, 100, at, at, status, None, body))
        spark.createDataFrame(rows, ISSUE_PAGES_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        SP.ingest_pages(SP.read_landing(spark, landing), store, root).awaitTermination()
        found = store.read("tasks").where(F.col("task_key").endswith("-1") & F.col("spent_seconds").between(1001, 1005))
        return [r["spent_seconds"] for r in found.collect()]

    assert land((1, 2, 0, 200, 1002), (2, 2, 1, 200, None)) == [1002]
    assert land((3, 1, 0, 200, 1001), (4, 1, 1, 200, None)) == [1002]
    # Nobody knows yet whether run 3 will fail, and then it does.
    assert land((5, 3, 0, 200, 1003)) == [1002]
    assert land((6, 3, 1, 500, None), (5, 3, 0, 200, 1003)) == [1002]
    # The last page of run 4 cannot be read, so its records count only when all pages are known to be there.
    assert land((7, 4, 0, 200, 1004)) == [1002]
    SP.merge_remaining(store, root)
    assert store.read("tasks").where("spent_seconds = 1004").count() == 1
    # This page reaches the announced total, so no empty page need follow.
    assert land((8, 5, 1, 200, 1005)) == [1005]


def test_issues_of_a_trigger_do_not_carry_their_page_body(spark, small_dir):
    """Else every issue would pass on the text of all issues of its page."""
    plan = SP._landed_rows(I._pages(spark, small_dir))._jdf.queryExecution().executedPlan().toString()
    listing = next(line for line in plan.splitlines() if "Generate posexplode" in line)
    carried = [column.split("#")[0] for column in listing.rsplit("[", 2)[1].split(", ")]
    assert "page_id" in carried and "body" not in carried
