"""Continuous ingest of landed tracker pages with Structured Streaming.

Two streaming queries read the landing folder as pages arrive (late and
repeated rows included):

* ``ingest_pages`` merges the pages of every trigger into the stored task,
  employee and project tables, so these are current while the stream runs.
  Its state is the newest record of each task and run; by it, a late row of an
  older run never replaces a newer one.  A trigger reads the new pages and that
  state, not everything that has landed.
* ``fetch_health_stream`` keeps the per-fetch counts current as a stateful
  streaming aggregation over deduplicated pages.

Each trigger writes to folders of its own.  One that is repeated after a stop
finds what it had finished and goes on from there, so rows are neither lost nor
merged twice.  Only the folders of the last two triggers are read again.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffwise.functions.columns import ntz, run_stamp
from staffwise.operators import merge, pages
from staffwise.session import warehouse_dir
from staffwise.sources import fs
from staffwise.sources.tables import ISSUE_PAGES_SCHEMA, TableStore

_LANDED_COLUMNS = [
    "page_id", "run_id", "page_project_key", "key_from", "start_at", "status_code", "reason", "issue_count", "ended", "body",
    "position", "issue_key", "changed_at", "spent_seconds", "assignee_name", "status", "issue_type", "text",
    "employee_name", "assignee_code", "project_key", "project_code", "task_key",
]

# A pattern, since a stream takes a plain path only if it is a folder; this matches one file as well.
_STORED_PAGES = "{}/issue_pages.{{parquet}}"


def read_landing(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Stream the page files of a landing folder as they appear."""
    reader = spark.readStream.schema(ISSUE_PAGES_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(folder)


_PAGE_COLUMNS = ("page_id", "run_id", "page_project_key", "key_from", "start_at", "status_code", "reason", "issue_count", "ended")


def _landed_rows(batch: DataFrame) -> DataFrame:
    """The pages of one trigger, classified, as landed rows.

    One row per issue of a usable page; one row without a position per usable
    page without issues and per unusable page, which keeps its body.  ``ended``
    tells the last page of a fetch: it has no issues, or reaches the announced total.
    """
    usable = F.col("reason").isNull()
    page = F.when(usable, F.from_json("body", "struct<total:bigint, issues:array<string>>"))
    reached = F.col("start_at") + F.col("issue_count") >= page["total"]
    rows = (
        pages.classify_rows(batch)
        .withColumnRenamed("project_key", "page_project_key")
        .withColumn("ended", F.coalesce((F.col("issue_count") == 0) | reached, F.lit(False)))
        # Made in a step before the issues are listed, or each issue would carry the whole body along.
        .withColumn("kept_body", F.when(~usable, F.col("body")))
        .select(*_PAGE_COLUMNS, F.col("kept_body").alias("body"), F.posexplode_outer(page["issues"]).alias("position", "raw_issue"))
    )
    return pages.pseudonymise(pages.flatten_issues(rows, keep=(*_PAGE_COLUMNS, "body", "position"))).select(_LANDED_COLUMNS)


def _fetches(rows: DataFrame) -> DataFrame:
    """Per fetch, whether a request failed and whether its last page is there."""
    return rows.groupBy("run_id", "page_project_key", "key_from").agg(F.max("failed").alias("failed"), F.max("ended").alias("ended"))


def _newest(rows: DataFrame) -> DataFrame:
    """Per task and run, the record furthest down the pages."""
    place = ["start_at", "position"]
    best = F.max_by(F.struct(*place, *merge.TASK_INGESTED), F.struct(*place))
    return rows.groupBy("task_key", "run_id").agg(best.alias("r")).select("task_key", "run_id", "r.*")


def _after_trigger(spark: SparkSession, root: str, epoch: int) -> dict[str, DataFrame]:
    """The state after trigger ``epoch``: that of the trigger before it and the newly landed rows, reduced by key."""
    landed = fs.finished(spark, os.path.join(root, "landed", f"epoch={epoch}"))
    issues = landed.where(F.col("position").isNotNull())
    failed = F.col("status_code").isNull() | (F.col("status_code") != 200)
    named = pages.batch_dimensions(issues, "run_id")
    new = {
        "fetches": (landed.withColumn("failed", failed).select("run_id", "page_project_key", "key_from", "failed", "ended"), _fetches),
        "records": (issues.select("task_key", "run_id", "start_at", "position", *merge.TASK_INGESTED), _newest),
        "names": (named, DataFrame.distinct),
    }

    def reduced(name: str) -> DataFrame:
        rows, reduce = new[name]
        before = fs.finished(spark, os.path.join(root, name, f"epoch={epoch - 1}"))
        return reduce(rows if before is None else before.unionByName(rows))

    return {name: fs.built_once(spark, os.path.join(root, name, f"epoch={epoch}"), lambda name=name: reduced(name)) for name in new}


def _current(state: dict[str, DataFrame], all_landed: bool = False) -> tuple[DataFrame, DataFrame]:
    """Latest record per task, and the names, of the runs that count.

    A run counts once one of its fetches came to its end without a failure, as
    nothing that lands later can make it a skipped run.  With ``all_landed``, any
    fetch without a failure will do.
    """
    sound = ~F.col("failed") & (F.col("ended") | F.lit(all_landed))
    runs = state["fetches"].where(sound).select("run_id").distinct()
    records, names = (state[name].join(runs, "run_id", "left_semi") for name in ("records", "names"))
    return pages.latest_issue_state(records), names.drop("run_id").distinct()


def _merge_new(store: TableStore, now: tuple[DataFrame, DataFrame], before: tuple[DataFrame, DataFrame] | None) -> None:
    """Merge what ``now`` holds beyond ``before`` into new task, employee and project snapshots."""
    tasks, names = now if before is None else (new.subtract(old) for new, old in zip(now, before, strict=True))
    stamp = ntz(store.spark.range(1).select(run_stamp()).first()[0])
    if not tasks.isEmpty():
        store.write("tasks", merge.upsert_tasks(store.read("tasks"), tasks, stamp))
    if not names.isEmpty():
        store.write("employees", merge.upsert_employees(store.read("employees"), names, stamp))
        store.write("projects", merge.upsert_projects(store.read("projects"), names, stamp))


_STATE = ("fetches", "records", "names")


def _saved_state(spark: SparkSession, root: str, epoch: int) -> dict[str, DataFrame] | None:
    state = {name: fs.finished(spark, os.path.join(root, name, f"epoch={epoch}")) for name in _STATE}
    return None if None in state.values() else state


def ingest_pages(stream: DataFrame, store: TableStore, root: str, available_now: bool = True):
    """Start the query that keeps the tables of ``store`` current; returns the StreamingQuery.

    ``root`` keeps its progress: ``landed`` (every page's issues, and unusable
    pages with reason and body), the state, and the checkpoint.
    """
    spark = store.spark

    def merge_trigger(batch: DataFrame, epoch: int) -> None:
        fs.built_once(batch.sparkSession, os.path.join(root, "landed", f"epoch={epoch}"), lambda: _landed_rows(batch))
        before = _saved_state(spark, root, epoch - 1)
        _merge_new(store, _current(_after_trigger(spark, root, epoch)), before and _current(before))

    writer = stream.dropDuplicates(["page_id"]).writeStream.option("checkpointLocation", os.path.join(root, "checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.foreachBatch(merge_trigger).start()


def merge_remaining(store: TableStore, root: str) -> None:
    """Once every page has landed, merge the runs in which no fetch has a readable last page."""
    epochs = [int(name.removeprefix("epoch=")) for name in fs.list_names(store.spark, os.path.join(root, "names"))]
    state = _saved_state(store.spark, root, max(epochs)) if epochs else None
    if state:
        _merge_new(store, _current(state, all_landed=True), _current(state))


def quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Unusable pages that have landed so far, with reason and body."""
    return spark.read.parquet(os.path.join(root, "landed")).where(F.col("reason").isNotNull())


def fetch_health_stream(stream: DataFrame, sink_dir: str, checkpoint: str, available_now: bool = True):
    """Start the stateful per-fetch health aggregation.

    Each trigger writes the complete current table to ``sink_dir/epoch=<n>``;
    a replayed trigger finds its folder complete and leaves it.
    """
    health = pages.fetch_health(pages.classify_rows(stream.dropDuplicates(["page_id"])))

    def write_epoch(batch: DataFrame, epoch: int) -> None:
        target = os.path.join(sink_dir, f"epoch={epoch:012d}")
        if fs.exists(batch.sparkSession, os.path.join(target, "_SUCCESS")):
            return
        if fs.exists(batch.sparkSession, target):
            target = f"{target}.{uuid.uuid4().hex}"
        batch.write.mode("errorifexists").parquet(target)

    writer = health.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(write_epoch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def latest_epoch(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The newest complete health table written by ``fetch_health_stream``."""
    done = sorted(
        n for n in fs.list_names(spark, sink_dir)
        if n.startswith("epoch=") and fs.exists(spark, os.path.join(sink_dir, n, "_SUCCESS"))
    )
    if not done:
        return spark.createDataFrame([], "run_id int, project_key string, key_from bigint, pages bigint, "
                                         "issue_records bigint, failed boolean")
    return spark.read.parquet(os.path.join(sink_dir, done[-1]))


# ------------------------------------------------------------------ jobs


def stream_folder(spark: SparkSession, job: str, data_dir: str) -> str:
    """The folder where ``job`` keeps its progress and output for one landing folder.

    It is the same for every run, so a run after a stop goes on where the last one ended.
    """
    source = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return os.path.join(warehouse_dir(spark), "streams", job, source)


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-fetch health kept by a streaming aggregation over the landed pages."""
    root = stream_folder(spark, "fetch_health", data_dir)
    query = fetch_health_stream(
        read_landing(spark, _STORED_PAGES.format(data_dir)), os.path.join(root, "health"),
        os.path.join(root, "checkpoint"),
    )
    query.awaitTermination()
    return latest_epoch(spark, os.path.join(root, "health"))


def stream_ingest_tracker_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The task table that the stream keeps current, after it has read all pages in ``data_dir``."""
    root = stream_folder(spark, "ingest", data_dir)
    store = TableStore(spark, data_dir, os.path.join(root, "tables"))
    ingest_pages(read_landing(spark, _STORED_PAGES.format(data_dir)), store, root).awaitTermination()
    merge_remaining(store, root)
    return store.read("tasks").select(
        "task_key", "task_id", "changed_at", "spent_seconds", "project_code", "assignee_code", "status",
        "issue_type", "text",
    )
