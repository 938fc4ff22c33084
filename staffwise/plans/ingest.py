"""Stage 1 jobs: landed tracker pages -> pseudonymised tasks, employees and projects.

``ingest_stage`` is the full job: it quarantines unusable pages with their
reason, reports fetch and run health, skips runs whose fetches all failed,
writes the flattened records once (so every later step reads Parquet instead
of re-parsing page bodies), merges the latest record per key into the stored
tables, writes new snapshots and reports constraint violations.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffwise.functions.columns import ntz, run_stamp
from staffwise.operators import effort, merge, names, pages, reconcile, replies
from staffwise.session import warehouse_dir
from staffwise.sources import fs
from staffwise.sources.tables import TableStore, read_table


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "issue_pages")


def _index(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.page_index(_pages(spark, data_dir))


def _records(spark: SparkSession, data_dir: str, once: bool) -> DataFrame:
    """Flattened, pseudonymised issues of usable pages of runs not skipped.

    With ``once``, repeated page rows give their records once (the flattened
    records are deduplicated, never the raw bodies); without it, repeats are
    left for an aggregation that absorbs them.
    """
    raw = _pages(spark, data_dir)
    rows = pages.issue_rows(pages.usable_pages(pages.classify_rows(raw), pages.skipped_runs(raw)))
    records = pages.pseudonymise(pages.flatten_issues(rows))
    return records.dropDuplicates(["page_id", "position"]) if once else records


def validate_issue_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unusable page rows, one per page id, with the reason; the rows are kept, body included, in a folder of their own."""
    folder = os.path.join(warehouse_dir(spark), "runs", uuid.uuid4().hex, "quarantine")
    return quarantine_pages(_pages(spark, data_dir), folder)


def quarantine_pages(landed: DataFrame, folder: str) -> DataFrame:
    """Save the unusable rows of ``landed`` in ``folder`` and return one row per page id without the body."""
    unusable = pages.quarantined_pages(pages.classify_rows(landed))
    unusable.write.mode("errorifexists").parquet(folder)
    return pages.validate_issue_pages(landed.sparkSession.read.parquet(folder)).dropDuplicates(["page_id"])


def ingest_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fetch: pages, issue records received and whether it failed."""
    return pages.fetch_health(_index(spark, data_dir))


def run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: fetches, failed fetches, issue records and whether the run is skipped."""
    return pages.run_health(pages.fetch_health(_index(spark, data_dir)))


def flatten_issue_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed fields of every issue on usable pages of runs that are not skipped."""
    return _records(spark, data_dir, once=True).select(
        "run_id", "page_id", "position", "issue_key", "changed_at", "spent_seconds", "project_key",
        "assignee_name", "status", "issue_type", "text",
    )


def extract_description_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain text of each issue's rich-text description on usable pages."""
    usable = pages.classify_rows(_pages(spark, data_dir)).where(F.col("reason").isNull())
    return pages.description_texts(pages.issue_rows(usable)).dropDuplicates(["page_id", "position"])


def pseudonymise_issue_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flattened records with clear names replaced by codes and keys rewritten."""
    return _records(spark, data_dir, once=True).select(
        "page_id", "position", "run_id", "task_key", "project_code", "employee_name", "assignee_code"
    )


def latest_issue_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch an ingest merges: one current record per task key."""
    return pages.latest_issue_state(_records(spark, data_dir, once=False))


def batch_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct employee and project (code, clear name) pairs named in the records."""
    return pages.batch_dimensions(_records(spark, data_dir, once=False))


def check_table_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key, not-null and foreign-key violations of the stored tables."""
    return merge.check_constraints(
        read_table(spark, data_dir, "tasks"),
        read_table(spark, data_dir, "employees"),
        read_table(spark, data_dir, "projects"),
    )


# ------------------------------------------------------------------ the stage


@dataclass
class IngestResult:
    tasks: DataFrame
    employees: DataFrame
    projects: DataFrame
    quarantine: DataFrame
    runs: DataFrame
    violations: DataFrame
    run_dir: str


def ingest_stage(spark: SparkSession, issue_pages: DataFrame, store: TableStore, run_dir: str,
                 then: Callable[[DataFrame], DataFrame] | None = None) -> IngestResult:
    """Ingest landed pages into new snapshots of the stored tables.

    Writes, under ``run_dir``: ``landed`` (what one reading of the page
    bodies gives), ``page_log`` (one classified row per landed row; bodies
    kept only for unusable pages), ``quarantine`` (unusable pages with
    reason and body), ``runs`` (run health; skipped runs contribute
    nothing), ``records`` (flattened, pseudonymised issues) and
    ``violations`` (constraint report); and new tasks, employees and
    projects snapshots in ``store``.

    Page bodies are read once and never shuffled: each landed row is
    classified and its issues are flattened where it lies, and only page
    metadata is deduplicated.  Repeated page rows only repeat identical
    records, which the per-key ``max_by`` and the distinct dimensions
    absorb, so they are not removed from the
    bodies.  Inputs are the store's current snapshots, which are never
    overwritten, so a rerun after a stop gives the same tables.  ``then``,
    when given, transforms the merged tasks before they are written, so a
    follow-up step (re-estimation) lands in the same snapshot.
    """
    stamp = ntz(spark.range(1).select(run_stamp()).first()[0])

    landed_path = os.path.join(run_dir, "landed")
    pages.landed_issues(issue_pages).write.mode("errorifexists").parquet(landed_path)
    landed = spark.read.parquet(landed_path)

    log_path = os.path.join(run_dir, "page_log")
    landed.where(F.col("page").isNotNull()).select("page.*").write.mode("errorifexists").parquet(log_path)
    page_log = spark.read.parquet(log_path)
    index = page_log.drop("body", "error").dropDuplicates(["page_id"])

    quarantine_path = os.path.join(run_dir, "quarantine")
    pages.quarantined_pages(page_log.where(F.col("reason").isNotNull()).dropDuplicates(["page_id"])).write.mode(
        "errorifexists"
    ).parquet(quarantine_path)
    runs_path = os.path.join(run_dir, "runs")
    pages.run_health(pages.fetch_health(index)).write.mode("errorifexists").parquet(runs_path)
    runs = spark.read.parquet(runs_path)

    records_path = os.path.join(run_dir, "records")
    issues = landed.where(F.col("position").isNotNull()).drop("page")
    pages.of_kept_runs(issues, runs).write.mode("errorifexists").parquet(records_path)
    records = spark.read.parquet(records_path)

    dims = pages.batch_dimensions(records)
    stored_tasks, stored_emps, stored_projs = store.read("tasks"), store.read("employees"), store.read("projects")
    tasks = merge.upsert_tasks(stored_tasks, pages.latest_issue_state(records), stamp)
    if then is not None:
        tasks = then(tasks)
    employees = merge.upsert_employees(stored_emps, dims, stamp)
    projects = merge.upsert_projects(stored_projs, dims, stamp)
    tasks_path = store.write("tasks", tasks)
    emps_path = store.write("employees", employees)
    projs_path = store.write("projects", projects)
    tasks = spark.read.parquet(tasks_path)
    employees = spark.read.parquet(emps_path)
    projects = spark.read.parquet(projs_path)

    violations_path = os.path.join(run_dir, "violations")
    merge.check_constraints(tasks, employees, projects).write.mode("errorifexists").parquet(violations_path)
    return IngestResult(
        tasks=tasks,
        employees=employees,
        projects=projects,
        quarantine=spark.read.parquet(quarantine_path),
        runs=runs,
        violations=spark.read.parquet(violations_path),
        run_dir=run_dir,
    )


def _fresh_store(spark: SparkSession, data_dir: str) -> tuple[TableStore, str]:
    """A new warehouse folder over the given tables, so each call starts from them."""
    root = os.path.join(warehouse_dir(spark), "runs", uuid.uuid4().hex)
    return TableStore(spark, data_dir, os.path.join(root, "tables")), os.path.join(root, "ingest")


def ingest_tracker_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 1 over the tables in ``data_dir``: the merged task table it writes."""
    store, run_dir = _fresh_store(spark, data_dir)
    result = ingest_stage(spark, _pages(spark, data_dir), store, run_dir)
    return result.tasks.select(*merge.TASK_COLUMNS)


def merge_employee_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored employees upserted with the ingested ones; writes a new employees snapshot."""
    store, _ = _fresh_store(spark, data_dir)
    dims = pages.batch_dimensions(_records(spark, data_dir, once=False))
    path = store.write("employees", merge.upsert_employees(store.read("employees"), dims))
    return spark.read.parquet(path).select(*merge.EMPLOYEE_COLUMNS)


def merge_project_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored projects upserted with the ingested ones; writes a new projects snapshot."""
    store, _ = _fresh_store(spark, data_dir)
    dims = pages.batch_dimensions(_records(spark, data_dir, once=False))
    path = store.write("projects", merge.upsert_projects(store.read("projects"), dims))
    return spark.read.parquet(path).select(*merge.PROJECT_COLUMNS)


def refresh_estimates_from_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the pages, then re-estimate effort on the merged tasks and write that snapshot."""
    store, run_dir = _fresh_store(spark, data_dir)
    result = ingest_stage(spark, _pages(spark, data_dir), store, run_dir, then=effort.estimate_effort)
    return result.tasks.select("task_key", "task_id", "spent_hours", "estimated_hours", "on_estimate")


# ------------------------------------------------------------------ fetching


def fetch_and_ingest(spark: SparkSession, fetch: Callable[[], DataFrame], store: TableStore, run_dir: str) -> IngestResult:
    """Fetch issues and ingest them in one job.

    ``fetch`` makes the requests and gives one landed-page row per reply: from the
    live tracker (``read_tracker_pages``) or from recorded pages
    (``replayed_fetches``).  Replies are saved under ``run_dir/replies`` before
    anything else reads them, so no later step asks the tracker again.
    ``run_dir/page_log`` then logs every request with its status and number of
    issues, and ``run_dir/runs`` tells which runs were skipped because all fetches
    failed.
    """
    path = os.path.join(run_dir, "replies")
    fetch().write.mode("errorifexists").parquet(path)
    return ingest_stage(spark, spark.read.parquet(path), store, run_dir)


def fetch_and_ingest_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Make every fetch of the landed pages again, with those pages as the tracker, and ingest the replies."""
    store, run_dir = _fresh_store(spark, data_dir)
    result = fetch_and_ingest(spark, lambda: replies.replayed_fetches(_pages(spark, data_dir)), store, run_dir)
    return result.tasks.select("task_key", "task_id", *merge.TASK_INGESTED)


def reconcile_tasks_with_tracker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which stored tasks the tracker still lists, and which were removed there."""
    _, run_dir = _fresh_store(spark, data_dir)
    listed = fs.built_once(spark, os.path.join(run_dir, "listed"), lambda: reconcile.listed_keys(_pages(spark, data_dir)))
    return reconcile.reconcile_tasks(read_table(spark, data_dir, "tasks"), listed)


def mask_names_in_task_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace employees' names inside task texts by their codes; writes a new tasks snapshot."""
    store, run_dir = _fresh_store(spark, data_dir)
    masked = fs.built_once(spark, os.path.join(run_dir, "masked"), lambda: names.mask_names(store.read("tasks"), store.read("employees")))
    store.write("tasks", masked)
    return masked.select("task_id", "text", "names_masked")
