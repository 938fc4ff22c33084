"""Landed tracker pages: validation, fetch health, flattening and pseudonymisation.

A page row is one request of a fetch (run, project, key range).  Rows may
repeat (same ``page_id``) and land late; every operator first keeps one row
per ``page_id`` and never depends on landing order.  Bodies are parsed once
strictly (``try_parse_json``) to classify them, and usable ones once more
into raw issue strings, from which typed fields are read JVM-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffwise.functions.columns import code_of, mask_key, normalise_name, parse_changed_at
from staffwise.functions.richtext import description_text

FETCH_KEY = ["run_id", "project_key", "key_from"]

_ISSUE_SCHEMA = (
    "struct<key:string, fields:struct<statuscategorychangedate:string, timespent:bigint,"
    " project:struct<key:string>, assignee:struct<displayName:string>, status:struct<name:string>,"
    " issuetype:struct<name:string>, summary:string>>"
)


def distinct_pages(pages: DataFrame) -> DataFrame:
    """One row per ``page_id`` (repeats are exact copies)."""
    return pages.dropDuplicates(["page_id"])


def classify_pages(pages: DataFrame) -> DataFrame:
    """Add ``reason`` (null when usable) and ``issue_count`` to each distinct page row.

    Usable: status 200 and a body that is a JSON object whose ``issues`` is an array.
    """
    return classify_rows(distinct_pages(pages))


def classify_rows(pages: DataFrame) -> DataFrame:
    """``classify_pages`` without removing repeated rows (a narrow, per-row step).

    A usable body is parsed once: only one without an ``issues`` array is parsed
    again, to tell whether it is JSON at all.  Of the issues only their number is
    wanted, so they are read as flags (null for an object) and never copied.
    """
    parsed = F.try_parse_json(F.col("body"))
    issues = F.try_variant_get(parsed, "$.issues", "array<boolean>")
    return (
        pages
        .withColumn("_issues", F.when(F.col("status_code") == 200, issues))
        .withColumn(
            "reason",
            F.when(F.col("status_code").isNull(), F.lit("transport_error"))
            .when(F.col("status_code") != 200, F.lit("http_status"))
            .when(F.col("_issues").isNull() & parsed.isNull(), F.lit("unparseable"))
            .when(F.col("_issues").isNull(), F.lit("no_issues")),
        )
        .withColumn("issue_count", F.when(F.col("reason").isNull(), F.size("_issues")).cast("long"))
        .drop("_issues")
    )


def page_index(pages: DataFrame) -> DataFrame:
    """One classified row per ``page_id`` without the body.

    Rows are classified where they are (a narrow step) and only the small
    page metadata is shuffled to remove repeats.
    """
    return classify_rows(pages).drop("body", "error").dropDuplicates(["page_id"])


def quarantined_pages(classified: DataFrame) -> DataFrame:
    """Unusable page rows with their reason, body included."""
    return classified.where(F.col("reason").isNotNull()).drop("issue_count")


def validate_issue_pages(classified: DataFrame) -> DataFrame:
    return quarantined_pages(classified).select(
        "page_id", "run_id", "project_key", "key_from", "start_at", "status_code", "reason"
    )


def fetch_health(classified: DataFrame) -> DataFrame:
    """Per fetch: distinct pages, issue records on usable pages, and whether any request failed."""
    failed_row = F.col("status_code").isNull() | (F.col("status_code") != 200)
    return classified.groupBy(*FETCH_KEY).agg(
        F.count(F.lit(1)).alias("pages"),
        F.coalesce(F.sum("issue_count"), F.lit(0)).cast("long").alias("issue_records"),
        F.max(failed_row).alias("failed"),
    )


def run_health(fetches: DataFrame) -> DataFrame:
    """Per run: fetches, failed fetches, issue records and whether every fetch failed."""
    return (
        fetches.groupBy("run_id")
        .agg(
            F.count(F.lit(1)).alias("fetches"),
            F.count_if("failed").alias("failed_fetches"),
            F.sum("issue_records").cast("long").alias("issue_records"),
        )
        .withColumn("skipped", F.col("failed_fetches") == F.col("fetches"))
    )


def skipped_runs(pages: DataFrame) -> DataFrame:
    """(run_id, skipped) from status codes alone; bodies are not read.

    A fetch failed when any of its requests did; a run is skipped when all of
    its fetches failed.  Both are any/all tests, so repeated rows change
    nothing and need not be removed first.
    """
    failed_row = F.col("status_code").isNull() | (F.col("status_code") != 200)
    fetches = pages.groupBy(*FETCH_KEY).agg(F.max(failed_row).alias("failed"))
    return fetches.groupBy("run_id").agg(F.min("failed").alias("skipped"))


def of_kept_runs(rows: DataFrame, runs: DataFrame) -> DataFrame:
    """``rows`` of runs that are not skipped.

    The run ids go to every task: there are few runs, and dealing pages by run
    would send all bodies of a run to one task.
    """
    return rows.join(F.broadcast(runs.where(~F.col("skipped")).select("run_id")), "run_id", "left_semi")


def usable_pages(classified: DataFrame, runs: DataFrame) -> DataFrame:
    """Usable pages of runs that are not skipped (a run with some failed fetches keeps its pages).

    ``classified`` may be per landed row: usability is a property of the row
    itself, so bodies are filtered where they lie instead of being joined.
    """
    return of_kept_runs(classified.where(F.col("reason").isNull()), runs)


def issue_rows(usable: DataFrame) -> DataFrame:
    """One row per issue of each usable page: page columns, 0-based position and raw issue JSON."""
    raw = F.from_json("body", "struct<issues:array<string>>")
    return usable.select(
        "run_id", "page_id", "project_key", "start_at", F.posexplode(raw["issues"]).alias("position", "raw_issue")
    ).withColumn("position", F.col("position").cast("int"))


def flatten_issues(rows: DataFrame, keep: tuple[str, ...] = ("run_id", "page_id", "position", "start_at")) -> DataFrame:
    """Typed task fields of each issue, with the ingest's date, time and text rules."""
    issue = F.from_json("raw_issue", _ISSUE_SCHEMA)
    fields = issue["fields"]
    return rows.select(
        *keep,
        issue["key"].alias("issue_key"),
        parse_changed_at(fields["statuscategorychangedate"]).alias("changed_at"),
        F.coalesce(fields["timespent"], F.lit(0).cast("long")).alias("spent_seconds"),
        fields["project"]["key"].alias("project_key"),
        F.coalesce(fields["assignee"]["displayName"], F.lit("")).alias("assignee_name"),
        F.coalesce(fields["status"]["name"], F.lit("")).alias("status"),
        F.coalesce(fields["issuetype"]["name"], F.lit("")).alias("issue_type"),
        F.concat(F.coalesce(fields["summary"], F.lit("")), F.lit("\n"), description_text(F.col("raw_issue"))).alias(
            "text"
        ),
    )


def landed_issues(landed: DataFrame) -> DataFrame:
    """Every landed page row, classified, and the flattened, pseudonymised issues of usable ones, from one reading of the bodies.

    One row per issue; a page row without issues, or unusable, has one row without a
    position.  ``page`` is the classified page row; the first of its rows has it, with
    the body if it is unusable.
    """
    usable = F.col("reason").isNull()
    classified = classify_rows(landed)
    kept = F.struct(*(F.when(~usable, F.col(c)).alias(c) if c == "body" else F.col(c) for c in classified.columns))
    raw = F.when(usable, F.from_json("body", "struct<issues:array<string>>")["issues"])
    # Made in a step before the issues are listed, or each issue would carry the whole body along.
    paged = classified.withColumn("page", kept)
    rows = paged.select("run_id", "page_id", "start_at", "page", F.posexplode_outer(raw).alias("position", "raw_issue"))
    first = F.coalesce(F.col("position"), F.lit(0)) == 0
    rows = rows.withColumn("page", F.when(first, F.col("page")))
    return pseudonymise(flatten_issues(rows, keep=("run_id", "page_id", "position", "start_at", "page")))


def description_texts(rows: DataFrame) -> DataFrame:
    issue = F.from_json("raw_issue", "struct<key:string>")
    return rows.select(
        "page_id", "position", issue["key"].alias("issue_key"), description_text(F.col("raw_issue")).alias("description_text")
    )


def pseudonymise(flat: DataFrame) -> DataFrame:
    """Replace clear names by codes and rewrite the issue key with the project code."""
    name = normalise_name("assignee_name")
    return (
        flat.withColumn("employee_name", F.nullif(name, F.lit("")))
        .withColumn("assignee_code", code_of("employee_name"))
        .withColumn("project_code", code_of(F.nullif(F.col("project_key"), F.lit(""))))
        .withColumn("task_key", mask_key("issue_key", "project_key", "project_code"))
    )


def latest_issue_state(records: DataFrame) -> DataFrame:
    """One record per task key: highest run, then highest page offset, then highest position.

    ``max_by`` aggregates partially before the shuffle, so a key repeated
    across many runs never gathers its rows in one place.
    """
    cols = ["run_id", "changed_at", "spent_seconds", "project_code", "assignee_code", "status", "issue_type", "text"]
    best = F.max_by(F.struct(*cols), F.struct("run_id", "start_at", "position"))
    return records.groupBy("task_key").agg(best.alias("r")).select("task_key", *[F.col(f"r.{c}").alias(c) for c in cols])


def batch_dimensions(records: DataFrame, *keep: str) -> DataFrame:
    """Distinct (kind, code, name) of employees and projects named in the records, for each value of ``keep``."""
    employees = records.where(F.col("assignee_code").isNotNull()).select(
        *keep, F.lit("employee").alias("kind"), F.col("assignee_code").alias("code"), F.col("employee_name").alias("name")
    )
    projects = records.where(F.col("project_code").isNotNull()).select(
        *keep, F.lit("project").alias("kind"), F.col("project_code").alias("code"), F.col("project_key").alias("name")
    )
    return employees.unionByName(projects).distinct()


# Reference SQL (DuckDB) over a view named issue_pages.
_CLASSIFIED_CTE = """
pg AS (SELECT * FROM issue_pages QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY landed_at) = 1),
cl AS (
  SELECT *,
    CASE WHEN status_code IS NULL THEN 'transport_error'
         WHEN status_code <> 200 THEN 'http_status'
         WHEN body IS NULL OR NOT json_valid(body) THEN 'unparseable'
         WHEN json_type(body) <> 'OBJECT' OR coalesce(json_type(body, '$.issues'), '') <> 'ARRAY' THEN 'no_issues'
    END AS reason
  FROM pg
), cl2 AS (
  SELECT *, CASE WHEN reason IS NULL THEN json_array_length(body, '$.issues') END AS issue_count FROM cl
)"""

VALIDATE_ISSUE_PAGES_SQL = "WITH " + _CLASSIFIED_CTE + """
SELECT page_id, run_id, project_key, key_from, start_at, status_code, reason FROM cl2 WHERE reason IS NOT NULL
"""

_FETCH_CTE = _CLASSIFIED_CTE + """,
fh AS (
  SELECT run_id, project_key, key_from, count(*) AS pages,
         CAST(coalesce(sum(issue_count), 0) AS BIGINT) AS issue_records,
         bool_or(status_code IS NULL OR status_code <> 200) AS failed
  FROM cl2 GROUP BY ALL
)"""

INGEST_FETCH_HEALTH_SQL = "WITH " + _FETCH_CTE + """
SELECT * FROM fh
"""

RUN_HEALTH_SQL = "WITH " + _FETCH_CTE + """
SELECT run_id, count(*) AS fetches, count(*) FILTER (WHERE failed) AS failed_fetches,
       CAST(sum(issue_records) AS BIGINT) AS issue_records,
       count(*) FILTER (WHERE failed) = count(*) AS skipped
FROM fh GROUP BY ALL
"""
