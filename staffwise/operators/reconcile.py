"""Stored tasks against the tracker: which ones are still listed there, and which are gone.

A task is gone when a complete fetch that covers its number came after the last page
that lists it.  Fetches cover ranges of issue numbers, each up to where the next fetch
of the same run and project begins.  To find the newest fetch covering a task without
comparing it with every range, ranges are cut at multiples of a fixed span: a task then
only meets the ranges in its own span, and of those that fill a whole span just the
newest is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffwise.functions.columns import code_of, mask_key
from staffwise.operators.pages import _CLASSIFIED_CTE, FETCH_KEY, classify_rows

SPAN = 1_000  # issue numbers


def listed_keys(pages: DataFrame) -> DataFrame:
    """Each page's fetch, whether it is usable, and the task keys that it lists."""
    raw = F.from_json("body", "struct<issues:array<string>>")["issues"]

    def key(issue):
        fields = F.from_json(issue, "struct<key:string, fields:struct<project:struct<key:string>>>")
        project = fields["fields"]["project"]["key"]
        return mask_key(fields["key"], project, code_of(F.nullif(project, F.lit(""))))

    usable = F.col("reason").isNull()
    return classify_rows(pages).select(*FETCH_KEY, usable.alias("usable"), F.when(usable, F.transform(raw, key)).alias("task_keys"))


def covered_ranges(listed: DataFrame, top: DataFrame) -> DataFrame:
    """``project_code, span, low, high, run_id``: numbers (``high`` excluded) that complete fetches looked at.

    ``top`` has the highest number of each project's tasks, where the last range ends.
    """
    fetches = listed.groupBy(*FETCH_KEY).agg(F.min("usable").alias("complete")).withColumn("project_code", code_of(F.nullif("project_key", F.lit(""))))
    following = F.lead("key_from").over(Window.partitionBy("run_id", "project_key").orderBy("key_from"))
    ranges = fetches.withColumn("following", following).where("complete").join(top, "project_code").select(
        "project_code", "run_id", F.col("key_from").alias("low"), F.least(F.coalesce("following", F.col("top") + 1), F.col("top") + 1).alias("high")
    )
    last = F.greatest(F.floor((F.col("high") - 1) / SPAN), F.floor(F.col("low") / SPAN))
    cut = ranges.where("low < high").withColumn("span", F.explode(F.sequence(F.floor(F.col("low") / SPAN), last)))
    whole = (F.col("low") <= F.col("span") * SPAN) & (F.col("high") >= (F.col("span") + 1) * SPAN)
    newest = F.max(F.when(whole, F.col("run_id"))).over(Window.partitionBy("project_code", "span"))
    return cut.withColumn("newest", newest).where((F.col("run_id") >= F.coalesce("newest", "run_id"))).drop("newest")


def reconcile_tasks(tasks: DataFrame, listed: DataFrame) -> DataFrame:
    """``last_seen_run``, ``checked_run`` and ``state`` (gone, listed or unknown) of every task.

    ``listed`` is what ``listed_keys`` gives, best saved first since it is read twice.
    """
    number = F.regexp_extract("task_key", "-([0-9]+)$", 1).try_cast("long")
    numbered = tasks.select("task_id", "task_key", "project_code", number.alias("number"))
    seen = listed.select("run_id", F.explode("task_keys").alias("task_key")).groupBy("task_key").agg(F.max("run_id").alias("last_seen_run"))
    ranges = covered_ranges(listed, numbered.groupBy("project_code").agg(F.max("number").alias("top")))
    placed = numbered.where("number is not null").withColumn("span", F.floor(F.col("number") / SPAN))
    checked = placed.join(ranges, ["project_code", "span"]).where("low <= number and number < high").groupBy("task_id").agg(F.max("run_id").alias("checked_run"))
    joined = numbered.join(seen, "task_key", "left").join(checked, "task_id", "left")
    gone = F.col("checked_run") > F.coalesce("last_seen_run", F.col("checked_run") - 1)
    state = F.when(gone, "gone").when(F.col("last_seen_run").isNotNull(), "listed").otherwise("unknown")
    return joined.select("task_id", "task_key", "last_seen_run", "checked_run", state.alias("state"))


# Reference SQL (DuckDB): every task against every fetch of its project.
RECONCILED_TASKS_SQL = "WITH " + _CLASSIFIED_CTE + """,
issue AS (SELECT run_id, unnest(json_extract(body, '$.issues[*]')) AS j FROM cl2 WHERE reason IS NULL),
keyed AS (SELECT run_id, j->>'$.key' AS k, nullif(j->>'$.fields.project.key', '') AS p FROM issue),
seen AS (
  SELECT CASE WHEN p IS NULL THEN k ELSE replace(k, p, sha256(p)) END AS task_key, max(run_id) AS last_seen_run
  FROM keyed GROUP BY ALL
), fetches AS (
  SELECT run_id, project_key, key_from, bool_and(reason IS NULL) AS complete FROM cl2 GROUP BY ALL
), num AS (
  SELECT task_id, project_code, TRY_CAST(regexp_extract(task_key, '-([0-9]+)$', 1) AS BIGINT) AS n FROM tasks
), cover AS (
  SELECT task_id, run_id, arg_max(complete, key_from) AS complete
  FROM num JOIN fetches ON sha256(project_key) = project_code AND key_from <= n GROUP BY ALL
), checked AS (SELECT task_id, max(run_id) AS checked_run FROM cover WHERE complete GROUP BY ALL)
SELECT t.task_id, t.task_key, last_seen_run, checked_run,
       CASE WHEN checked_run > last_seen_run OR (last_seen_run IS NULL AND checked_run IS NOT NULL) THEN 'gone'
            WHEN last_seen_run IS NOT NULL THEN 'listed' ELSE 'unknown' END AS state
FROM tasks t LEFT JOIN seen ON t.task_key = seen.task_key LEFT JOIN checked ON t.task_id = checked.task_id
"""
