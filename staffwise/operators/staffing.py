"""The staffing plan as a whole: who could do each planned task, where nobody can, and how projects fare."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffwise.functions.columns import CLOSED_STATUS, RESOLVED_STATUS, SECONDS_PER_HOUR, dated, month_key, skill_names
from staffwise.operators.effort import TASK_EFFORT_ESTIMATE_SQL, estimate_effort
from staffwise.operators.matching import _ALLOCATION_CTE, MONTHLY_CAP_HOURS, active_employees, planning_filter
from staffwise.operators.reports import resolve_names

TOP_LEVEL = 10.0  # the highest level a profile can reach


def within_levels(tasks: DataFrame) -> DataFrame:
    """``tasks`` whose skills ask for at most the highest level, so that long tasks can be met at all."""
    reachable = F.transform("skills", lambda s: s.withField("hours", F.when(s["hours"] > TOP_LEVEL, TOP_LEVEL).otherwise(s["hours"])))
    return tasks.withColumn("skills", reachable)


def planned_candidates(tasks: DataFrame, accepted: DataFrame) -> DataFrame:
    """Planning tasks with their month and ``best``: accepted candidates in rank order, an empty list if there are none."""
    best = accepted.groupBy("task_key").agg(F.array_sort(F.collect_list(F.struct("rank", "employee_code", "score"))).alias("best"))
    planned = planning_filter(tasks).withColumn("month", month_key("changed_at")).join(best, "task_key", "left")
    return planned.withColumn("best", F.coalesce("best", F.array().cast(best.schema["best"].dataType)))


def staffing_plan(planned: DataFrame, employees: DataFrame, projects: DataFrame) -> DataFrame:
    """Each planned task's i-th candidate beside its i-th skill, with nulls where the shorter list has ended."""
    rows = resolve_names(planned, employees, projects).select(
        "task_id", "display_key", "project_name", "month", "assignee_name", F.posexplode(F.arrays_zip("best", "skills")).alias("at", "pair")
    )
    named = employees.select("employee_code", F.col("employee_name").alias("candidate_name"))
    hours = F.col("pair.skills.hours")
    return rows.withColumn("employee_code", F.col("pair.best.employee_code")).join(named, "employee_code", "left").select(
        "task_id", (F.col("at") + 1).alias("position"), "display_key", "project_name", "month", "assignee_name", "employee_code",
        "candidate_name", F.col("pair.best.score").alias("score"), F.col("pair.skills.skill").alias("skill"),
        F.when(hours > TOP_LEVEL, TOP_LEVEL).otherwise(hours).alias("capped_hours"),
    )


def staffing_gaps(planned: DataFrame, employees: DataFrame) -> DataFrame:
    """Per month and skill: planned tasks, those without a candidate and their hours, and who holds the skill.

    A skill that a task names twice counts once, with the larger hours.  Whole months
    of work without anybody to do it are rounded up to missing staff.
    """
    asked = planned.select("task_id", "month", (F.size("best") == 0).alias("open"), F.explode("skills").alias("s")).where("s.skill is not null")
    once = asked.groupBy("task_id", "month", "open", F.col("s.skill").alias("skill")).agg(F.coalesce(F.max("s.hours"), F.lit(0.0)).alias("hours"))
    # Decimal sums do not depend on the order of the rows.
    hours = F.sum(F.when(F.col("open"), F.col("hours")).otherwise(0.0).cast("decimal(38,15)")).cast("double")
    work = once.groupBy("month", "skill").agg(F.count("*").alias("tasks"), F.count_if("open").alias("open_tasks"), hours.alias("open_hours"))
    holders = active_employees(employees).select(F.explode(skill_names("skills")).alias("skill")).groupBy("skill").agg(F.count("*").alias("holders"))
    return work.join(holders, "skill", "left").select(
        "month", "skill", "tasks", "open_tasks", "open_hours", F.coalesce("holders", F.lit(0).cast("long")).alias("holders"),
        F.ceil(F.col("open_hours") / MONTHLY_CAP_HOURS).alias("missing_staff"),
    )


def project_performance(tasks: DataFrame, projects: DataFrame) -> DataFrame:
    """Finished work per project and month: effort, accuracy of the estimates, and both compared.

    ``relative_effort`` compares a task's mean hours with all projects' in that month,
    ``previous_hours_per_task`` is the project's last month with finished tasks.
    """
    estimated = estimate_effort(tasks.select("task_id", "project_code", "assignee_code", "status", "spent_seconds", "changed_at"))
    finished = estimated.where(F.col("status").isin(RESOLVED_STATUS, CLOSED_STATUS) & F.col("project_code").isNotNull() & dated("changed_at").isNotNull())
    by_month = finished.withColumn("month", month_key("changed_at")).groupBy("project_code", "month").agg(
        F.count("*").alias("finished"), F.coalesce(F.sum("spent_seconds"), F.lit(0)).alias("seconds"), F.count_if("on_estimate").alias("met")
    )
    everyone = by_month.groupBy("month").agg((F.sum("seconds") / F.sum("finished")).alias("usual"))
    named = projects.select(F.col("project_code"), "project_name")
    hours = F.col("seconds").cast("double") / SECONDS_PER_HOUR
    mean = F.col("seconds") / F.col("finished")
    return by_month.join(everyone, "month").join(named, "project_code", "left").select(
        "project_code", "month", "project_name", "finished", hours.alias("spent_hours"), (hours / F.col("finished")).alias("hours_per_task"),
        (F.col("met") / F.col("finished")).alias("on_estimate_share"), F.when(F.col("usual") > 0, mean / F.col("usual")).alias("relative_effort"),
        F.lag(hours / F.col("finished")).over(Window.partitionBy("project_code").orderBy("month")).alias("previous_hours_per_task"),
    )


# Reference SQL (DuckDB) over views named like the tables; as-of day 2025-10-16.
_PLAN_CTE = _ALLOCATION_CTE.replace("trunc(coalesce(x.hours, 0.0))", "least(trunc(coalesce(x.hours, 0.0)), 10.0)") + """,
best AS (
  SELECT task_key, list(struct_pack(code := employee_code, score := score) ORDER BY rank) AS best
  FROM walk WHERE accepted GROUP BY task_key
), planned AS (
  SELECT t.*, plan.month, coalesce(best, []) AS best
  FROM tasks t JOIN plan ON t.task_key = plan.task_key LEFT JOIN best ON t.task_key = best.task_key
)"""

STAFFING_PLAN_SQL = _PLAN_CTE + """,
paired AS (
  SELECT planned.*, CAST(i AS INTEGER) AS position, best[i].code AS employee_code, best[i].score AS score,
         skills[i].skill AS skill, skills[i].hours AS hours
  FROM planned, range(1, greatest(len(best), len(skills)) + 1) r(i)
)
SELECT task_id, position, p.project_name || '-' || split_part(task_key, '-', 2) AS display_key, p.project_name, month,
       a.employee_name AS assignee_name, paired.employee_code, c.employee_name AS candidate_name, score, skill,
       CASE WHEN hours > 10 THEN 10.0 ELSE hours END AS capped_hours
FROM paired
LEFT JOIN projects p ON paired.project_code = p.project_code
LEFT JOIN employees a ON paired.assignee_code = a.employee_code
LEFT JOIN employees c ON paired.employee_code = c.employee_code
"""

STAFFING_GAPS_SQL = _PLAN_CTE + """,
asked AS (
  SELECT task_id, month, skill, is_open, coalesce(max(hours), 0.0) AS hours
  FROM (SELECT task_id, month, len(best) = 0 AS is_open, unnest(skills, recursive := true) FROM planned)
  WHERE skill IS NOT NULL GROUP BY ALL
), holders AS (
  SELECT skill, count(DISTINCT employee_id) AS holders
  FROM (SELECT employee_id, unnest(skills, recursive := true) FROM employees WHERE is_active) GROUP BY skill
), work AS (
  SELECT month, skill, count(*) AS tasks, count(*) FILTER (WHERE is_open) AS open_tasks,
         CAST(sum(CAST(CASE WHEN is_open THEN hours ELSE 0 END AS DECIMAL(38,15))) AS DOUBLE) AS open_hours
  FROM asked GROUP BY ALL
)
SELECT work.*, coalesce(holders, 0) AS holders, CAST(ceil(open_hours / 160) AS BIGINT) AS missing_staff
FROM work LEFT JOIN holders ON work.skill = holders.skill
"""

PROJECT_PERFORMANCE_SQL = "WITH estimate AS (" + TASK_EFFORT_ESTIMATE_SQL + """),
finished AS (
  SELECT t.project_code, strftime(changed_at, '%Y-%m') AS month, e.spent_hours, e.on_estimate
  FROM tasks t JOIN estimate e ON t.task_id = e.task_id
  WHERE status IN ('Resolved', 'Closed') AND project_code IS NOT NULL AND year(changed_at) <> 9999
), usual AS (SELECT month, avg(spent_hours) AS usual FROM finished GROUP BY month),
monthly AS (
  SELECT project_code, month, count(*) AS finished, sum(spent_hours) AS spent_hours, avg(spent_hours) AS hours_per_task,
         avg(CASE WHEN on_estimate THEN 1.0 ELSE 0.0 END) AS on_estimate_share
  FROM finished GROUP BY ALL
)
SELECT m.project_code, m.month, p.project_name, m.finished, m.spent_hours, hours_per_task, on_estimate_share,
       CASE WHEN usual > 0 THEN hours_per_task / usual END AS relative_effort,
       lag(hours_per_task) OVER (PARTITION BY m.project_code ORDER BY m.month) AS previous_hours_per_task
FROM monthly m JOIN usual u ON m.month = u.month LEFT JOIN projects p ON m.project_code = p.project_code
"""
