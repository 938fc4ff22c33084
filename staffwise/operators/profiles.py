"""Employee profiles: experience per skill, activity span, tenure, levels and the active flag.

Everything is one pass of grouped aggregation over the task table followed by
joins against per-employee results, which are bounded by the number of
employees (and skills per employee), never by the number of tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffwise.functions.columns import as_date, dated, midnight, ntz, whole_days_between

ACTIVE_DAYS = 60


def employee_skill_hours(tasks: DataFrame) -> DataFrame:
    """Hours of experience per (employee, skill): every tagged skill carries the task's full hours."""
    return (
        tasks.where(F.col("assignee_code").isNotNull())
        .select(F.col("assignee_code").alias("employee_code"), F.explode("skills").alias("s"))
        .groupBy("employee_code", F.col("s.skill").alias("skill"))
        .agg(
            F.count(F.lit(1)).alias("tasks"),
            # Decimal sum: the total does not depend on the order partial sums meet.
            F.coalesce(
                F.sum(F.col("s.hours").cast("decimal(38,15)")).cast("double"), F.lit(0.0)
            ).alias("hours"),
        )
    )


def employee_activity_span(tasks: DataFrame) -> DataFrame:
    """First and last dated task per assignee; year-9999 placeholders count as no date."""
    return (
        tasks.where(F.col("assignee_code").isNotNull())
        .select(F.col("assignee_code").alias("employee_code"), dated("changed_at").alias("_d"))
        .groupBy("employee_code")
        .agg(
            F.count(F.lit(1)).alias("tasks"),
            F.count("_d").alias("dated_tasks"),
            F.min("_d").alias("first_at"),
            F.max("_d").alias("last_at"),
        )
    )


def employee_tenure(span: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Whole days from the first dated task to midnight of ``as_of``, and that scaled by the longest.

    The longest tenure is a one-row global aggregate joined back by broadcast.
    """
    days = span.select(
        "employee_code", whole_days_between("first_at", midnight(as_of)).alias("days")
    )
    longest = days.agg(F.max("days").alias("_max"))
    scaled = F.try_divide(F.col("days").cast("double"), F.col("_max").cast("double"))
    tenure = (
        F.when(F.col("days").isNull() | F.col("_max").isNull() | (F.col("_max") <= 0), F.lit(0.0))
        .otherwise(F.least(F.greatest(scaled, F.lit(0.0)), F.lit(1.0)))
    )
    return days.join(F.broadcast(longest), how="inner").select("employee_code", "days", tenure.alias("tenure"))


def employee_skill_levels(skill_hours: DataFrame, tenure: DataFrame) -> DataFrame:
    """Level 1-10 = 1 + 9 (0.7 e + 0.3 t).

    ``e`` is the skill's hours min-max scaled within the employee's own skills
    (0.5 when they are all equal) and ``t`` the employee's tenure (0 if absent).
    The window is per employee over an already aggregated table, so a
    partition holds at most one row per skill.
    """
    per_emp = Window.partitionBy("employee_code")
    lo = F.min("hours").over(per_emp)
    hi = F.max("hours").over(per_emp)
    e = F.when(hi == lo, F.lit(0.5)).otherwise((F.col("hours") - lo) / (hi - lo))
    t = F.coalesce(F.col("tenure"), F.lit(0.0))
    return (
        skill_hours.select("employee_code", "skill", "hours")
        .join(tenure.select("employee_code", "tenure"), "employee_code", "left")
        .select(
            "employee_code",
            "skill",
            "hours",
            (F.lit(1.0) + F.lit(9.0) * (F.lit(0.7) * e + F.lit(0.3) * t)).alias("level"),
        )
    )


def active_cutoff(as_of: dt.date | str, days: int = ACTIVE_DAYS) -> dt.datetime:
    day = as_date(as_of) - dt.timedelta(days=days)
    return dt.datetime(day.year, day.month, day.day)


def employee_active_flags(employees: DataFrame, span: DataFrame, as_of: dt.date | str, days: int = ACTIVE_DAYS) -> DataFrame:
    """Active when the last dated task is strictly after midnight of ``as_of`` minus ``days``."""
    cutoff = ntz(active_cutoff(as_of, days))
    return (
        employees.select("employee_id", "employee_code")
        .join(span.select("employee_code", "last_at"), "employee_code", "left")
        .select(
            "employee_id",
            "employee_code",
            "last_at",
            F.coalesce(F.col("last_at") > cutoff, F.lit(False)).alias("is_active"),
        )
    )


def employee_profiles(employees: DataFrame, levels: DataFrame, flags: DataFrame, run_at: dt.datetime) -> DataFrame:
    """Stored employees with fresh skill arrays (where levels exist) and active flags.

    Skills are nested per employee sorted by name; the group is bounded by
    the number of skills an employee holds.
    """
    stamp = ntz(run_at)
    nested = levels.groupBy("employee_code").agg(
        F.array_sort(F.collect_list(F.struct("skill", "level"))).alias("_levels")
    )
    nested = nested.select(
        "employee_code",
        F.transform(
            "_levels",
            lambda x: F.struct(x["skill"].alias("skill"), x["level"].alias("level"), stamp.alias("updated_at")),
        ).alias("_skills"),
    )
    return (
        employees.join(nested, "employee_code", "left")
        .join(flags.select("employee_id", F.col("is_active").alias("_active")), "employee_id", "left")
        .withColumns(
            {
                "skills": F.when(F.col("_skills").isNotNull(), F.col("_skills")).otherwise(F.col("skills")),
                "is_active": F.coalesce(F.col("_active"), F.lit(False)),
            }
        )
        .drop("_skills", "_active")
    )


# Reference SQL (DuckDB) over views named like the tables; as-of day 2025-10-16.
EMPLOYEE_SKILL_HOURS_SQL = """
SELECT assignee_code AS employee_code, s.skill AS skill, count(*) AS tasks,
       coalesce(CAST(sum(CAST(s.hours AS DECIMAL(38,15))) AS DOUBLE), 0.0) AS hours
FROM (SELECT assignee_code, unnest(skills) AS s FROM tasks WHERE assignee_code IS NOT NULL)
GROUP BY ALL
"""

EMPLOYEE_ACTIVITY_SPAN_SQL = """
SELECT assignee_code AS employee_code, count(*) AS tasks,
       count(d) AS dated_tasks, min(d) AS first_at, max(d) AS last_at
FROM (SELECT assignee_code, CASE WHEN year(changed_at) <> 9999 THEN changed_at END AS d
      FROM tasks WHERE assignee_code IS NOT NULL)
GROUP BY ALL
"""

EMPLOYEE_TENURE_SQL = """
WITH span AS (""" + EMPLOYEE_ACTIVITY_SPAN_SQL + """),
d AS (
  SELECT employee_code,
         CAST(floor(date_diff('second', first_at, TIMESTAMP '2025-10-16 00:00:00') / 86400.0) AS BIGINT) AS days
  FROM span
), m AS (SELECT max(days) AS mx FROM d)
SELECT employee_code, days,
       CASE WHEN days IS NULL OR mx IS NULL OR mx <= 0 THEN 0.0
            ELSE least(greatest(CAST(days AS DOUBLE) / mx, 0.0), 1.0) END AS tenure
FROM d, m
"""

EMPLOYEE_SKILL_LEVELS_SQL = """
WITH h AS (""" + EMPLOYEE_SKILL_HOURS_SQL + """),
t AS (""" + EMPLOYEE_TENURE_SQL + """),
mm AS (
  SELECT h.*, min(hours) OVER (PARTITION BY employee_code) AS lo,
         max(hours) OVER (PARTITION BY employee_code) AS hi
  FROM h
)
SELECT mm.employee_code, skill, hours,
       1.0 + 9.0 * (0.7 * CASE WHEN hi = lo THEN 0.5 ELSE (hours - lo) / (hi - lo) END
                    + 0.3 * coalesce(t.tenure, 0.0)) AS level
FROM mm LEFT JOIN t ON mm.employee_code = t.employee_code
"""

EMPLOYEE_ACTIVE_FLAGS_SQL = """
WITH span AS (""" + EMPLOYEE_ACTIVITY_SPAN_SQL + """)
SELECT e.employee_id, e.employee_code, span.last_at,
       coalesce(span.last_at > TIMESTAMP '2025-08-17 00:00:00', false) AS is_active
FROM employees e LEFT JOIN span ON e.employee_code = span.employee_code
"""

EMPLOYEE_PROFILES_SQL = """
WITH lv AS (""" + EMPLOYEE_SKILL_LEVELS_SQL + """),
fl AS (""" + EMPLOYEE_ACTIVE_FLAGS_SQL + """),
nested AS (
  SELECT employee_code,
         list(struct_pack(skill := skill, level := level, updated_at := TIMESTAMP '2025-10-16 00:00:00')
              ORDER BY skill) AS skills
  FROM lv GROUP BY employee_code
)
SELECT e.employee_id, e.employee_code, coalesce(n.skills, e.skills) AS skills, coalesce(fl.is_active, false) AS is_active
FROM employees e LEFT JOIN nested n ON e.employee_code = n.employee_code
LEFT JOIN fl ON e.employee_id = fl.employee_id
"""
