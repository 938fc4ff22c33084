"""Scalar column rules of the task, employee and project tables.

Each function returns a ``Column`` built only from Spark built-ins, so every
rule stays inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Status and type values with a meaning of their own.
TODO_STATUS = "To Do"
IN_PROGRESS_STATUS = "In Progress"
RESOLVED_STATUS = "Resolved"
CLOSED_STATUS = "Closed"
SUBTASK_TYPE = "Sub-task"

# Placeholders ingest writes for a missing date and for one that does not parse.
MISSING_DATE = dt.datetime(9999, 12, 31, 0, 0, 0)
BAD_DATE = dt.datetime(9999, 12, 31, 23, 59, 59)
PLACEHOLDER_YEAR = 9999

# A term is a maximal run of two or more letters, digits or underscores, in any script.
TERM_PATTERN = r"[\p{L}\p{N}_]{2,}"

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def col_or(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def effort_seconds(status: str | Column = "status", seconds: str | Column = "spent_seconds") -> Column:
    """Seconds that count as effort: 0 for backlog ('To Do') rows, null seconds as 0.

    A null status is not backlog.
    """
    status, seconds = col_or(status), col_or(seconds)
    return F.when(status.eqNullSafe(F.lit(TODO_STATUS)), F.lit(0).cast("long")).otherwise(
        F.coalesce(seconds.cast("long"), F.lit(0).cast("long"))
    )


def effort_hours(status: str | Column = "status", seconds: str | Column = "spent_seconds") -> Column:
    """Hours of effort per task: ``effort_seconds / 3600``."""
    return effort_seconds(status, seconds).cast("double") / F.lit(float(SECONDS_PER_HOUR))


def is_todo(status: str | Column = "status") -> Column:
    return col_or(status).eqNullSafe(F.lit(TODO_STATUS))


def dated(ts: str | Column = "changed_at") -> Column:
    """The timestamp, or null when it is a year-9999 placeholder."""
    ts = col_or(ts)
    return F.when(F.year(ts) != PLACEHOLDER_YEAR, ts)


def parse_changed_at(raw: str | Column) -> Column:
    """Wall clock of an ISO 8601 stamp, offset and fraction dropped.

    Missing or empty gives 9999-12-31 00:00:00; a value whose first 19
    characters are not a valid ``yyyy-MM-ddTHH:mm:ss`` gives 9999-12-31 23:59:59.
    """
    raw = col_or(raw)
    head = F.substring(raw, 1, 19)
    shaped = head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$")
    parsed = F.when(shaped, head.try_cast("timestamp_ntz"))
    return (
        F.when(raw.isNull() | (raw == ""), ntz(MISSING_DATE))
        .otherwise(F.coalesce(parsed, ntz(BAD_DATE)))
    )


def strip_space(value: str | Column) -> Column:
    """Remove leading and trailing Unicode white space (as Python's ``str.strip``)."""
    return F.regexp_replace(col_or(value), r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$", "")


def normalise_name(name: str | Column) -> Column:
    """``Last, First[, more]`` becomes ``First Last`` (parts trimmed, the rest lost).

    Names without a comma are kept as they are.
    """
    name = col_or(name)
    first = strip_space(F.split_part(name, F.lit(","), F.lit(2)))
    last = strip_space(F.split_part(name, F.lit(","), F.lit(1)))
    return F.when(name.contains(","), F.concat(first, F.lit(" "), last)).otherwise(name)


def code_of(value: str | Column) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 bytes; null stays null."""
    return F.sha2(col_or(value), 256)


def mask_key(key: str | Column, project_key: str | Column, project_code: str | Column) -> Column:
    """Replace every occurrence of the project key in the issue key by its code."""
    key, project_key, project_code = col_or(key), col_or(project_key), col_or(project_code)
    return F.when(project_code.isNull() | (project_key == ""), key).otherwise(F.replace(key, project_key, project_code))


def display_key(task_key: str | Column, project_name: str | Column) -> Column:
    """Project name, '-', then the second dash-separated part of the key; null without a project."""
    task_key, project_name = col_or(task_key), col_or(project_name)
    return F.concat(project_name, F.lit("-"), F.split_part(task_key, F.lit("-"), F.lit(2)))


def capped_hours(hours: str | Column, cap: float = 10.0) -> Column:
    """The smaller of hours and the cap; a null gives the cap (least skips nulls)."""
    return F.least(col_or(hours), F.lit(float(cap)))


def month_key(ts: str | Column) -> Column:
    """Month bucket ``yyyy-MM`` of a timestamp."""
    return F.date_format(col_or(ts), "yyyy-MM")


def ntz(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal with this wall clock, whatever the session time zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def midnight(as_of: dt.date | str) -> Column:
    """Midnight of a date as a ``timestamp_ntz`` literal."""
    day = as_date(as_of)
    return ntz(dt.datetime(day.year, day.month, day.day))


def as_date(as_of: dt.date | str) -> dt.date:
    if isinstance(as_of, dt.datetime):
        return as_of.date()
    if isinstance(as_of, dt.date):
        return as_of
    return dt.date.fromisoformat(str(as_of))


def whole_days_between(start: str | Column, end: Column) -> Column:
    """Floor of the elapsed seconds from ``start`` to ``end`` divided by 86,400."""
    seconds = F.timestamp_diff("SECOND", col_or(start), end)
    return F.floor(seconds / F.lit(SECONDS_PER_DAY)).cast("long")


def run_stamp() -> Column:
    """The stamp of the current run, cut to the second, without zone."""
    return F.date_trunc("second", F.localtimestamp()).cast("timestamp_ntz")


def skill_names(skills: str | Column) -> Column:
    """Distinct non-null skill names of a skills array (empty for null)."""
    names = F.transform(col_or(skills), lambda s: s["skill"])
    names = F.coalesce(names, F.array().cast("array<string>"))
    return F.array_distinct(F.filter(names, lambda n: n.isNotNull()))


def skill_match(task_skills: str | Column, employee_skills: str | Column) -> Column:
    """Share of the task's distinct skill names that the employee holds; 0 when the task has none."""
    return share_held(skill_names(task_skills), skill_names(employee_skills))


def share_held(task_names: str | Column, employee_names: str | Column) -> Column:
    """``skill_match`` of two arrays of distinct skill names."""
    held = F.size(F.array_intersect(task_names, employee_names))
    total = F.size(task_names)
    return F.when(total == 0, F.lit(0.0)).otherwise(held.cast("double") / total.cast("double"))


def array_size0(arr: str | Column) -> Column:
    """Number of elements, 0 for a null array."""
    arr = col_or(arr)
    return F.when(arr.isNull(), F.lit(0)).otherwise(F.size(arr))


def flag(cond: Column) -> Column:
    """1.0 where the condition holds, else 0.0 (null counts as 0)."""
    return F.when(cond, F.lit(1.0)).otherwise(F.lit(0.0))
