"""Jobs over the stored task, employee and project tables.

Each job takes ``(spark, data_dir)``; ``data_dir`` holds one Parquet folder
per table.  ``as_of`` is the planning day: the default is the day after the
stored tables' last ingest, and every job accepts another one.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffwise.operators import effort, matching, merge, profiles, staffing
from staffwise.session import warehouse_dir
from staffwise.sources import fs
from staffwise.sources.tables import TableStore, read_table

DEFAULT_AS_OF = dt.date(2025, 10, 16)


def _tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tasks")


def _employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "employees")


# ------------------------------------------------------------------ effort


def project_assignee_effort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean effort in hours per project and assignee."""
    return effort.project_assignee_effort(_tasks(spark, data_dir))


def unassigned_project_effort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per project, the fallback estimate for unassigned tasks and whether it applies."""
    return effort.unassigned_project_effort(_tasks(spark, data_dir))


def task_effort_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spent and expected hours per task and whether spent lies within 5 % of expected."""
    return effort.estimate_task_effort(_tasks(spark, data_dir))


# ------------------------------------------------------------------ profiles


def employee_skill_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours of experience per employee and skill."""
    return profiles.employee_skill_hours(_tasks(spark, data_dir))


def employee_activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last dated task of each assignee."""
    return profiles.employee_activity_span(_tasks(spark, data_dir))


def employee_tenure(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Whole days since each assignee's first dated task, and that scaled by the longest."""
    return profiles.employee_tenure(profiles.employee_activity_span(_tasks(spark, data_dir)), as_of)


def employee_skill_levels(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Level 1-10 per employee and skill."""
    tasks = _tasks(spark, data_dir)
    tenure = profiles.employee_tenure(profiles.employee_activity_span(tasks), as_of)
    return profiles.employee_skill_levels(profiles.employee_skill_hours(tasks), tenure)


def employee_active_flags(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Whether each stored employee worked on a dated task within 60 days of ``as_of``."""
    tasks = _tasks(spark, data_dir)
    return profiles.employee_active_flags(
        _employees(spark, data_dir), profiles.employee_activity_span(tasks), as_of
    )


# ------------------------------------------------------------------ matching


def _pairs(spark: SparkSession, data_dir: str, as_of: dt.date) -> DataFrame:
    tasks = _tasks(spark, data_dir)
    tenure = profiles.employee_tenure(profiles.employee_activity_span(tasks), as_of)
    return matching.training_pairs(tasks, _employees(spark, data_dir), tenure)


def assignee_training_pairs(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Each task with its real assignee, hours, tenure and speed target."""
    return matching.assignee_training_pairs(_pairs(spark, data_dir, as_of))


def match_features(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The seven match features of each training pair."""
    return matching.match_features(_pairs(spark, data_dir, as_of))


def standardised_match_features(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Match features scaled to zero mean and unit population deviation."""
    feats = matching.match_features(_pairs(spark, data_dir, as_of))
    stats = matching.standardisation_stats(feats)
    return matching.standardise(feats, stats).select("task_key", *matching.FEATURE_COLUMNS)


def planning_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated tasks with tagged skills and their month bucket."""
    return matching.planning_tasks(_tasks(spark, data_dir))


def eligible_candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planning task and active employee pairs meeting every required skill level."""
    return matching.eligible_candidate_pairs(_tasks(spark, data_dir), _employees(spark, data_dir))


def top_candidates_by_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best three active employees per planning task by skill match."""
    return matching.top_candidates_by_match(_tasks(spark, data_dir), _employees(spark, data_dir))


def _skill_match_allocation(spark: SparkSession, data_dir: str, as_of: dt.date, reachable: bool = False) -> DataFrame:
    """With ``reachable``, no task asks for more than the highest level."""
    tasks = _tasks(spark, data_dir)
    employees = _employees(spark, data_dir)
    ranked = matching.top_candidates_by_match(tasks, employees)
    gated = matching.gate_requirements(ranked, staffing.within_levels(tasks) if reachable else tasks, employees)
    max_hours = _pairs(spark, data_dir, as_of).agg(F.max("hours").alias("max_hours"))
    loads = matching.scored_loads(gated, matching.planning_tasks(tasks), max_hours)
    return matching.allocate_capacity(loads)


def allocate_by_skill_match(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Accepted candidates of the greedy 160-hour monthly allocation, scored by skill match."""
    return matching.accepted_candidates(_skill_match_allocation(spark, data_dir, as_of))


def monthly_capacity_ledger(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per employee and month: hours allocated, candidates accepted and turned away."""
    return matching.capacity_ledger(_skill_match_allocation(spark, data_dir, as_of))


def collect_candidates_by_match(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Accepted candidates nested best first per task, with the assignee hit flag; saved into a tasks snapshot."""
    run = os.path.join(warehouse_dir(spark), "runs", uuid.uuid4().hex)
    store = TableStore(spark, data_dir, os.path.join(run, "tables"))
    return save_candidates(store, _skill_match_allocation(spark, data_dir, as_of), as_of)


def _planned(spark: SparkSession, data_dir: str, as_of: dt.date) -> DataFrame:
    accepted = matching.accepted_candidates(_skill_match_allocation(spark, data_dir, as_of, reachable=True))
    return staffing.planned_candidates(_tasks(spark, data_dir), accepted)


def staffing_plan_report(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Every planning task with all its skills and candidates, also when nobody can take it."""
    return staffing.staffing_plan(_planned(spark, data_dir, as_of), _employees(spark, data_dir), read_table(spark, data_dir, "projects"))


def staffing_gap_by_skill(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per month and skill, the planned work that has no candidate, and how many people it would take."""
    return staffing.staffing_gaps(_planned(spark, data_dir, as_of), _employees(spark, data_dir))


def project_monthly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finished tasks, effort and estimate accuracy per project and month, against others and the month before."""
    return staffing.project_performance(_tasks(spark, data_dir), read_table(spark, data_dir, "projects"))


def save_candidates(store: TableStore, allocation: DataFrame, as_of: dt.date) -> DataFrame:
    """Write each task's accepted candidates into a new tasks snapshot; other tasks keep theirs."""
    tasks = store.read("tasks")
    collected = matching.collect_candidates(matching.accepted_candidates(allocation), tasks, as_of)
    folder = os.path.join(store.warehouse, "_candidates", uuid.uuid4().hex)
    saved = fs.built_once(store.spark, folder, lambda: collected)
    store.write("tasks", merge.update_columns(tasks, saved, "task_key"))
    return saved


def employee_profiles(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Which skills each employee has, at what level, and whether they are active (nothing written)."""
    tasks, employees = _tasks(spark, data_dir), _employees(spark, data_dir)
    span = profiles.employee_activity_span(tasks)
    levels = profiles.employee_skill_levels(profiles.employee_skill_hours(tasks), profiles.employee_tenure(span, as_of))
    flags = profiles.employee_active_flags(employees, span, as_of)
    day = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of))
    run_at = dt.datetime(day.year, day.month, day.day)
    return profiles.employee_profiles(employees, levels, flags, run_at).select(
        "employee_id", "employee_code", "skills", "is_active"
    )
