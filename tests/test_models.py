"""Learned stages: held-out quality laws, the laws of saved recommendations,
and exact checks of the profile stage and candidate collection."""

from __future__ import annotations

import collections
import os

import pytest
from pyspark.sql import functions as F

from staffwise.operators import matching, profiles
from staffwise.plans import stages as S
from staffwise.plans import workforce as W
from staffwise.sources.tables import read_table
from tests.conftest import assert_same, data_root, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_profile_stage_matches_sql(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    assert_same(S.profile_employee_skills(spark, data_dir), duck(data_dir), profiles.EMPLOYEE_PROFILES_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_collected_candidates_match_sql(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    assert_same(W.collect_candidates_by_match(spark, data_dir), duck(data_dir), matching.COLLECT_CANDIDATES_BY_MATCH_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_best_matches_are_those_of_the_full_product(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    tasks, employees = read_table(spark, data_dir, "tasks"), read_table(spark, data_dir, "employees")
    # More employees than skill sets, some alike in all but their code.
    employees = employees.unionByName(employees.withColumn("employee_code", F.concat(F.lit("0"), "employee_code"))).withColumn("is_active", F.lit(True))
    fitted = S.fit_match(tasks, tasks, employees, W.DEFAULT_AS_OF, rounds=12)
    want = {}
    for r in fitted.scores().collect():
        want.setdefault(r.task_key, []).append((-r.score, r.employee_code))
    got = {(r.task_key, r.rank): (-r.score, r.employee_code) for r in fitted.top().collect()}
    assert got == {(key, i): pair for key, pairs in want.items() for i, pair in enumerate(sorted(pairs)[:3], 1)}
    fitted.release()


def test_scores_cover_every_planning_task_and_active_employee(spark, small_dir):
    scores = S.score_task_employee_pairs(spark, small_dir)
    plan = W.planning_tasks(spark, small_dir).count()
    active = matching.active_employees(read_table(spark, small_dir, "employees")).count()
    assert scores.count() == plan * active
    assert scores.select("task_key", "employee_code").distinct().count() == plan * active


def test_recommendation_laws(spark, sf_dir):
    out = S.recommend_task_candidates(spark, sf_dir).collect()
    employees = read_table(spark, sf_dir, "employees")
    active = {r.employee_code for r in matching.active_employees(employees).collect()}
    tasks = {r.task_key: r for r in read_table(spark, sf_dir, "tasks").collect()}
    eligible = {(r.task_key, r.employee_code) for r in W.eligible_candidate_pairs(spark, sf_dir).collect()}
    assert out
    for r in out:
        codes = [c.employee_code for c in r.candidates]
        assert 1 <= len(codes) <= 3 and len(set(codes)) == len(codes)
        assert all(c in active and (r.task_key, c) in eligible for c in codes)
        assert r.assignee_in_candidates == (tasks[r.task_key].assignee_code in codes)


def test_employee_profiles_job_matches_the_profile_stage(spark, sf_dir):
    pure = sorted(map(tuple, W.employee_profiles(spark, sf_dir).collect()))
    staged = sorted(map(tuple, S.profile_employee_skills(spark, sf_dir).collect()))
    assert pure == staged


def test_run_all_stages_chains_snapshots(spark, small_dir):
    rows = S.run_all_stages(spark, small_dir).collect()
    assert [r.stage for r in rows] == ["ingest", "estimate", "tag", "profile", "recommend", "report"]
    task_snapshots = [r.output for r in rows if r.stage in ("ingest", "estimate", "tag", "recommend")]
    assert [int(p.rsplit("=", 1)[1]) for p in task_snapshots] == [1, 2, 3, 4]
    assert [r.rows for r in rows if r.stage == "report"] == [4]
