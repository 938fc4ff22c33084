"""The staffing plan, its gaps and the projects' performance against reference SQL."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from staffwise.operators import staffing
from staffwise.plans import workforce as W
from staffwise.sources.tables import read_table
from tests.conftest import assert_same, data_root, duck

JOBS = {
    "plan": (W.staffing_plan_report, staffing.STAFFING_PLAN_SQL),
    "gaps": (W.staffing_gap_by_skill, staffing.STAFFING_GAPS_SQL),
    "performance": (W.project_monthly_performance, staffing.PROJECT_PERFORMANCE_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_staffing_matches_sql(spark, name, folder):
    job, sql = JOBS[name]
    data_dir = os.path.join(data_root(), folder)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_hours_beyond_the_top_level_change_nothing(spark, sf_dir, tmp_path):
    tasks = read_table(spark, sf_dir, "tasks")
    for hours in (11.0, 50.0):
        long = F.transform("skills", lambda s: s.withField("hours", F.lit(hours)))
        tasks.withColumn("skills", long).write.parquet(str(tmp_path / str(hours) / "tasks.parquet"))
        for name in ("employees", "projects"):
            table = read_table(spark, sf_dir, name)
            if name == "employees":
                table = table.withColumn("skills", F.transform("skills", lambda s: s.withField("level", F.lit(10.0))))
            table.write.parquet(str(tmp_path / str(hours) / f"{name}.parquet"))
    eleven, fifty = (sorted(W.staffing_plan_report(spark, str(tmp_path / str(h))).collect(), key=repr) for h in (11.0, 50.0))
    assert eleven == fifty and any(r.employee_code for r in eleven)
    planned = W.planning_tasks(spark, sf_dir).count()
    assert len({r.task_id for r in eleven}) == planned
