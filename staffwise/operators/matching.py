"""Candidate matching: planning tasks, training pairs, match features, eligibility,
top candidates and greedy allocation under a monthly capacity cap.

Scale notes
-----------
* Eligibility is decided per distinct *requirement set* (skill -> minimum
  whole level), not per task: tasks are grouped by the set they require,
  each set is joined only to holders of its rarest requirement, and the
  remaining requirements are checked inside the row.  No task x employee
  product is formed to find eligible pairs.
* Skill-match ranking works on distinct skill-name sets on both sides.
  Employees with the same name set score alike against every task, so only
  the three smallest codes of each set can ever reach a top three; the
  overlap join is between distinct sets and shares a skill, and the global
  five smallest active codes fill tasks that overlap fewer than three people.
* Allocation is greedy and sequential within (employee, month), so rows are
  hash-partitioned on that pair, sorted inside each partition and streamed
  through an Arrow batch iterator that carries one running total; a group
  never has to fit in memory.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staffwise.functions.columns import (
    CLOSED_STATUS,
    RESOLVED_STATUS,
    SUBTASK_TYPE,
    array_size0,
    dated,
    effort_hours,
    flag,
    midnight,
    month_key,
    ntz,
    skill_match,
    skill_names,
)

TOP_K = 3
MONTHLY_CAP_HOURS = 160
MICRO = 1_000_000
FEATURE_COLUMNS = [
    "skill_match",
    "task_skills",
    "employee_skills",
    "tenure",
    "is_resolved",
    "is_closed",
    "is_subtask",
]


# ---------------------------------------------------------------- task sets


def planning_filter(tasks: DataFrame) -> DataFrame:
    """Tasks that candidates are recommended for: dated, with at least one tagged skill."""
    return tasks.where(
        F.col("skills").isNotNull() & (F.size("skills") > 0) & dated("changed_at").isNotNull()
    )


def planning_tasks(tasks: DataFrame) -> DataFrame:
    """Dated tasks with at least one tagged skill, with their ``yyyy-MM`` month."""
    return planning_filter(tasks).select(
        "task_key",
        "changed_at",
        month_key("changed_at").alias("month"),
        "assignee_code",
        F.size("skills").alias("skills"),
    )


def active_employees(employees: DataFrame) -> DataFrame:
    """Stored employees flagged active (a null flag is not active)."""
    return employees.where(F.col("is_active").eqNullSafe(F.lit(True)))


def training_pairs(tasks: DataFrame, employees: DataFrame, tenure: DataFrame) -> DataFrame:
    """Each task with its real assignee (active or not), both skill arrays non-null.

    Adds ``hours`` (backlog counts 0), the assignee's ``tenure`` and the
    regression target ``speed_target = (max_hours - hours) / max_hours``,
    whose maximum is a one-row aggregate broadcast back.
    """
    t = tasks.where(F.col("skills").isNotNull() & F.col("assignee_code").isNotNull()).select(
        "task_key",
        F.col("assignee_code").alias("employee_code"),
        effort_hours().alias("hours"),
        F.col("skills").alias("task_skill_list"),
        "status",
        "issue_type",
        "text",
    )
    e = employees.where(F.col("skills").isNotNull()).select(
        "employee_code", F.col("skills").alias("employee_skill_list")
    )
    pairs = t.join(e, "employee_code", "inner").join(
        tenure.select("employee_code", "tenure"), "employee_code", "left"
    ).withColumn("tenure", F.coalesce(F.col("tenure"), F.lit(0.0)))
    top = pairs.agg(F.max("hours").alias("max_hours"))
    target = F.when(F.col("max_hours") == 0, F.lit(None).cast("double")).otherwise(
        (F.col("max_hours") - F.col("hours")) / F.col("max_hours")
    )
    return pairs.join(F.broadcast(top), how="inner").withColumn("speed_target", target)


def training_texts(tasks: DataFrame, employees: DataFrame) -> DataFrame:
    """(task_key, text) of the training pairs' tasks, once per task, null text as ''.

    The same task set as ``training_pairs`` as a semi-join: nothing about the
    employee is needed beyond its existence with skills.
    """
    holders = employees.where(F.col("skills").isNotNull()).select(F.col("employee_code").alias("assignee_code"))
    return (
        tasks.where(F.col("skills").isNotNull() & F.col("assignee_code").isNotNull())
        .join(holders, "assignee_code", "left_semi")
        .select("task_key", F.coalesce("text", F.lit("")).alias("text"))
        .dropDuplicates(["task_key"])
    )


def assignee_training_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.select("task_key", "employee_code", "hours", "tenure", "speed_target")


def task_features(tasks: DataFrame) -> DataFrame:
    """The match features that a task has whoever does it, from ``task_skill_list``, ``status`` and ``issue_type``."""
    return tasks.withColumns(
        {
            "task_skills": array_size0("task_skill_list").cast("double"),
            "is_resolved": flag(F.col("status") == RESOLVED_STATUS),
            "is_closed": flag(F.col("status") == CLOSED_STATUS),
            "is_subtask": flag(F.col("issue_type") == SUBTASK_TYPE),
        }
    )


def pair_features(pairs: DataFrame) -> DataFrame:
    """The seven numeric match features of a task-employee pair.

    Expects ``task_skill_list``, ``employee_skill_list``, ``tenure``,
    ``status`` and ``issue_type`` columns.
    """
    return task_features(pairs).withColumns(
        {
            "skill_match": skill_match("task_skill_list", "employee_skill_list"),
            "employee_skills": array_size0("employee_skill_list").cast("double"),
            "tenure": F.col("tenure").cast("double"),
        }
    )


def match_features(pairs: DataFrame) -> DataFrame:
    return pair_features(pairs).select("task_key", "employee_code", *FEATURE_COLUMNS)


def standardisation_stats(features: DataFrame, columns: list[str] = FEATURE_COLUMNS) -> DataFrame:
    """One row of mean and population deviation per feature column."""
    aggs = []
    for c in columns:
        aggs += [F.avg(c).alias(f"_mean_{c}"), F.stddev_pop(c).alias(f"_std_{c}")]
    return features.agg(*aggs)


def standardise(features: DataFrame, stats: DataFrame, columns: list[str] = FEATURE_COLUMNS) -> DataFrame:
    """(value - mean) / population deviation; a column with no spread becomes 0."""
    joined = features.join(F.broadcast(stats), how="inner")
    scaled = {
        c: F.when(
            F.col(f"_std_{c}").isNull() | (F.col(f"_std_{c}") == 0), F.lit(0.0)
        ).otherwise((F.col(c) - F.col(f"_mean_{c}")) / F.col(f"_std_{c}"))
        for c in columns
    }
    return joined.withColumns(scaled).drop(*[f"_mean_{c}" for c in columns], *[f"_std_{c}" for c in columns])


# ---------------------------------------------------------------- eligibility


def _requirements(skills_col: str) -> F.Column:
    """Per distinct skill name of a task, the largest whole number of hours asked (null hours = 0)."""
    names = F.array_distinct(F.transform(F.col(skills_col), lambda s: s["skill"]))
    return F.array_sort(
        F.transform(
            names,
            lambda n: F.struct(
                n.alias("skill"),
                F.array_max(
                    F.transform(
                        F.filter(F.col(skills_col), lambda s: s["skill"] == n),
                        lambda s: F.coalesce(s["hours"], F.lit(0.0)).cast("long"),
                    )
                ).alias("need"),
            ),
        )
    )


def _holdings(skills_col: str) -> F.Column:
    """Per distinct skill name of an employee, the largest whole level held (null levels ignored)."""
    names = F.array_distinct(F.filter(F.transform(F.col(skills_col), lambda s: s["skill"]), lambda n: n.isNotNull()))
    return F.transform(
        names,
        lambda n: F.struct(
            n.alias("skill"),
            F.array_max(
                F.transform(
                    F.filter(F.col(skills_col), lambda s: (s["skill"] == n) & s["level"].isNotNull()),
                    lambda s: s["level"].cast("long"),
                )
            ).alias("have"),
        ),
    )


def employee_holdings(employees: DataFrame) -> DataFrame:
    """(employee_code, skill, have) for active employees with skills."""
    return (
        active_employees(employees)
        .where(F.col("skills").isNotNull() & (F.size("skills") > 0))
        .select("employee_code", F.explode(_holdings("skills")).alias("h"))
        .select("employee_code", F.col("h.skill").alias("skill"), F.col("h.have").alias("have"))
        .where(F.col("have").isNotNull())
    )


def eligible_pairs_for_tasks(tasks: DataFrame, employees: DataFrame) -> DataFrame:
    """(task_key, employee_code) for every task the employee meets in every required skill.

    ``tasks`` needs ``task_key`` and ``skills``.  A task with a null skill
    name can never be met.
    """
    with_req = tasks.select(
        "task_key",
        _requirements("skills").alias("req"),
        F.exists("skills", lambda s: s["skill"].isNull()).alias("_bad"),
    ).where(~F.col("_bad") & (F.size("req") > 0))
    holdings = employee_holdings(employees)

    sets = with_req.select("req").distinct()
    # Holders of each (skill, need) requirement, to pick the rarest one per set.
    req_rows = sets.select("req", F.explode("req").alias("r")).select(
        "req", F.col("r.skill").alias("skill"), F.col("r.need").alias("need")
    )
    distinct_reqs = req_rows.select("skill", "need").distinct()
    holder_counts = (
        distinct_reqs.join(holdings, "skill", "inner")
        .where(F.col("have") >= F.col("need"))
        .groupBy("skill", "need")
        .agg(F.count(F.lit(1)).alias("holders"))
    )
    pivot = (
        req_rows.join(holder_counts, ["skill", "need"], "left")
        .withColumn("holders", F.coalesce("holders", F.lit(0)))
        .groupBy("req")
        .agg(F.min_by(F.struct("skill", "need"), F.struct("holders", "skill")).alias("p"))
        .select("req", F.col("p.skill").alias("skill"), F.col("p.need").alias("need"))
    )
    held_maps = holdings.groupBy("employee_code").agg(
        F.map_from_entries(F.collect_list(F.struct("skill", "have"))).alias("held")
    )
    set_pairs = (
        pivot.join(holdings, "skill", "inner")
        .where(F.col("have") >= F.col("need"))
        .select("req", "employee_code")
        .join(held_maps, "employee_code", "inner")
        .where(F.forall("req", lambda r: F.coalesce(F.col("held")[r["skill"]] >= r["need"], F.lit(False))))
        .select("req", "employee_code")
    )
    return with_req.join(set_pairs, "req", "inner").select("task_key", "employee_code")


def eligible_candidate_pairs(tasks: DataFrame, employees: DataFrame) -> DataFrame:
    """Every planning task with every active employee meeting all its required levels.

    An eligible employee holds every skill the task names, so the pair's
    skill match is 1.
    """
    planning = planning_filter(tasks).select("task_key", "skills")
    return eligible_pairs_for_tasks(planning, employees).withColumn("skill_match", F.lit(1.0))


# ---------------------------------------------------------------- ranking


def top_candidates_by_match(tasks: DataFrame, employees: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` best active employees per planning task by skill match, ties by code.

    Works on distinct skill-name sets: see the module notes.
    """
    planning = planning_filter(tasks).select(
        "task_key", skill_names("skills").alias("tset")
    )
    active = active_employees(employees).select("employee_code", skill_names("skills").alias("eset"))

    # Only the k smallest codes of each employee name set can be ranked.
    by_set = Window.partitionBy("eset").orderBy("employee_code")
    reps = active.where(F.size("eset") > 0).withColumn("_r", F.row_number().over(by_set)).where(F.col("_r") <= k)

    tsets = planning.select("tset").distinct()
    esets = active.where(F.size("eset") > 0).select("eset").distinct()
    overlap = (
        tsets.select("tset", F.explode("tset").alias("skill"))
        .join(esets.select("eset", F.explode("eset").alias("skill")), "skill", "inner")
        .groupBy("tset", "eset")
        .agg(F.count(F.lit(1)).alias("shared"))
    )
    positive = overlap.join(reps.select("eset", "employee_code"), "eset", "inner").select(
        "tset", "employee_code", (F.col("shared").cast("double") / F.size("tset").cast("double")).alias("score")
    )
    # Fillers: the k + (k - 1) smallest active codes cover any set overlapping fewer than k people.
    fillers = active.orderBy("employee_code").limit(2 * k - 1).select("employee_code", "eset")
    filler_rows = (
        tsets.join(F.broadcast(fillers), how="inner")
        .where(F.size(F.array_intersect("tset", "eset")) == 0)
        .select("tset", "employee_code", F.lit(0.0).alias("score"))
    )
    ranked_sets = (
        positive.unionByName(filler_rows)
        .withColumn(
            "rank",
            F.row_number().over(Window.partitionBy("tset").orderBy(F.col("score").desc(), F.col("employee_code"))),
        )
        .where(F.col("rank") <= k)
    )
    return planning.join(ranked_sets, "tset", "inner").select(
        "task_key", F.col("rank").cast("int").alias("rank"), "employee_code", "score"
    )


def gate_requirements(ranked: DataFrame, tasks: DataFrame, employees: DataFrame) -> DataFrame:
    """Keep ranked (task, employee) rows whose employee meets every required level.

    Bounded by the ranked rows (k per task): the requirement check is done
    against the employee's holdings map joined by code.
    """
    req = tasks.join(ranked.select("task_key").distinct(), "task_key", "left_semi").select(
        "task_key",
        _requirements("skills").alias("req"),
        F.exists("skills", lambda s: s["skill"].isNull()).alias("_bad"),
    )
    held = employee_holdings(employees).groupBy("employee_code").agg(
        F.map_from_entries(F.collect_list(F.struct("skill", "have"))).alias("held")
    )
    return (
        ranked.join(req, "task_key", "inner")
        .join(held, "employee_code", "inner")
        .where(
            ~F.col("_bad")
            & (F.size("req") > 0)
            & F.forall("req", lambda r: F.coalesce(F.col("held")[r["skill"]] >= r["need"], F.lit(False)))
        )
        .drop("req", "_bad", "held")
    )


# ---------------------------------------------------------------- allocation

_ALLOC_SCHEMA = T.StructType([
    T.StructField("task_key", T.StringType()),
    T.StructField("employee_code", T.StringType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("load_micro", T.LongType()),
    T.StructField("month", T.StringType()),
    T.StructField("accepted", T.BooleanType()),
])


def _greedy_cap(cap_micro: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group = None
        used = 0
        for pdf in batches:
            if pdf.empty:
                continue
            emp = pdf["employee_code"].to_numpy()
            mon = pdf["month"].to_numpy()
            load = pdf["load_micro"].to_numpy()
            accepted = []
            for i in range(len(pdf)):
                key = (emp[i], mon[i])
                if key != group:
                    group, used = key, 0
                if used + int(load[i]) <= cap_micro:
                    used += int(load[i])
                    accepted.append(True)
                else:
                    accepted.append(False)
            out = pdf[["task_key", "employee_code", "rank", "score", "load_micro", "month"]].copy()
            out["accepted"] = accepted
            yield out

    return run


def allocate_capacity(candidates: DataFrame, cap_hours: int = MONTHLY_CAP_HOURS) -> DataFrame:
    """Greedy per (employee, month): accept while accepted loads plus this load stay within the cap.

    ``candidates`` has task_key, employee_code, rank, score, load_micro
    (integer micro-hours), month and the ordering column changed_at.  Every
    candidate comes back with ``accepted``.  Rows of one group are processed
    in (changed_at, task_key, rank) order; a rejected one adds nothing.

    A zero load always fits (the accepted total never exceeds the cap) and
    never changes the total, so those rows are accepted directly and only
    positive loads go through the ordered scan; a hot employee whose
    candidates are perfect matches never forms one long sequential group.
    """
    cols = ["task_key", "employee_code", "rank", "score", "load_micro", "month"]
    free = candidates.where(F.col("load_micro") <= 0).select(*cols).withColumn("accepted", F.lit(True))
    ordered = (
        candidates.where(F.col("load_micro") > 0)
        .repartition("employee_code", "month")
        .sortWithinPartitions("employee_code", "month", "changed_at", "task_key", "rank")
    )
    scanned = ordered.select(*cols).mapInPandas(_greedy_cap(cap_hours * MICRO), _ALLOC_SCHEMA)
    return free.unionByName(scanned)


def scored_loads(ranked: DataFrame, plan: DataFrame, max_hours: DataFrame) -> DataFrame:
    """Attach month, order date and load = max_hours x (1 - score), 6 decimals, floored at 0."""
    load = F.greatest(F.round(F.col("max_hours") * (F.lit(1.0) - F.col("score")), 6), F.lit(0.0))
    return (
        ranked.join(plan.select("task_key", "changed_at", "month"), "task_key", "inner")
        .join(F.broadcast(max_hours), how="inner")
        .withColumn("load_micro", F.round(load * F.lit(float(MICRO))).cast("long"))
        .drop("max_hours")
    )


def accepted_candidates(allocation: DataFrame) -> DataFrame:
    return allocation.where("accepted").select(
        "task_key",
        "employee_code",
        "rank",
        "score",
        (F.col("load_micro").cast("double") / F.lit(float(MICRO))).alias("load_hours"),
        "month",
    )


def capacity_ledger(allocation: DataFrame, cap_hours: int = MONTHLY_CAP_HOURS) -> DataFrame:
    """Per (employee, month): accepted, rejected, allocated and free hours."""
    micro = F.lit(float(MICRO))
    return (
        allocation.groupBy("employee_code", "month")
        .agg(
            F.count_if(F.col("accepted")).alias("accepted"),
            F.count_if(~F.col("accepted")).alias("rejected"),
            F.sum(F.when(F.col("accepted"), F.col("load_micro")).otherwise(F.lit(0))).alias("_used"),
        )
        .select(
            "employee_code",
            "month",
            "accepted",
            "rejected",
            (F.col("_used").cast("double") / micro).alias("allocated_hours"),
            ((F.lit(cap_hours * MICRO) - F.col("_used")).cast("double") / micro).alias("free_hours"),
        )
    )


def collect_candidates(accepted: DataFrame, tasks: DataFrame, run_at: dt.datetime | dt.date | str) -> DataFrame:
    """Nest accepted candidates best first; flag whether the real assignee is among them.

    A task has at most ``k`` accepted candidates, so the group is bounded.
    """
    stamp = midnight(run_at) if not isinstance(run_at, dt.datetime) else ntz(run_at)
    nested = accepted.groupBy("task_key").agg(
        F.array_sort(F.collect_list(F.struct("rank", "employee_code", "score"))).alias("_c")
    )
    nested = nested.select(
        "task_key",
        F.transform(
            "_c",
            lambda c: F.struct(
                c["employee_code"].alias("employee_code"),
                F.bround(c["score"], 4).alias("score"),
                stamp.alias("updated_at"),
            ),
        ).alias("candidates"),
    )
    return nested.join(tasks.select("task_key", "assignee_code"), "task_key", "left").select(
        "task_key",
        "candidates",
        F.coalesce(
            F.exists("candidates", lambda c: c["employee_code"] == F.col("assignee_code")), F.lit(False)
        ).alias("assignee_in_candidates"),
    )


# Reference SQL (DuckDB) over views named like the tables; as-of day 2025-10-16.
# These state the results by brute force (full products, a recursive scan).
PLANNING_TASKS_SQL = """
SELECT task_key, changed_at, strftime(changed_at, '%Y-%m') AS month, assignee_code,
       CAST(len(skills) AS INTEGER) AS skills
FROM tasks
WHERE skills IS NOT NULL AND len(skills) > 0 AND changed_at IS NOT NULL AND year(changed_at) <> 9999
"""

_TENURE_CTE = """
span AS (
  SELECT assignee_code AS employee_code,
         min(CASE WHEN year(changed_at) <> 9999 THEN changed_at END) AS first_at
  FROM tasks WHERE assignee_code IS NOT NULL GROUP BY ALL
), d AS (
  SELECT employee_code,
         CAST(floor(date_diff('second', first_at, TIMESTAMP '2025-10-16 00:00:00') / 86400.0) AS BIGINT) AS days
  FROM span
), m AS (SELECT max(days) AS mx FROM d),
ten AS (
  SELECT employee_code,
         CASE WHEN days IS NULL OR mx IS NULL OR mx <= 0 THEN 0.0
              ELSE least(greatest(CAST(days AS DOUBLE) / mx, 0.0), 1.0) END AS tenure
  FROM d, m
)"""

_PAIRS_CTE = _TENURE_CTE + """,
p0 AS (
  SELECT t.task_key, t.assignee_code AS employee_code,
         CASE WHEN t.status = 'To Do' THEN 0.0 ELSE coalesce(t.spent_seconds, 0) / 3600.0 END AS hours,
         coalesce(ten.tenure, 0.0) AS tenure,
         t.skills AS ts, e.skills AS es, t.status, t.issue_type
  FROM tasks t JOIN employees e ON t.assignee_code = e.employee_code
  LEFT JOIN ten ON ten.employee_code = t.assignee_code
  WHERE t.skills IS NOT NULL AND e.skills IS NOT NULL
), pairs AS (
  SELECT p0.*, CASE WHEN mh = 0 THEN NULL ELSE (mh - hours) / mh END AS speed_target
  FROM p0, (SELECT max(hours) AS mh FROM p0)
)"""

ASSIGNEE_TRAINING_PAIRS_SQL = "WITH " + _PAIRS_CTE + """
SELECT task_key, employee_code, hours, tenure, speed_target FROM pairs
"""

_SKILL_MATCH_SQL = """CASE WHEN len(list_distinct(list_transform(coalesce({t}, []), lambda x: x.skill))) = 0 THEN 0.0
  ELSE len(list_intersect(list_distinct(list_transform(coalesce({t}, []), lambda x: x.skill)),
                          list_distinct(list_transform(coalesce({e}, []), lambda x: x.skill))))::DOUBLE
       / len(list_distinct(list_transform(coalesce({t}, []), lambda x: x.skill))) END"""

_FEATURES_CTE = _PAIRS_CTE + """,
feats AS (
  SELECT task_key, employee_code,
         """ + _SKILL_MATCH_SQL.format(t="ts", e="es") + """ AS skill_match,
         CAST(len(ts) AS DOUBLE) AS task_skills, CAST(len(es) AS DOUBLE) AS employee_skills,
         tenure,
         CASE WHEN status = 'Resolved' THEN 1.0 ELSE 0.0 END AS is_resolved,
         CASE WHEN status = 'Closed' THEN 1.0 ELSE 0.0 END AS is_closed,
         CASE WHEN issue_type = 'Sub-task' THEN 1.0 ELSE 0.0 END AS is_subtask
  FROM pairs
)"""

MATCH_FEATURES_SQL = "WITH " + _FEATURES_CTE + """
SELECT * FROM feats
"""

STANDARDISED_MATCH_FEATURES_SQL = "WITH " + _FEATURES_CTE + """,
st AS (SELECT """ + ", ".join(
    f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in FEATURE_COLUMNS
) + """ FROM feats)
SELECT task_key, """ + ", ".join(
    f"CASE WHEN s_{c} IS NULL OR s_{c} = 0 THEN 0.0 ELSE ({c} - m_{c}) / s_{c} END AS {c}" for c in FEATURE_COLUMNS
) + """
FROM feats, st
"""

_PLAN_PAIRS_CTE = """
plan AS (
  SELECT task_key, changed_at, strftime(changed_at, '%Y-%m') AS month, skills, assignee_code
  FROM tasks
  WHERE skills IS NOT NULL AND len(skills) > 0 AND changed_at IS NOT NULL AND year(changed_at) <> 9999
), act AS (SELECT employee_code, skills FROM employees WHERE is_active),
allpairs AS (
  SELECT plan.task_key, act.employee_code,
         """ + _SKILL_MATCH_SQL.format(t="plan.skills", e="act.skills") + """ AS skill_match,
         coalesce(act.skills IS NOT NULL AND len(act.skills) > 0 AND
           list_bool_and(list_transform(plan.skills, lambda x:
             len(list_filter(act.skills, lambda y: y.skill = x.skill AND y.level IS NOT NULL
                 AND trunc(y.level) >= trunc(coalesce(x.hours, 0.0)))) > 0)), false) AS meets
  FROM plan, act
)"""

ELIGIBLE_CANDIDATE_PAIRS_SQL = "WITH " + _PLAN_PAIRS_CTE + """
SELECT task_key, employee_code, skill_match FROM allpairs WHERE meets
"""

TOP_CANDIDATES_BY_MATCH_SQL = "WITH " + _PLAN_PAIRS_CTE + """
SELECT task_key, CAST(rank AS INTEGER) AS rank, employee_code, score FROM (
  SELECT task_key, employee_code, skill_match AS score,
         row_number() OVER (PARTITION BY task_key ORDER BY skill_match DESC, employee_code) AS rank
  FROM allpairs)
WHERE rank <= 3
"""

_ALLOCATION_CTE = "WITH RECURSIVE " + _PAIRS_CTE + "," + _PLAN_PAIRS_CTE + """,
ranked AS (
  SELECT task_key, employee_code, skill_match AS score, meets,
         row_number() OVER (PARTITION BY task_key ORDER BY skill_match DESC, employee_code) AS rank
  FROM allpairs
), cand AS (
  SELECT r.task_key, r.employee_code, CAST(r.rank AS INTEGER) AS rank, r.score, plan.month, plan.changed_at,
         CAST(round(greatest(round(mh.mh * (1.0 - r.score), 6), 0.0) * 1000000) AS BIGINT) AS load_micro
  FROM ranked r JOIN plan USING (task_key), (SELECT max(hours) AS mh FROM pairs) mh
  WHERE r.rank <= 3 AND r.meets
), seq AS (
  SELECT *, row_number() OVER (PARTITION BY employee_code, month ORDER BY changed_at, task_key, rank) AS i
  FROM cand
), walk AS (
  SELECT employee_code, month, i, task_key, rank, score, load_micro,
         load_micro <= 160000000 AS accepted,
         CASE WHEN load_micro <= 160000000 THEN load_micro ELSE 0 END AS used
  FROM seq WHERE i = 1
  UNION ALL
  SELECT s.employee_code, s.month, s.i, s.task_key, s.rank, s.score, s.load_micro,
         w.used + s.load_micro <= 160000000,
         CASE WHEN w.used + s.load_micro <= 160000000 THEN w.used + s.load_micro ELSE w.used END
  FROM walk w JOIN seq s ON s.employee_code = w.employee_code AND s.month = w.month AND s.i = w.i + 1
)"""

ALLOCATE_BY_SKILL_MATCH_SQL = _ALLOCATION_CTE + """
SELECT task_key, employee_code, rank, score, load_micro / 1000000.0 AS load_hours, month
FROM walk WHERE accepted
"""

MONTHLY_CAPACITY_LEDGER_SQL = _ALLOCATION_CTE + """
SELECT employee_code, month,
       count(*) FILTER (WHERE accepted) AS accepted,
       count(*) FILTER (WHERE NOT accepted) AS rejected,
       coalesce(sum(load_micro) FILTER (WHERE accepted), 0) / 1000000.0 AS allocated_hours,
       (160000000 - coalesce(sum(load_micro) FILTER (WHERE accepted), 0)) / 1000000.0 AS free_hours
FROM walk GROUP BY ALL
"""

COLLECT_CANDIDATES_BY_MATCH_SQL = _ALLOCATION_CTE + """
SELECT w.task_key,
       list(struct_pack(employee_code := w.employee_code, score := round_even(w.score, 4),
                        updated_at := TIMESTAMP '2025-10-16 00:00:00') ORDER BY w.rank) AS candidates,
       coalesce(bool_or(w.employee_code = t.assignee_code), false) AS assignee_in_candidates
FROM walk w JOIN tasks t ON w.task_key = t.task_key
WHERE w.accepted
GROUP BY w.task_key
"""
