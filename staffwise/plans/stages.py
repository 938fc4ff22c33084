"""The six stages as jobs over a table store, and the entry point running them in order.

Every stage reads the store's newest snapshots and writes new ones; nothing
is overwritten, so a stage that stops part-way leaves the previous
snapshots intact and can simply be run again.  Stage results are read back
from what was written, which also cuts lineage between stages.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from dataclasses import dataclass

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffwise.functions.columns import as_date, ntz, run_stamp
from staffwise.operators import effort, labels as L, matching, merge, profiles, scoring, tagging
from staffwise.operators import textfeatures as TF
from staffwise.plans import ingest as ingest_jobs
from staffwise.plans import reporting
from staffwise.plans import text as text_jobs
from staffwise.plans.workforce import DEFAULT_AS_OF, save_candidates
from staffwise.session import warehouse_dir
from staffwise.sources import fs
from staffwise.sources.tables import TableStore

DEFAULT_TAGGER = "logistic_regression"


def fresh_store(spark: SparkSession, data_dir: str) -> tuple[TableStore, str]:
    """A new warehouse folder over the tables in ``data_dir``, and a folder for run outputs."""
    root = os.path.join(warehouse_dir(spark), "runs", uuid.uuid4().hex)
    return TableStore(spark, data_dir, os.path.join(root, "tables")), os.path.join(root, "outputs")


# ------------------------------------------------------------------ stage 2


def estimate_stage(spark: SparkSession, store: TableStore) -> DataFrame:
    """Write spent, estimated hours and the on-estimate flag into a new tasks snapshot."""
    path = store.write("tasks", effort.estimate_effort(store.read("tasks")))
    return spark.read.parquet(path).select("task_id", "task_key", "spent_hours", "estimated_hours", "on_estimate")


def estimate_task_effort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 2 over the tables in ``data_dir``: estimates per task, written as a new snapshot."""
    store, _ = fresh_store(spark, data_dir)
    return estimate_stage(spark, store)


# ------------------------------------------------------------------ stage 3


def _tagger_inputs(spark: SparkSession, store: TableStore, cache_dir: str, seed: int):
    tasks = store.read("tasks")
    labels = L.read_hand_labels(L.require_rows(store.read("task_labels"), "task_labels"))
    missing = L.missing_label_keys(labels, tasks)
    if not missing.isEmpty():
        bad = [r["task_key"] for r in missing.limit(10).collect()]
        raise ValueError(f"hand labels name tasks that do not exist or have no text: {bad}")
    labelled = L.labelled_task_texts(labels, tasks)
    augmented = text_jobs.augmented_set(spark, labelled, cache_dir, seed)
    corpus = L.training_corpus(labelled, augmented)
    vocabulary = [r["label"] for r in L.label_vocabulary(labels).orderBy("position").collect()]
    return tasks, labelled, corpus, vocabulary


def tag_stage(spark: SparkSession, store: TableStore, run_at: dt.datetime | None = None,
              learner: str = DEFAULT_TAGGER, seed: int = L.DEFAULT_SEED) -> DataFrame:
    """Fit the skill tagger on hand labels and their variants, tag every task with text.

    Writes the new skills into a tasks snapshot; tasks with no predicted
    skill keep their stored ones.  Returns (task_key, skills).
    """
    cache = os.path.join(warehouse_dir(spark), "augmented")
    tasks, labelled, corpus, vocabulary = _tagger_inputs(spark, store, cache, seed)
    features = tagging.fit_features(labelled)
    train = tagging.training_features(features, corpus)
    scored = tagging.featurise(features, tasks.where(F.col("text").isNotNull()).select("task_key", "text"))
    predicted = tagging.tag_texts(train, vocabulary, learner, scored, seed=seed)
    stamp = ntz(run_at) if run_at else run_stamp()
    hours = effort.estimate_effort(tasks).select("task_key", "spent_hours")
    tags_of_texts = (
        predicted.join(hours, "task_key", "left")
        .groupBy("task_key")
        .agg(F.array_sort(F.collect_list(F.struct("label", "spent_hours"))).alias("_s"))
        .select(
            "task_key",
            F.transform("_s", lambda s: F.struct(
                s["label"].alias("skill"), s["spent_hours"].alias("hours"), stamp.alias("updated_at")
            )).alias("skills"),
        )
    )
    tags = fs.built_once(spark, os.path.join(store.warehouse, "_tags", uuid.uuid4().hex), lambda: tags_of_texts)
    train.unpersist()
    store.write("tasks", merge.update_columns(tasks, tags, "task_key"))
    return tags


def tag_task_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 3 over the tables in ``data_dir``: tasks given at least one skill."""
    store, _ = fresh_store(spark, data_dir)
    return tag_stage(spark, store)


# ------------------------------------------------------------------ stage 4


def profile_stage(spark: SparkSession, store: TableStore, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Skill levels and active flags into a new employees snapshot."""
    tasks, employees = store.read("tasks"), store.read("employees")
    span = profiles.employee_activity_span(tasks)
    tenure = profiles.employee_tenure(span, as_of)
    levels = profiles.employee_skill_levels(profiles.employee_skill_hours(tasks), tenure)
    flags = profiles.employee_active_flags(employees, span, as_of)
    day = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of))
    run_at = dt.datetime(day.year, day.month, day.day)
    path = store.write("employees", profiles.employee_profiles(employees, levels, flags, run_at))
    return spark.read.parquet(path).select("employee_id", "employee_code", "skills", "is_active")


def profile_employee_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 4 over the tables in ``data_dir``: profiles of every stored employee."""
    store, _ = fresh_store(spark, data_dir)
    return profile_stage(spark, store)


# ------------------------------------------------------------------ stage 5


@dataclass
class MatchModel:
    """The fitted match score, and everything it takes to score tasks and employees."""

    model: GBTRegressionModel
    stats: DataFrame
    factors: DataFrame
    pairs: DataFrame
    train: DataFrame
    plan: DataFrame
    pool: DataFrame

    def top(self) -> DataFrame:
        """The best three employees of the pool for every planned task."""
        return scoring.top_matches(self.model, self.stats, self.factors, self.plan, self.pool)

    def scores(self) -> DataFrame:
        """Score of every planned task and employee of the pool."""
        plan = scoring.dealt_evenly(scoring.with_factors(self.plan, self.factors))
        pairs = matching.pair_features(scoring.candidate_pairs(plan, self.pool))
        return scoring.score(self.model, scoring.assemble(pairs, self.stats)).select("task_key", "employee_code", "score")

    def release(self) -> None:
        """Free the cached tables, once all scores needed are saved."""
        self.factors.unpersist()
        self.train.unpersist()


def fit_match(history: DataFrame, plan_tasks: DataFrame, employees: DataFrame, as_of, seed: int = 42, rounds: int = scoring.GBT_ROUNDS) -> MatchModel:
    """Learn the match score from the assignments in ``history``, to score ``plan_tasks`` against active employees."""
    tenure = profiles.employee_tenure(profiles.employee_activity_span(history), as_of)
    pairs = matching.training_pairs(history, employees, tenure)
    stats = matching.standardisation_stats(matching.match_features(pairs))
    docs = pairs.select("task_key", F.coalesce("text", F.lit("")).alias("text")).dropDuplicates(["task_key"])
    idf, vectors, k = text_jobs.text_factor_model(docs)
    plan = matching.planning_filter(plan_tasks).select(
        "task_key", F.col("skills").alias("task_skill_list"), "status", "issue_type",
        F.coalesce("text", F.lit("")).alias("text"),
    )
    factor_docs = docs.unionByName(plan.select("task_key", "text")).dropDuplicates(["task_key"])
    factors = TF.project_factors(TF.tfidf(factor_docs, idf), vectors, k, factor_docs).cache()
    train = scoring.assemble(matching.pair_features(scoring.with_factors(pairs, factors)), stats).cache()
    model = scoring.fit_match_model(train, seed, rounds)
    pool = matching.active_employees(employees).select(
        "employee_code", F.col("skills").alias("employee_skill_list")
    ).join(tenure.select("employee_code", "tenure"), "employee_code", "left").withColumn(
        "tenure", F.coalesce("tenure", F.lit(0.0))
    )
    return MatchModel(model, stats, factors, pairs, train, plan.drop("text"), pool)


def score_task_employee_pairs(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Learned match score for every planning task against every active employee."""
    store, out = fresh_store(spark, data_dir)
    tasks = store.read("tasks")
    fitted = fit_match(tasks, tasks, store.read("employees"), as_of)
    scores = fs.built_once(spark, os.path.join(out, "scores"), fitted.scores)
    fitted.release()
    return scores


def recommend_stage(spark: SparkSession, store: TableStore, as_of: dt.date = DEFAULT_AS_OF, seed: int = 42) -> DataFrame:
    """Top three by learned score, gated on levels and monthly capacity; saved into a tasks snapshot."""
    tasks, employees = store.read("tasks"), store.read("employees")
    fitted = fit_match(tasks, tasks, employees, as_of, seed)
    ranked = fs.built_once(spark, os.path.join(store.warehouse, "_top_matches", uuid.uuid4().hex), fitted.top)
    fitted.release()
    gated = matching.gate_requirements(ranked, tasks, employees)
    max_hours = fitted.pairs.agg(F.max("hours").alias("max_hours"))
    loads = matching.scored_loads(gated, matching.planning_tasks(tasks), max_hours)
    return save_candidates(store, matching.allocate_capacity(loads), as_of)


def recommend_task_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 5 over the tables in ``data_dir``: saved candidates per task."""
    store, _ = fresh_store(spark, data_dir)
    return recommend_stage(spark, store)


# ------------------------------------------------------------------ all stages


# Tables that each stage reads, and those it writes.
STAGES = {
    "ingest": (["issue_pages", "tasks", "employees", "projects"], ["tasks", "employees", "projects"]),
    "estimate": (["tasks"], ["tasks"]),
    "tag": (["tasks", "task_labels"], ["tasks"]),
    "profile": (["tasks", "employees"], ["employees"]),
    "recommend": (["tasks", "employees"], ["tasks"]),
    "report": (["tasks", "employees", "projects"], reporting.REPORT_NAMES),
}


def run_stage(spark: SparkSession, name: str, store: TableStore, out: str, as_of: dt.date) -> tuple[DataFrame, str]:
    """Run one of ``STAGES``; returns what it produced and where its snapshot or output went."""
    run_at = dt.datetime(as_of.year, as_of.month, as_of.day)
    if name == "report":
        tables = (store.read(table) for table in STAGES[name][0])
        folder, counts = reporting.publish_reports(spark, *tables, os.path.join(out, "reports"), as_of)
        return counts, folder
    jobs = {
        "ingest": lambda: ingest_jobs.ingest_stage(spark, store.read("issue_pages"), store, os.path.join(out, "ingest")).tasks,
        "estimate": lambda: estimate_stage(spark, store),
        "tag": lambda: tag_stage(spark, store, run_at),
        "profile": lambda: profile_stage(spark, store, as_of),
        "recommend": lambda: recommend_stage(spark, store, as_of),
    }
    produced = jobs[name]()
    return produced, store.latest_path(STAGES[name][1][0])


def run_stages(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Ingest, estimate, tag, profile, recommend and report in order; stop at the first failure.

    Returns one row per completed stage with the rows it produced and where
    its snapshot or output went.
    """
    store, out = fresh_store(spark, data_dir)
    done = []
    for name in STAGES:
        produced, where = run_stage(spark, name, store, out, as_date(as_of))
        done.append((name, int(produced.count()), where))
    return spark.createDataFrame(done, "stage string, rows bigint, output string")


def run_all_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole workflow over the tables in ``data_dir``."""
    return run_stages(spark, data_dir)
