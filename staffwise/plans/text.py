"""Jobs over hand labels and task texts: the tagger's inputs and text features."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark import StorageLevel

from staffwise.operators import labels as L
from staffwise.operators import matching, profiles
from staffwise.operators import textfeatures as TF
from staffwise.plans.workforce import DEFAULT_AS_OF
from staffwise.session import warehouse_dir
from staffwise.sources import fs
from staffwise.sources.tables import read_table

# Texts whose terms are counted by one task: a text gives many more rows than its key.
TEXTS_PER_PARTITION = 2_000


def _labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.read_hand_labels(read_table(spark, data_dir, "task_labels"))


def _tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tasks")


def read_hand_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Task key and list of skill labels per hand-label row; fails on an empty label table."""
    raw = L.require_rows(read_table(spark, data_dir, "task_labels"), "task_labels")
    return L.read_hand_labels(raw)


def missing_label_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label keys naming no stored task, or a task without text."""
    return L.missing_label_keys(_labels(spark, data_dir), _tasks(spark, data_dir))


def labelled_task_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each hand-label row with its task's text."""
    return L.labelled_task_texts(_labels(spark, data_dir), _tasks(spark, data_dir))


def label_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct labels with row and key counts."""
    return L.label_vocabulary(_labels(spark, data_dir))


def multi_hot_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """0/1 label vector per labelled example over the label vocabulary."""
    labels = _labels(spark, data_dir)
    examples = L.labelled_task_texts(labels, _tasks(spark, data_dir))
    return L.multi_hot(examples, L.label_vocabulary(labels)).select("task_key", "vector")


def task_tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term weights of every task text, vocabulary and IDF learned from the labelled tasks."""
    tasks = _tasks(spark, data_dir)
    labelled = L.labelled_task_texts(_labels(spark, data_dir), tasks)
    idf = TF.fit_idf(labelled)
    return TF.tfidf(tasks.where(F.col("text").isNotNull()).select("task_key", "text"), idf)


def _training_docs(spark: SparkSession, data_dir: str, as_of) -> DataFrame:
    return matching.training_texts(_tasks(spark, data_dir), read_table(spark, data_dir, "employees"))


def top_corpus_terms(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The 250 most frequent terms of the training pairs' task texts."""
    return TF.top_terms(_training_docs(spark, data_dir, as_of))


def text_factor_model(docs: DataFrame, k: int = TF.MAX_FACTORS):
    """Fit the text-factor model on documents: (idf, right singular vectors, k).

    Term counts are computed once and kept (memory, spilling to disk) for
    the vocabulary, IDF and weight passes.
    """
    docs = docs.dropDuplicates(["task_key"])
    counts = TF.term_counts(docs).persist(StorageLevel.MEMORY_AND_DISK)
    vocab = TF.top_terms_from_counts(counts).select("term", (F.col("rank") - 1).alias("idx")).cache()
    # Marked as the small side: term counts look small before texts are split into terms.
    idf = F.broadcast(spark_local(TF.idf_from_counts(counts, docs.agg(F.count(F.lit(1)).alias("_n")), vocab)))
    weights = TF.tfidf_from_counts(counts, idf)
    vectors, kk = TF.right_singular_vectors(weights, vocab, k)
    counts.unpersist()
    vocab.unpersist()
    return idf, vectors, kk


def spark_local(df: DataFrame) -> DataFrame:
    """A small, already computed table as a literal DataFrame (bounded by the vocabulary)."""
    rows = df.collect()
    return df.sparkSession.createDataFrame(rows, df.schema)


def text_factors(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Task texts projected onto the leading singular directions of the training texts."""
    docs = _training_docs(spark, data_dir, as_of)
    idf, vectors, k = text_factor_model(docs)
    tasks = _tasks(spark, data_dir)
    targets = docs.select("task_key").unionByName(matching.planning_tasks(tasks).select("task_key")).distinct()
    target_docs = targets.join(tasks.select("task_key", F.coalesce("text", F.lit("")).alias("text")), "task_key", "left")
    target_docs = target_docs.select("task_key", F.coalesce("text", F.lit("")).alias("text"))
    target_docs = target_docs.repartition(targets.count() // TEXTS_PER_PARTITION + 1, "task_key")
    weights = TF.tfidf(target_docs, idf)
    return TF.project_factors(weights, vectors, k, target_docs)


def _fingerprint(labelled: DataFrame, seed: int, variants: int) -> str:
    """Order-independent digest of the labelled rows, seed and variant count."""
    digest = labelled.select(
        F.xxhash64("task_key", "text", L.join_labels("labels")).alias("h")
    ).agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("h").cast("decimal(38,0)")).alias("s")).first()
    return f"n{digest['n']}-s{digest['s']}-seed{seed}-v{variants}-r{L.AUGMENT_REVISION}".replace("-", "_")


def augmented_set(spark: SparkSession, labelled: DataFrame, cache_dir: str, seed: int = L.DEFAULT_SEED,
                  variants: int = L.DEFAULT_VARIANTS) -> DataFrame:
    """The augmented set for these labelled rows and seed, built once and then reused."""
    path = os.path.join(cache_dir, _fingerprint(labelled, seed, variants))
    return fs.built_once(spark, path, lambda: L.augment(labelled, variants, seed))


def augment_labelled_texts(spark: SparkSession, data_dir: str, seed: int = L.DEFAULT_SEED) -> DataFrame:
    """Five reworded variants of each labelled text; saved and reused for the same inputs."""
    labelled = L.labelled_task_texts(_labels(spark, data_dir), _tasks(spark, data_dir))
    cache = os.path.join(warehouse_dir(spark), "augmented")
    return augmented_set(spark, labelled, cache, seed).select("task_key", "source_key", "labels", "text")


def training_corpus(spark: SparkSession, data_dir: str, seed: int = L.DEFAULT_SEED) -> DataFrame:
    """Labelled texts and their augmented variants."""
    labelled = L.labelled_task_texts(_labels(spark, data_dir), _tasks(spark, data_dir))
    cache = os.path.join(warehouse_dir(spark), "augmented")
    return L.training_corpus(labelled, augmented_set(spark, labelled, cache, seed))


def stratified_folds(spark: SparkSession, data_dir: str, seed: int = L.DEFAULT_SEED) -> DataFrame:
    """Five folds per distinct labelled key, balanced within each rarest-label stratum."""
    labelled = L.labelled_task_texts(_labels(spark, data_dir), _tasks(spark, data_dir))
    return L.stratified_folds(labelled, L.DEFAULT_FOLDS, seed)


def tagging_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored skill tags against hand labels: micro precision, recall, Hamming loss, Jaccard."""
    return L.tagging_quality(_labels(spark, data_dir), _tasks(spark, data_dir))
