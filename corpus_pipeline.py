"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept.  Stages are written
as Parquet to shared storage in between, so a lost executor or a stopped run
costs one stage at most.

Stages work on the columns ``doc_id, text, lang, source, n_chars`` and leave out
any others.  Null texts count as empty.  Documents without an id are never taken
for copies, and of rows with equal ids the near-duplicate stage keeps one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffwise.llm import decontaminate, jaccard, packing, passages, toxicity
from staffwise.llm.storage import saved


COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _with_text(docs: DataFrame, text) -> DataFrame:
    """The columns of ``docs`` with a new text and its length."""
    changed = docs.withColumn("new_text", text)
    new = {"text": F.col("new_text"), "n_chars": F.length("new_text").cast("long")}
    return changed.select(*(new.get(c, F.col(c)).alias(c) for c in COLUMNS))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose toxicity score is below a half."""
    model = toxicity.fit_labelled(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.select(*COLUMNS).where(toxicity.score_column(model, "text") < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    docs = docs.select(*COLUMNS)
    kept = jaccard.near_duplicates(docs).where("doc_id = class_id").select("doc_id")
    found = docs.join(kept, "doc_id", "left_semi")
    # The join has sorted the rows by id already.
    first = found.withColumn("row", F.row_number().over(Window.partitionBy("doc_id").orderBy("doc_id"))).where("row = 1").drop("row")
    return first.unionByName(docs.where("doc_id is null"))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take passages out that an earlier document already has."""
    found = passages.without_repeats(docs.select(*COLUMNS))
    return _with_text(found, F.coalesce("passages.text", "text"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take passages out that benchmark items contain."""
    found = decontaminate.with_matches(docs.select(*COLUMNS), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return _with_text(found, decontaminate.without_spans(F.col("text"), F.col("found.spans")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all documents into padded training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("benchmark passages", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
