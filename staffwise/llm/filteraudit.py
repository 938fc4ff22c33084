"""How document filters overlap: what each one removes, in every order they can run in.

Every document is reduced to the set of filters that it fails.  From the number
of documents per set follows what each coalition of filters removes together, and
from that every figure of the report: a filter's removals at some step are the
difference between two coalitions.

A filter's fair share of all removals is its Shapley value.  It is the solution of
a least-squares problem over the coalitions, whose weights depend on their size
and whose solution must add up to what all filters remove.  The normal equations
are solved once in rational numbers, so the shares are exact: they come out as
whole numbers when added up over all orders.
"""

from __future__ import annotations

import json
from fractions import Fraction
from itertools import permutations
from math import comb, factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffwise.llm.storage import saved

MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITALS_PERCENT = 5
SYMBOLS = "[#$%&*|]"


def shapley_weights(n: int) -> list[list[int]]:
    """Per filter, the weight of each coalition's removals in its Shapley value times ``n!``.

    Coalitions are bit masks from 0 to ``2 ** n - 1``.
    """
    masks = range(2**n)
    kernel = {m: Fraction(n - 1, comb(n, m.bit_count()) * m.bit_count() * (n - m.bit_count())) for m in masks[1:-1]}
    # Normal equations with a multiplier for the sum of all shares; one right side per coalition.
    rows = []
    for i in range(n):
        left = [sum((w for m, w in kernel.items() if m >> i & m >> j & 1), Fraction(0)) for j in range(n)]
        rows.append(left + [Fraction(1)] + [kernel.get(m, Fraction(0)) * (m >> i & 1) for m in masks])
    rows.append([Fraction(1)] * n + [Fraction(0)] + [Fraction(int(m == masks[-1])) for m in masks])
    for i in range(n + 1):
        pivot = next(r for r in range(i, n + 1) if rows[r][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [value / rows[i][i] for value in rows[i]]
        for r in range(n + 1):
            if r != i and rows[r][i]:
                rows[r] = [a - rows[r][i] * b for a, b in zip(rows[r], rows[i], strict=True)]
    return [[int(value * factorial(n)) for value in row[n + 1 :]] for row in rows[:n]]


def interactions(failed: DataFrame, names: str) -> DataFrame:
    """Report of every order, filter and part.

    ``failed`` has ``part``, ``failed`` (bit ``i`` set if filter ``i`` rejects the
    document), ``good`` and ``toxic``; ``names`` holds one letter per filter.  All
    ``n!`` orders are listed, so this is meant for a handful of filters.
    """
    n, everyone = len(names), 2 ** len(names) - 1
    counted = failed.groupBy("part", "failed").agg(
        F.count("*").alias("documents"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")
    )

    def removals(column: str) -> Column:
        hit = [F.when(F.col("failed").bitwiseAND(F.lit(m)) != 0, F.col(column)).otherwise(0) for m in range(everyone + 1)]
        return F.array(*[F.sum(h) for h in hit]).alias(column)

    parts = counted.groupBy("part").agg(F.sum("documents").alias("total"), *[removals(c) for c in ("documents", "good", "toxic")])
    weighted = [F.aggregate(F.zip_with("documents", F.lit(w), lambda v, k: v * k), F.lit(0).cast("long"), lambda a, b: a + b) for w in shapley_weights(n)]
    steps = []
    for order in permutations(range(n)):
        before = 0
        for step, i in enumerate(order, 1):
            steps.append({"order": "".join(names[j] for j in order), "step": step, "i": i, "before": before, "after": before | 1 << i})
            before |= 1 << i
    listed = F.from_json(F.lit(json.dumps(steps)), "array<struct<order:string,step:int,i:int,before:int,after:int>>")
    rows = parts.withColumn("shares", F.array(*weighted)).select("*", F.explode(listed).alias("s"))

    def gained(column: str) -> Column:
        return F.get(column, F.col("s.after")) - F.get(column, F.col("s.before"))

    bit = F.col("s.after") - F.col("s.before")
    return rows.select(
        "part",
        F.col("s.order").alias("filter_order"),
        F.col("s.step").alias("step"),
        (F.col("total") - F.get("documents", F.col("s.after"))).alias("kept"),
        gained("documents").alias("removed"),
        (F.get("documents", bit) - gained("documents")).alias("redundant"),
        (F.get("documents", F.lit(everyone)) - F.get("documents", F.lit(everyone) - bit)).alias("unique_fails"),
        gained("good").alias("good_lost"),
        gained("toxic").alias("toxic_lost"),
        F.get("shares", F.col("s.i")).alias("shapley"),
    )


def text_failures(text: Column) -> list[Column]:
    """Whether a text is short, repetitive, shouting or full of symbols; a null text is empty."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return [
        F.size(words) < MIN_WORDS,
        100 * F.size(F.array_distinct(words)) < MIN_DISTINCT_PERCENT * F.size(words),
        100 * capitals > MAX_CAPITALS_PERCENT * F.length(text),
        text.rlike(SYMBOLS),
    ]


def document_failures(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, failed, good, toxic`` of every document, for ``interactions``.

    The fifth filter rejects a text that a smaller ``doc_id`` has too.  Documents
    without an id, and equal rows, are not copies of each other.  The part is the
    document's source, with null as an empty string.  A document is good or toxic
    if any of its labels says so.
    """
    mask = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(text_failures(F.col("text")))), F.lit(0))
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    checked = saved(documents.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), mask.alias("failed"), digest.alias("digest")), "checked-documents")
    # Joined by id as well, so that a text with many copies is no hot key.
    first = checked.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    joined = checked.join(first, ["doc_id", "digest"], "left").join(marks, "doc_id", "left")
    copy = F.col("first").isNull() & F.col("doc_id").isNotNull()
    return joined.select("part", (F.col("failed") + F.when(copy, 16).otherwise(0)).alias("failed"), "good", "toxic")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How five quality filters overlap on each source's documents, in all 120 orders."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return interactions(document_failures(documents, spark.read.parquet(f"{data_dir}/labels.parquet")), "ABCDE")
