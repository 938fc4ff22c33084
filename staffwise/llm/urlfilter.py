"""Accept or reject URLs by rules, and by two character language models where no rule fits.

URLs that a rule decides are the examples.  Counts of character sequences give
one variable-order Markov model of accepted URLs and one of rejected URLs: the
probability of a character after up to four others is smoothed toward the one
after a shorter context, down to a uniform alphabet.  A URL's score is the
difference of its two log-likelihoods divided by its length, and the threshold
is the score that best separates examples held out from the counts.

Everything is built from DataFrame functions.  Null URLs and URLs without
``://`` have an empty host and path, and are judged like any other.  Rules look at
host and path, the language models at the whole URL.  Repeated rows are judged alike.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffwise.llm.storage import saved

# Verdict, host and path of each rule; the longest that fits decides.
RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]

ORDER = 5  # characters per sequence: one and its context
PRIOR = 2.0  # weight of the shorter context, in observations
ALPHABET = 256
BINS = 200  # score steps per unit when the threshold is chosen


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path."""
    url = F.coalesce(url, F.lit(""))
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, ascii_uppercase, ascii_lowercase), path


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest fitting rule as ``struct<verdict, rule>``, or null."""
    ordered = sorted(rules, key=lambda r: -len(r[1] + r[2]))
    fits = [
        F.when(
            ((host == name) | F.endswith(host, F.lit(f".{name}"))) & F.startswith(path, F.lit(start)),
            F.struct(F.lit(verdict).alias("verdict"), F.lit(name + start).alias("rule")),
        )
        for verdict, name, start in ordered
    ]
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<verdict: string, rule: string>")


def _sequences(text: Column) -> Column:
    """Every character with the ``ORDER - 1`` before it; the text's edges are characters too."""
    padded = F.concat(F.lit("\x01" * (ORDER - 1)), text, F.lit("\x02"))
    return F.transform(F.sequence(F.lit(1), F.length(text) + 1), lambda i: F.substring(padded, i, F.lit(ORDER)))


def log_ratios(grams: DataFrame) -> DataFrame:
    """Log ratio of a character's probability under both models, per sequence.

    ``grams`` has ``gram, accepted, rejected``, one row per sequence seen
    anywhere, also where both counts are 0.
    """
    level, sides = None, ("accepted", "rejected")
    for size in range(1, ORDER + 1):
        counted = grams.groupBy(F.expr(f"right(gram, {size})").alias("gram")).agg(*(F.sum(side).alias(side) for side in sides))
        if size == 1:
            totals = grams.agg(*(F.coalesce(F.sum(side), F.lit(0)).alias(side) for side in sides)).first()
            for side in sides:
                counted = counted.withColumn(f"{side}_all", F.lit(totals[side])).withColumn(f"{side}_before", F.lit(1 / ALPHABET))
        else:
            context = Window.partitionBy(F.expr(f"left(gram, {size - 1})"))
            counted = counted.select("*", *(F.sum(side).over(context).alias(f"{side}_all") for side in sides))
            shorter = level.select(F.col("gram").alias("shorter"), *(F.col(f"{side}_p").alias(f"{side}_before") for side in sides))
            counted = counted.join(shorter, F.expr(f"right(gram, {size - 1})") == F.col("shorter")).drop("shorter")
        level = counted.select(
            "gram",
            *(((F.col(side) + PRIOR * F.col(f"{side}_before")) / (F.col(f"{side}_all") + PRIOR)).alias(f"{side}_p") for side in sides),
        )
    return level.select("gram", F.log(F.col("accepted_p") / F.col("rejected_p")).alias("ratio"))


def judge(urls: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Add host, path, rule, score, and verdict to ``page_id, url``."""
    host, path = url_parts(F.col("url"))
    parts = urls.select("page_id", host.alias("host"), path.alias("path"), F.coalesce("url", F.lit("")).alias("address"))
    parts = parts.withColumn("fit", matching_rule(F.col("host"), F.col("path"), rules))
    # The same address is judged once, however many pages have it.
    texts = parts.select("address", "fit.verdict").distinct()
    held_out = F.pmod(F.xxhash64("address"), F.lit(5)) == 0
    exploded = texts.select("address", F.when(~held_out, F.col("verdict")).alias("example"), F.explode(_sequences(F.col("address"))).alias("gram"))
    seen = exploded.groupBy("gram").agg(
        F.count(F.when(F.col("example") == "allow", 1)).alias("accepted"),
        F.count(F.when(F.col("example") == "block", 1)).alias("rejected"),
    )
    ratios = log_ratios(saved(seen, "url-sequences"))
    scores = exploded.join(ratios, "gram").groupBy("address").agg(F.avg("ratio").alias("score"))
    scores = saved(scores.join(texts, "address"), "url-scores")
    threshold = calibrate(scores.where(held_out & F.col("verdict").isNotNull()))
    judged = F.when(F.col("score") >= threshold, "allow").otherwise("block")
    joined = parts.join(scores.select("address", "score"), "address", "left")
    return joined.select("page_id", "host", "path", F.col("fit.rule").alias("rule"), F.coalesce("fit.verdict", judged).alias("verdict"), "score")


def calibrate(examples: DataFrame) -> float:
    """The threshold with the highest mean of both classes' shares on the right side; 0 without examples."""
    limit = 20 * BINS
    bins = examples.groupBy(F.greatest(F.lit(-limit), F.least(F.lit(limit), F.floor(F.col("score") * BINS))).alias("bin")).agg(
        F.count(F.when(F.col("verdict") == "allow", 1)).alias("allowed"), F.count(F.when(F.col("verdict") == "block", 1)).alias("blocked")
    )
    rows = sorted(bins.collect())  # at most 40 BINS + 1 rows
    allowed, blocked = sum(r.allowed for r in rows), sum(r.blocked for r in rows)
    if not allowed or not blocked:
        return 0.0
    best, threshold, below, caught = -1.0, 0.0, 0, 0
    for row in rows:
        share = (allowed - below) / allowed + caught / blocked
        if share > best:
            best, threshold = share, row.bin / BINS
        below, caught = below + row.allowed, caught + row.blocked
    return threshold


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the URL of every page."""
    return judge(spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url"), RULES)
