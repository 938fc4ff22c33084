"""Language of web pages from several pieces of evidence, combined by Bayes' rule.

* Text: hashed byte trigrams under one distribution per language, counted over
  all documents of known language.
* Markup: the language that the page declares; how often such declarations agree
  with the text decides their weight.
* Address: pages of the same host tend to share a language.  A host's prior is
  smoothed toward that of its address suffix, and the suffix's toward that of
  all pages.  A page's own evidence is taken out of the counts of its own prior.

A page without text, declaration or host gets the prior alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from staffwise.llm.storage import saved
from staffwise.llm.urlfilter import url_parts
from staffwise.llm.wordscan import NON_WORD, Scanner, chunks

BUCKETS = 1 << 14
OVERLAP = 3.0  # each byte lies in three trigrams, which therefore count a third each
PRIOR_PAGES = 5.0  # weight of the wider level in a host's or suffix's prior


@dataclass
class TextModel:
    languages: list[str]
    log_p: np.ndarray  # languages x buckets


def _trigrams(scan: Scanner, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all trigrams (words' edges are spaces), and the text that each belongs to."""
    edge, none = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
    words = scan(pc.binary_join_element_wise(edge, pc.fill_null(texts, "").cast(pa.large_string()), edge, none))
    apart = scan.separators[words.data]
    code = np.where(apart, np.uint8(32), words.data).astype(np.uint32)
    code = (code[:-2] << 16) | (code[1:-1] << 8) | code[2:]
    owner = np.repeat(np.arange(len(texts)), np.diff(words.edge))
    kept = ~apart[1:-1] & (owner[2:] == owner[:-2])
    return ((code[kept] * np.uint32(0x9E3779B1)) >> np.uint32(18)).astype(np.int64), owner[:-2][kept]


def fit_text_model(documents: DataFrame) -> TextModel:
    """Count trigrams of every document whose ``lang`` is known."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan, totals = Scanner(NON_WORD, lower=True), {}
        for batch in batches:
            for begin, stop in chunks(batch.column(1)):
                codes = pc.dictionary_encode(batch.column(0)[begin:stop])
                buckets, owner = _trigrams(scan, batch.column(1)[begin:stop])
                kind = np.asarray(codes.indices)[owner]
                for i, lang in enumerate(codes.dictionary.to_pylist()):
                    totals[lang] = totals.get(lang, 0) + np.bincount(buckets[kind == i], minlength=BUCKETS)
        for lang, n in totals.items():
            used = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(n[used])], ["lang", "bucket", "n"])

    counts = documents.where("lang is not null").select("lang", "text").mapInArrow(count, "lang string, bucket long, n long")
    rows = counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()  # at most languages x BUCKETS
    languages = sorted(set(rows["lang"]))
    table = np.full((len(languages), BUCKETS), 0.5)
    table[[languages.index(x) for x in rows["lang"]], rows["bucket"].to_numpy(int)] += rows["n"].to_numpy(float)
    return TextModel(languages, np.log(table / table.sum(1, keepdims=True)))


def text_evidence(model: TextModel, text: Column) -> Column:
    """Log likelihood of the text under each language, as an array."""

    @arrow_udf("array<double>")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scan = Scanner(NON_WORD, lower=True)
        for texts in batches:
            out = np.zeros((len(texts), len(model.languages)))
            for begin, stop in chunks(texts):
                buckets, owner = _trigrams(scan, texts[begin:stop])
                for i, row in enumerate(model.log_p):
                    out[begin:stop, i] = np.bincount(owner, row[buckets], stop - begin) / OVERLAP
            yield pa.array(out.tolist(), pa.list_(pa.float64()))

    return score(text)


def visible_text(html: Column) -> Column:
    """Text of a page without scripts, styles, comments and tags."""
    hidden = F.regexp_replace(F.coalesce(html, F.lit("")), r"(?is)<script\b.*?</script>|<style\b.*?</style>|<!--.*?-->", " ")
    return F.regexp_replace(hidden, r"<[^>]*>", " ")


def declared_language(html: Column) -> Column:
    """Main language code in the ``lang`` of the ``html`` element, or null."""
    code = F.lower(F.regexp_extract(F.coalesce(html, F.lit("")), r"(?i)<html\b[^>]*?\slang\s*=\s*[\"']?([a-z]+)", 1))
    return F.when(code != "", code)


def _posterior(log_weights: Column) -> Column:
    """Probabilities from an array of unnormalised log weights."""
    top = F.array_max(log_weights)
    weights = F.transform(log_weights, lambda w: F.exp(w - top))
    total = F.aggregate(weights, F.lit(0.0), lambda a, w: a + w)
    return F.transform(weights, lambda w: w / total)


def identify(pages: DataFrame, model: TextModel) -> DataFrame:
    """Language of each page of ``page_id, url, html`` and its probability."""
    names, k = F.array(*map(F.lit, model.languages)), len(model.languages)
    if not k:
        return pages.select("page_id", F.lit(None).cast("string").alias("lang"), F.lit(None).cast("double").alias("probability"))
    host, _ = url_parts(F.col("url"))
    read = pages.select("page_id", host.alias("host"), declared_language(F.col("html")).alias("declared"), text_evidence(model, visible_text(F.col("html"))).alias("text_log"))
    read = read.withColumn("suffix", F.substring_index("host", ".", -1)).withColumn("text_lang", names[F.array_position("text_log", F.array_max("text_log")).cast("int") - 1])
    read = saved(read, "page-evidence")

    told = read.where(F.array_contains(names, F.col("declared")))
    agreed = told.agg(F.avg((F.col("declared") == F.col("text_lang")).cast("double"))).first()[0]
    agreed = min(max(agreed if agreed is not None else 0.5, 1 / k), 0.99)
    other = (1 - agreed) / max(k - 1, 1)
    known = F.array_contains(names, F.coalesce("declared", F.lit("")))
    evidence = F.zip_with("text_log", names, lambda t, n: t + F.when(known & (n == F.col("declared")), F.log(F.lit(agreed))).when(known, F.log(F.lit(max(other, 1e-6)))).otherwise(0.0))
    own = read.withColumn("evidence", evidence).withColumn("own", _posterior(F.col("evidence")))

    # Expected pages per language of each host, each suffix, and all pages.
    sums = [F.sum(F.col("own")[i]).alias(f"n{i}") for i in range(k)]
    hosts = own.groupBy("host", "suffix").agg(*sums)
    suffixes = hosts.groupBy("suffix").agg(*(F.sum(f"n{i}").alias(f"n{i}") for i in range(k)))
    world = suffixes.agg(*(F.coalesce(F.sum(f"n{i}"), F.lit(0.0)) for i in range(k))).first()
    counts = F.array(*(f"n{i}" for i in range(k)))
    per_host = hosts.select("host", "suffix", counts.alias("host_n")).join(suffixes.select("suffix", counts.alias("suffix_n")), "suffix").drop("suffix")

    def smoothed(count: Column, wider: Column) -> Column:
        left = F.zip_with(count, F.col("own"), lambda n, o: F.greatest(n - o, F.lit(0.0)))
        total = F.aggregate(left, F.lit(0.0), lambda a, n: a + n)
        return F.zip_with(left, wider, lambda n, w: (n + PRIOR_PAGES * w) / (total + PRIOR_PAGES))

    everywhere = F.array(*(F.lit((n + 1.0) / (sum(world) + k)) for n in world))
    prior = smoothed(F.col("host_n"), smoothed(F.col("suffix_n"), everywhere))
    fused = own.join(per_host, "host").withColumn("posterior", _posterior(F.zip_with("evidence", prior, lambda e, p: e + F.log(p))))
    best = F.array_max("posterior")
    return fused.select("page_id", names[F.array_position("posterior", best).cast("int") - 1].alias("lang"), best.alias("probability"), "text_lang", "declared", "host")


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every page, with the text model learned from all documents."""
    model = fit_text_model(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return identify(spark.read.parquet(f"{data_dir}/pages.parquet"), model)
