"""Toxicity scores from averaged subword embeddings under a linear softmax.

Every word is a bag of character n-grams (over its UTF-8 bytes, with the word's
edges as characters).  N-grams share a table of hashed embeddings, so a
misspelling never seen in training still has most of its n-grams in common with
the word it disguises.  A window of consecutive words is the average of its
n-gram vectors, a linear softmax turns the average into class probabilities,
and a text is as toxic as its most toxic window: one insult in a long text
counts as much as in a short one.  Embeddings and softmax are trained together.

Missing and empty texts have no windows and get the score of the bias alone.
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

from staffwise.llm.wordscan import NON_WORD, Scanner, chunks, spans

GRAM_SIZES = (3, 4, 5)
BUCKETS = 1 << 16
WINDOW_WORDS = 3

# Bounds of the labelled sample that the classifier is fitted on.
MAX_TRAINING_TEXTS = 8_000
MAX_TRAINING_CHARS = 8_000  # longer texts are not used for fitting


@dataclass
class SubwordModel:
    """Embeddings (buckets x dims), softmax weights (2 x dims) and biases (2)."""

    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def gram_logits(self) -> np.ndarray:
        """What each n-gram adds to the log odds of class 1, before averaging."""
        return (self.embeddings @ (self.weights[1] - self.weights[0])).astype(np.float32)

    def log_odds(self) -> LogOdds:
        return LogOdds(self.gram_logits(), float(self.bias[1] - self.bias[0]))


@dataclass
class LogOdds:
    """All that scoring needs of a model: the n-grams' logits and the bias."""

    grams: np.ndarray
    bias: float


class Grams:
    """N-gram buckets of a batch of texts, and the windows of words over them."""

    def __init__(self, scan: Scanner, texts: pa.Array):
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        edge, none = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
        words = scan(pc.binary_join_element_wise(edge, texts, edge, none))
        data = np.where(scan.separators[words.data], np.uint8(32), words.data).astype(np.uint32)
        self.buckets = []
        code = data.copy()
        for n in range(2, max(GRAM_SIZES) + 1):
            code = code[:-1] * np.uint32(0x01000193) + data[n - 1 :] + np.uint32(n)
            if n in GRAM_SIZES:
                self.buckets.append(((code * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype(np.uint16))
        self.start, self.end = words.start - 1, words.end + 1
        # Window i runs from word i to ``last[i]``, both in one text; short texts are one window.
        counts = words.counts()
        per_text = np.where(counts > 0, np.maximum(counts - WINDOW_WORDS + 1, 1), 0)
        self.first = np.concatenate([[0], np.cumsum(per_text)])
        self.window = spans(words.first[:-1], per_text)
        self.last = self.window + np.repeat(np.minimum(counts, WINDOW_WORDS), per_text) - 1

    def ranges(self, chosen: np.ndarray | slice = slice(None)) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per n-gram size, the half-open range of n-gram positions in each window."""
        begin, end = self.start[self.window[chosen]], self.end[self.last[chosen]]
        return [(begin, np.maximum(end - n + 1, begin)) for n in GRAM_SIZES]

    def logits(self, gram_logits: np.ndarray) -> np.ndarray:
        """Average n-gram logit of every window."""
        total, size = np.zeros(len(self.window)), np.zeros(len(self.window))
        for buckets, (begin, end) in zip(self.buckets, self.ranges(), strict=True):
            sums = np.concatenate([[0.0], np.cumsum(gram_logits[buckets], dtype=np.float64)])
            total += sums[end] - sums[begin]
            size += end - begin
        return total / np.maximum(size, 1)

    def best(self, gram_logits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The texts that have words, and each one's window with the highest logit."""
        logits = self.logits(gram_logits)
        owners = np.flatnonzero(np.diff(self.first))
        text = np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))
        order = np.lexsort((logits, text))
        return owners, order[self.first[owners + 1] - 1]

    def of(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """N-gram buckets in the given windows, and which window each belongs to."""
        found, owner = [], []
        for buckets, (begin, end) in zip(self.buckets, self.ranges(windows), strict=True):
            found.append(buckets[spans(begin, end - begin)])
            owner.append(np.repeat(np.arange(len(windows)), end - begin))
        return np.concatenate(found), np.concatenate(owner)


def fit(texts: list[str], labels: np.ndarray, dims: int = 8, rounds: int = 12, steps: int = 40, seed: int = 7) -> SubwordModel:
    """Train embeddings and softmax jointly with Adam.

    The first round averages over a few windows spread over each text.  Later
    rounds train on the window that the model then finds most toxic.
    """
    rng = np.random.default_rng(seed)
    model = SubwordModel(rng.normal(0, 0.1, (BUCKETS, dims)), rng.normal(0, 0.1, (2, dims)), np.zeros(2))
    labels = np.asarray(labels, int)
    if len(set(labels.tolist())) < 2:
        model.weights[:] = 0
        model.bias[:] = [-4 * (labels == 0).any(), -4 * (labels == 1).any()]
        model.bias[:] = model.bias[::-1] if len(labels) else [0, -4]
        return model
    scan, column = Scanner(NON_WORD, lower=True), pa.array(texts, pa.large_string())
    parts = [(begin, Grams(scan, column[begin:stop])) for begin, stop in chunks(column)]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in (model.embeddings, model.weights, model.bias)]
    done = 0
    for round_ in range(rounds):
        rows, grams, owners, at = [], [], [], 0
        for begin, part in parts:
            if round_ == 0:
                counts = np.diff(part.first)
                owned = np.repeat(np.flatnonzero(counts), 8)
                picked = part.first[owned] + (rng.random(len(owned)) * counts[owned]).astype(int)
            else:
                owned, picked = part.best(model.gram_logits())
            found, owner = part.of(picked)
            rows.append(begin + owned)
            grams.append(found)
            owners.append(owner + at)
            at += len(picked)
        rows, grams, owners = map(np.concatenate, (rows, grams, owners))
        size = np.maximum(np.bincount(owners, minlength=at), 1)
        target = np.eye(2)[labels[rows]]
        for _ in range(steps):
            # The average vector only enters through its two logits, so gradients need one scalar per n-gram.
            by_gram = model.embeddings @ model.weights.T
            logits = np.stack([np.bincount(owners, by_gram[grams, c], at) for c in (0, 1)], 1) / size[:, None] + model.bias
            p = np.exp(logits - logits.max(1, keepdims=True))
            slope = (p / p.sum(1, keepdims=True) - target) / at
            share = slope / size[:, None]
            pull = np.stack([np.bincount(grams, share[owners, c], BUCKETS) for c in (0, 1)], 1)
            gradients = (pull @ model.weights + 1e-5 * model.embeddings, pull.T @ model.embeddings + 1e-4 * model.weights, slope.sum(0))
            done += 1
            for value, gradient, (mean, square) in zip((model.embeddings, model.weights, model.bias), gradients, moments, strict=True):
                mean += 0.1 * (gradient - mean)
                square += 0.01 * (gradient**2 - square)
                value -= 0.03 * (mean / (1 - 0.9**done)) / (np.sqrt(square / (1 - 0.99**done)) + 1e-7)
    return model


def score_column(model: LogOdds, text: Column | str) -> Column:
    """Probability (0 to 1) that a text is toxic; whole texts, in vectorised batches."""
    table, bias = model.grams, model.bias

    @arrow_udf("double")
    def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scan = Scanner(NON_WORD, lower=True)
        for texts in batches:
            out = np.full(len(texts), bias)
            for begin, stop in chunks(texts):
                part = Grams(scan, texts[begin:stop])
                owners = np.flatnonzero(np.diff(part.first))
                if len(owners):
                    out[begin + owners] += np.maximum.reduceat(part.logits(table), part.first[owners])
            yield pa.array(1 / (1 + np.exp(-np.clip(out, -50, 50))))

    return toxicity(text)


def held_out(doc_id: str) -> Column:
    """True for the fifth of all documents that is kept for evaluation."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def _fit_sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fit on all rows of ``doc_id, text, toxic`` and give the n-grams' logits and the bias."""
    rows = [row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True)]
    rows.sort()
    model = fit([text for _, text, _ in rows], np.array([toxic for *_, toxic in rows], int)).log_odds()
    yield pa.RecordBatch.from_arrays([pa.array([model.grams.tobytes()], pa.binary()), pa.array([model.bias])], ["grams", "bias"])


def fit_labelled(documents: DataFrame, labels: DataFrame) -> LogOdds:
    """Fit on a fixed, bounded sample of the labelled documents outside the held-out fifth.

    The sample is small enough for one task, which returns only the n-grams' logits.
    Without any labelled document every text gets the same low score.
    """
    usable = labels.where(F.col("toxic").isin(0, 1) & ~held_out("doc_id")).select("doc_id", "toxic")
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_TRAINING_TEXTS)
    texts = documents.select("doc_id", "text").where(F.length("text").between(1, MAX_TRAINING_CHARS))
    rows = texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic")
    fitted = rows.repartition(1).mapInArrow(_fit_sample, "grams binary, bias double").first()
    return LogOdds(np.frombuffer(fitted.grams, np.float32), fitted.bias) if fitted else fit([], np.zeros(0)).log_odds()


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; ``predicted`` is 1 from a score of 0.5."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit_labelled(documents, spark.read.parquet(f"{data_dir}/labels.parquet"))
    scored = documents.select("doc_id", held_out("doc_id").alias("held_out"), score_column(model, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
