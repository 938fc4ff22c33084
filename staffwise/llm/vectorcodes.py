"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Codebooks start from the vectors with the smallest ids and are refined by moving
every entry to the mean of the parts assigned to it.  All arithmetic is on whole
numbers, so results do not depend on how the rows are partitioned.

The nearest entry is found by equal-average search.  The squared distance of two
parts is at least the squared difference of their component sums divided by their
length.  Entries are sorted by sum, and each part looks at them outward from its
own sum until that bound exceeds the best distance found.

Null vectors and vectors with null or non-finite components take no part.  Shorter
vectors count as padded with zeros.  Repeated rows count as often as they stand,
and equal ids among the first entries are ordered by their components.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffwise.llm.storage import saved
from staffwise.llm.vectorsearch import whole_components

PARTS = 16
ENTRIES = 64
ROUNDS = 2
FAR = 1 << 31  # sums of a part's components stay below this


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of and squared distance to each part's nearest entry; ties go to the lower index."""
    size = max(parts.shape[1], 1)
    order = np.argsort(entries.sum(1), kind="stable")
    # No part comes near the sums at both ends, which stop the search there.
    sums = np.concatenate([[-2 * FAR], entries.sum(1)[order], [2 * FAR]])
    own = parts.sum(1)
    right = np.searchsorted(sums, own)
    left = right - 1
    index, best = np.zeros(len(parts), np.int64), np.full(len(parts), FAR**2 // size)
    rows = np.arange(len(parts))
    while len(rows):
        below, above = own[rows] - sums[left[rows]], sums[right[rows]] - own[rows]
        down = below <= above
        gap = np.where(down, below, above)
        going = (gap < FAR) & (gap**2 <= best[rows] * size)
        rows, down = rows[going], down[going]
        entry = order[np.where(down, left[rows], right[rows]) - 1]
        distance = ((parts[rows] - entries[entry]) ** 2).sum(1)
        better = (distance < best[rows]) | ((distance == best[rows]) & (entry < index[rows]))
        index[rows[better]], best[rows[better]] = entry[better], distance[better]
        left[rows[down]] -= 1
        right[rows[~down]] += 1
    return index, best


def _padded(column: pa.Array, width: int) -> np.ndarray:
    """Lists of numbers as the rows of a matrix, filled up with zeros."""
    sizes = np.diff(np.asarray(column.offsets))
    out = np.zeros((len(column), width), np.int64)
    at = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[np.repeat(np.arange(len(column)), sizes), at] = np.asarray(column.flatten())
    return out


def _totals(codebooks: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per task, the number and the sum of the parts assigned to each entry."""
    parts, entries, size = codebooks.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((parts, entries, size + 1), np.int64)
        for batch in batches:
            vectors = _padded(batch.column(0), parts * size)
            for p in range(parts):
                part = vectors[:, p * size : (p + 1) * size]
                index, _ = nearest(part, codebooks[p])
                np.add.at(totals[p], index, np.hstack([part, np.ones((len(part), 1), np.int64)]))
        slot = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(totals.ravel()[slot])], ["slot", "total"])

    return add


def fit_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (parts x entries x components) for ``id, v array<long>``.

    With fewer vectors than ``entries`` there are as many entries as vectors.
    Only sums per entry come to the driver, never vectors beyond the first ones.
    """
    longest = vectors.agg(F.max(F.size("v"))).first()[0] or 0
    size = -(-longest // parts)
    first = vectors.orderBy("id", "v").limit(entries).select("v").collect()
    opening = np.zeros((len(first), parts * size), np.int64)
    for i, row in enumerate(first):
        opening[i, : len(row.v)] = row.v
    codebooks = np.ascontiguousarray(opening.reshape(len(first), parts, size).swapaxes(0, 1))
    for _ in range(rounds if len(first) else 0):
        summed = vectors.select("v").mapInArrow(_totals(codebooks), "slot long, total long").groupBy("slot").agg(F.sum("total").alias("total")).toPandas()
        totals = np.zeros((parts, len(first), size + 1), np.int64)
        totals.ravel()[summed["slot"].to_numpy()] = summed["total"].to_numpy()
        count = totals[:, :, size:]
        codebooks = np.where(count > 0, totals[:, :, :size] // np.maximum(count, 1), codebooks)
    return codebooks


def encode(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Add ``code`` (two hex digits per part) and ``error`` (squared distance) to rows with ``v array<long>``, which is dropped."""
    parts, _, size = codebooks.shape
    kept = [c for c in vectors.columns if c != "v"]
    kind = ", ".join(f"`{c}` {vectors.schema[c].dataType.simpleString()}" for c in kept)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digits = np.array([f"{i:02x}" for i in range(256)])
        for batch in batches:
            rows = _padded(batch.column(len(kept)), parts * size)
            codes, error = np.full(len(rows), "", f"U{2 * parts}"), np.zeros(len(rows), np.int64)
            for p in range(parts if len(rows) else 0):
                index, distance = nearest(rows[:, p * size : (p + 1) * size], codebooks[p])
                codes = np.char.add(codes, digits[index])
                error += distance
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], pa.array(codes.tolist(), pa.string()), pa.array(error)], [*kept, "code", "error"])

    return vectors.select(*kept, "v").mapInArrow(code, f"{kind}, code string, error long")


def codebook_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components as decimals, joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code and error of every usable vector, and how much error each label gathers."""
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet").select(F.col("vec_id").alias("id"), "label", whole_components(F.col("embedding")).alias("v"))
    vectors = rows.where(F.col("v").isNotNull())
    codebooks = fit_codebooks(vectors)
    coded = saved(encode(vectors, codebooks), "vector-codes")
    by_label = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "shared")
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("shared"))).select(
        F.col("id").alias("vec_id"), "code", "error", "label_error", F.lit(codebook_digest(codebooks)).alias("codebooks_sha256")
    )
