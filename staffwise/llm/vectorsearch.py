"""Exact top-k inner-product search by branch and bound over vertical blocks.

Vectors are compared in bounded groups, each stored dimension by dimension.
Partial products accumulate one block of dimensions at a time.  What the
remaining dimensions can still add or take away is at most the product of the
two remaining norms, so after every block a query keeps only the candidates
whose best case reaches the k-th best worst case, and the survivors are
compacted before the next block.  Nothing that could be among the k best is
dropped, ties included.

Null vectors and vectors with null or non-finite components take no part.
Shorter vectors count as padded with zeros.  A query never matches rows with
its own id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

QUERY_GROUP = 1_000
CANDIDATE_GROUP = 8_000
BLOCK = 16


def whole_components(vector: Column) -> Column:
    """floor(256 x) of every component, or null if one is null or not finite."""
    wide = F.transform(vector, lambda x: x.cast("double"))
    usable = F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(wide, lambda x: F.floor(x * 256)))


def _vertical(rows: pa.Table, dims: int) -> np.ndarray:
    """Vectors as a (dims x n) matrix of integers."""
    column = rows["v"].combine_chunks()
    column = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
    sizes = np.diff(np.asarray(column.offsets))
    out = np.zeros((dims, len(column)), np.int64)
    where = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[where, np.repeat(np.arange(len(column)), sizes)] = np.asarray(column.flatten())
    return out


def _left_over(matrix: np.ndarray) -> np.ndarray:
    """Norm of each vector's components from every block's end on."""
    tail = np.cumsum((matrix.astype(float) ** 2)[::-1], axis=0)[::-1]
    tail = np.vstack([tail, np.zeros(matrix.shape[1])])
    return np.sqrt(tail[[min(b + BLOCK, len(matrix)) for b in range(0, max(len(matrix), 1), BLOCK)]])


def best_in_group(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, candidates: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    """(query id, candidate id, score) of each query's ``k`` best; matrices are (dims x n)."""
    found = []
    left_q, left_c = _left_over(queries), _left_over(candidates)
    wide = candidates.astype(float)
    opening = queries[:BLOCK].T.astype(float) @ wide[:BLOCK]
    for i, query_id in enumerate(query_ids):
        alive = np.flatnonzero(ids != query_id)
        done = opening[i, alive]
        query = queries[:, i].astype(float)
        for block in range(len(left_q)):
            if block:
                at = slice(block * BLOCK, (block + 1) * BLOCK)
                done = done + query[at] @ wide[at, alive]
            if len(alive) <= k:
                break
            # A little room for rounding of the floating-point sums.
            slack = left_q[block, i] * left_c[block, alive] * (1 + 1e-9) + 1e-9 * np.abs(done)
            floor = np.partition(done - slack, len(alive) - k)[len(alive) - k]
            keep = done + slack >= floor
            alive, done = alive[keep], done[keep]
        scores = queries[:, i] @ candidates[:, alive]
        for j in np.lexsort((ids[alive], -scores))[:k]:
            found.append((int(query_id), int(ids[alive[j]]), int(scores[j])))
    return found


def top_k(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest inner products per query; both inputs have ``id long, v array<long>``.

    Every group of queries meets every group of candidates in a task of its
    own; ties go to the smaller id.  Rows with equal ids count as one, with the
    smallest vector.
    """
    queries, candidates = (rows.groupBy("id").agg(F.min("v").alias("v")) for rows in (queries, candidates))
    query_groups = max(1, -(-queries.count() // QUERY_GROUP))
    candidate_groups = max(1, -(-candidates.count() // CANDIDATE_GROUP))

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        kind = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])
        if not left.num_rows or not right.num_rows:
            return kind.empty_table()
        dims = max(int(np.diff(np.asarray(part.offsets)).max(initial=0)) for t in (left, right) for part in t["v"].chunks)
        rows = best_in_group(np.asarray(left["id"]), _vertical(left, dims), np.asarray(right["id"]), _vertical(right, dims), k)
        return pa.Table.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)] if rows else [[], [], []], schema=kind)

    def group(n: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n).cast("long"))

    def each(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    q = queries.select("id", "v", group(query_groups).alias("q"), each(candidate_groups).alias("c"))
    c = candidates.select("id", "v", each(query_groups).alias("q"), group(candidate_groups).alias("c"))
    near = q.groupBy("q", "c").cogroup(c.groupBy("q", "c")).applyInArrow(compare, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all vectors."""
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet").select(F.col("vec_id").alias("id"), whole_components(F.col("embedding")).alias("v"))
    usable = rows.where(F.col("v").isNotNull())
    return top_k(usable.where(F.col("id") % 50 == 0), usable, 5)
