"""Document lengths in flat token files that have no index.

A token file is nothing but fixed-width ids, with an end-of-document id after
each document.  Files are cut into blocks that tasks read on their own, each
searching its ids for the separator at once.  Documents that cross blocks are
stitched by a prefix scan over one small row per block.

A file's last document may lack its separator.  An incomplete id at the end of
a file is ignored, and an empty file has no documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffwise.llm.storage import saved

BLOCK_BYTES = 16_000_000


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The Arrow file system of a path as Spark writes it (``file:/x``, ``s3://b/x``, ``/x``), and the path in it."""
    if re.match(r"\w+:/[^/]", path):
        path = path.replace(":/", ":///", 1)
    return fs.FileSystem.from_uri(path)


def scan_block(ids: np.ndarray, end_id: int) -> tuple[int, int, list[int]]:
    """Tokens before the first separator, tokens after the last, and the lengths between.

    Without a separator, the first is -1 and the second is the whole block.
    """
    ends = np.flatnonzero(ids == end_id)
    if not len(ends):
        return -1, len(ids), []
    return int(ends[0]), int(len(ids) - ends[-1] - 1), (np.diff(ends) - 1).tolist()


def document_lengths(spark: SparkSession, folder: str, end_id: int, dtype: str = "<u2", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``file, document, n_tokens`` of every document in the token files of ``folder``.

    Documents are numbered from 0 in each file; separators are not counted.
    """
    width = np.dtype(dtype).itemsize
    step = max(block_bytes // width, 1) * width
    files = spark.read.format("binaryFile").load(folder).select("path", (F.col("length") - F.col("length") % width).alias("size"))
    blocks = files.where("size > 0").select("path", "size", F.explode(F.expr(f"sequence(0L, size - 1, {step}L)")).alias("at"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, size, at in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                store, inner = open_store(path)
                with store.open_input_file(inner) as file:
                    ids = np.frombuffer(file.read_at(min(step, size - at), at), dtype)
                head, tail, lengths = scan_block(ids, end_id)
                values = ([path.rsplit("/", 1)[-1]], [at], [head], [tail], [lengths])
                kinds = (pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(values, kinds, strict=True)], ["file", "at", "head", "tail", "lengths"])

    found = saved(blocks.repartition("path", "at").mapInArrow(scan, "file string, at long, head long, tail long, lengths array<long>"), "blocks")
    # The lengths stay out of the windows, which see a few numbers per block of a file.
    order = Window.partitionBy("file").orderBy("at")
    ended = F.when(F.col("head") >= 0, F.col("between") + 1).otherwise(0)
    scanned = (
        found.select("file", "at", "head", "tail", F.size("lengths").alias("between"))
        .withColumn("run", F.sum((F.col("head") >= 0).cast("long")).over(order))
        .withColumn("first", F.sum(ended).over(order) - ended)
        .withColumn("open", F.sum("tail").over(Window.partitionBy("file", "run").orderBy("at")))
        .withColumn("carried", F.lag("open", 1, 0).over(order))
        .withColumn("is_last", F.lead("at").over(order).isNull())
    )
    closed = F.when(F.col("head") >= 0, F.concat(F.array(F.col("head") + F.col("carried")), "lengths")).otherwise(F.array().cast("array<long>"))
    rest = F.when(F.col("is_last") & (F.col("open") > 0), F.array("open")).otherwise(F.array().cast("array<long>"))
    each = found.select("file", "at", "lengths").join(scanned, ["file", "at"]).select("file", "first", F.posexplode(F.concat(closed, rest)).alias("i", "n_tokens"))
    return each.select("file", (F.col("first") + F.col("i")).alias("document"), "n_tokens")
