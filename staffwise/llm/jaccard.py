"""Near-duplicate texts by a chosen-path similarity join over word shingles.

Two texts are linked if the Jaccard similarity of their sets of five-word
shingles is at least 0.8.  Each set is embedded as minimum hashes, and similar
texts are gathered by splitting recursively: at every node a few coordinates
are chosen, the same for all texts there, and texts that share the value of a
chosen coordinate go on together.  With 1/0.8 coordinates per node on average, a
similar pair is expected to stay together at any depth while others part ways.
Small buckets are compared pair by pair.  In a large bucket all texts are
compared with a few of them, one from each group of texts linked so far, and
split further until the bucket is small or all its texts are linked to each
other.  Independent runs repeat this until the target recall, with more runs for
texts that were split more often.

What the runs link is then checked on the full shingle sets, within each group
of linked texts and in blocks of bounded size.

Words are runs of letters, digits and non-ASCII characters with A-Z in lower
case.  Texts of equal words are copies: the smallest id stands for them all.  A
text of fewer than five words is one shingle, and one without words is linked
to nothing, nor are null texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffwise.llm.components import components, merged
from staffwise.llm.storage import saved
from staffwise.llm.wordscan import NON_WORD, Scanner, chunks, mix, windows

SHINGLE = 5
SIMILARITY = 0.8
RECALL = 0.999
DEPTH = 3  # levels of splitting that the first runs allow for

COORDINATES = 128
CANDIDATE = SIMILARITY - 0.12  # of equal coordinates; over three standard deviations below
SMALL_BUCKET = 4096
PIVOTS = 16  # texts of a large bucket that all others there are compared with
BLOCK = 256


def runs_needed(similarity: float = SIMILARITY, recall: float = RECALL, depth: int = DEPTH) -> int:
    """Runs after which a pair of just this similarity has met at ``depth`` with probability ``recall``."""
    extra, together = 1 / similarity - 1, 1.0
    for _ in range(depth):
        one = similarity * together
        together = (1 - extra) * one + extra * (1 - (1 - one) ** 2)
    return math.ceil(math.log(1 - recall) / math.log(1 - together))


def shingles(scan: Scanner, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shingle hashes by text, the text of each, and two order-sensitive sums of each text's words."""
    words = scan(texts)
    owner, counts = words.owner(), words.counts()
    place = (np.arange(len(owner)) - words.first[:-1][owner]).astype(np.uint64)
    sums = np.zeros((2, len(counts)), np.uint64)
    some = np.flatnonzero(counts)
    for i in (0, 1):
        if len(some):
            sums[i, some] = np.add.reduceat(mix(words.hash + mix(2 * place + np.uint64(i))), words.first[some])
    values = windows(words.hash, SHINGLE)
    inside = owner[: len(values)] == owner[len(owner) - len(values) :]
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE))
    values = np.concatenate([values[inside], sums[0, short]])
    text = np.concatenate([owner[: len(inside)][inside], short])
    order = np.argsort(text, kind="stable")
    return values[order], text[order], sums


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    scan = Scanner(NON_WORD, lower=True)
    seeds = mix(np.arange(1, 2 * COORDINATES + 1, dtype=np.uint64)).astype(np.uint32)
    for batch in batches:
        for begin, stop in chunks(batch.column(1)):
            values, text, sums = shingles(scan, batch.column(1)[begin:stop])
            some, first = np.unique(text, return_index=True)
            short = (values >> np.uint64(32)).astype(np.uint32)
            least = np.empty((len(some), COORDINATES), np.uint32)
            for i in range(COORDINATES if len(some) else 0):
                least[:, i] = np.minimum.reduceat((short ^ seeds[i]) * (seeds[COORDINATES + i] | np.uint32(1)), first)
            size = 4 * COORDINATES
            ends = pa.py_buffer((np.arange(len(some) + 1) * size).astype(np.int32))
            sketch = pa.Array.from_buffers(pa.binary(), len(some), [None, ends, pa.py_buffer(least)])
            at = np.full(stop - begin, -1)
            at[some] = np.arange(len(some))
            where = pa.array(at, mask=at < 0)
            sums = sums.view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0)[begin:stop], pa.array(sums[0]), pa.array(sums[1]), sketch.take(where)], ["doc_id", "words_a", "words_b", "sketch"])


def _matrix(sketches: pa.Array | list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(sketches if isinstance(sketches, list) else sketches.to_pylist()), np.uint32).reshape(-1, COORDINATES)


def _children(path: np.ndarray, sketch: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows that go on from each node, and the node they reach."""
    rows, nodes = [], []
    for i in (0, 1):
        # Every node splits on one coordinate, and some on a second: 1 / SIMILARITY on average.
        draw = mix(path + np.uint64(3 * i + 1))
        row = np.arange(len(path)) if i == 0 else np.flatnonzero(mix(path + np.uint64(3)) < np.uint64((1 / SIMILARITY - 1) * 2**64))
        coordinate = (draw[row] % np.uint64(COORDINATES)).astype(np.int64)
        rows.append(row)
        nodes.append(mix(draw[row] + sketch[row, coordinate].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
    return np.concatenate(rows), np.concatenate(nodes)


def _roots(first: int, stop: int):
    """The first split of the runs from ``first`` up to ``stop``."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            sketch = _matrix(batch.column(1))
            for run in range(first, stop):
                rows, nodes = _children(np.full(len(sketch), mix(np.array([run + 1], np.uint64))[0]), sketch)
                yield pa.RecordBatch.from_arrays([pa.array(nodes.view(np.int64)), batch.column(0).take(pa.array(rows))], ["path", "doc_id"])

    return split


def _forest(alike: np.ndarray) -> np.ndarray:
    """For a symmetric relation, the first member of each one's component."""
    label = np.arange(len(alike))
    while True:
        least = label.copy()
        for i in np.flatnonzero(alike.any(1)):
            least[i] = min(label[i], label[alike[i]].min())
        least = least[least]
        if (least == label).all():
            return label
        label = least


def _alike(sketch: np.ndarray) -> np.ndarray:
    """Which pairs of sketches agree in enough coordinates, as a matrix."""
    out = np.empty((len(sketch), len(sketch)), bool)
    columns = np.ascontiguousarray(sketch.T)
    for begin in range(0, len(sketch), 64):
        equal = np.zeros((min(64, len(sketch) - begin), len(sketch)), np.uint8)
        for column in columns:
            equal += column[begin : begin + 64, None] == column[None]
        out[begin : begin + 64] = equal >= CANDIDATE * COORDINATES
    return out


def _compare_small(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links inside small buckets, as a forest."""
    for batch in batches:
        a, b = [], []
        for members in batch.column(0):
            rows = sorted(members.as_py(), key=lambda m: m["doc_id"])
            ids, sketch = np.array([m["doc_id"] for m in rows]), _matrix([m["sketch"] for m in rows])
            label = _forest(_alike(sketch) if len(ids) > 8 else (sketch[:, None] == sketch[None]).sum(2) >= CANDIDATE * COORDINATES)
            linked = label != np.arange(len(ids))
            a += ids[linked].tolist()
            b += ids[label[linked]].tolist()
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _split_large(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link members of a large bucket to every pivot like them, and send all but the pivots to the next level."""
    for batch in batches:
        if not batch.num_rows:
            continue
        path = np.asarray(batch.column(0)).view(np.uint64)
        ids, sketch = np.asarray(batch.column(1)), _matrix(batch.column(2))
        listed = batch.column(3)
        pivots = listed.flatten()
        pivot, pivot_sketch = np.asarray(pivots.field("doc_id")), _matrix(pivots.field("sketch"))
        row = np.repeat(np.arange(len(ids)), np.asarray(listed.value_lengths()))
        same = pivot == ids[row]
        alike = [(sketch[row[at : at + 50_000]] == pivot_sketch[at : at + 50_000]).sum(1) >= CANDIDATE * COORDINATES for at in range(0, len(row), 50_000)]
        linked = np.flatnonzero(np.concatenate(alike) & ~same)
        # A pivot has been compared with the whole bucket.
        more = np.setdiff1d(np.arange(len(ids)), row[same])
        rows, nodes = _children(path[more], sketch[more])
        columns = [
            pa.array(np.concatenate([nodes.view(np.int64), np.zeros(len(linked), np.int64)])),
            pa.array(np.concatenate([ids[more[rows]], ids[row[linked]]])),
            pa.array(np.concatenate([np.zeros(len(rows), np.int64), pivot[linked]]), mask=np.arange(len(rows) + len(linked)) < len(rows)),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["path", "doc_id", "linked_to"])


def candidate_groups(sketches: DataFrame) -> DataFrame:
    """``node, root`` of each text of ``doc_id, sketch`` that the runs find similar to another, by group."""
    runs, depth, groups = 0, DEPTH, None
    while runs < (needed := runs_needed(depth=depth)):
        frontier = saved(sketches.mapInArrow(_roots(runs, needed), "path long, doc_id long"), "paths")
        runs, level = needed, 1
        while True:
            if groups is None:
                grouped = frontier.withColumn("label", F.col("doc_id"))
            else:
                grouped = frontier.join(groups, F.col("doc_id") == F.col("node"), "left").select("path", "doc_id", F.coalesce("root", "doc_id").alias("label"))
            # A bucket whose texts are all linked to each other has nothing more to find.
            sizes = grouped.groupBy("path").agg(F.count("*").alias("n"), F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
            small = frontier.join(sizes.where(F.col("n") <= SMALL_BUCKET).select("path"), "path")
            # Runs often gather the same texts again; each set of texts is compared once.
            sets = small.groupBy("path").agg(F.sort_array(F.collect_set("doc_id")).alias("ids")).where("size(ids) > 1").groupBy("ids").agg(F.min("path").alias("bucket"))
            members = sets.select("bucket", F.explode("ids").alias("doc_id")).join(sketches, "doc_id")
            buckets = members.groupBy("bucket").agg(F.collect_list(F.struct("doc_id", "sketch")).alias("members"))
            links = buckets.select("members").mapInArrow(_compare_small, "a long, b long").distinct()

            large = grouped.join(sizes.where(F.col("n") > SMALL_BUCKET).select("path"), "path")
            one = large.groupBy("path", "label").agg(F.min(F.struct(F.xxhash64("path", "doc_id").alias("draw"), "doc_id")).alias("first"))
            order = F.row_number().over(Window.partitionBy("path").orderBy("first"))
            chosen = one.withColumn("rank", order).where(F.col("rank") <= PIVOTS).select("path", F.col("first.doc_id").alias("doc_id")).join(sketches, "doc_id")
            pivots = chosen.groupBy("path").agg(F.collect_list(F.struct("doc_id", "sketch")).alias("pivots"))
            rows = large.join(sketches, "doc_id").join(pivots, "path").select("path", "doc_id", "sketch", "pivots")
            split = saved(rows.mapInArrow(_split_large, "path long, doc_id long, linked_to long"), "paths")
            groups = merged(groups, links.unionByName(split.where("linked_to is not null").select(F.col("doc_id").alias("a"), F.col("linked_to").alias("b"))))
            frontier = split.where("linked_to is null").drop("linked_to")
            if frontier.isEmpty():
                break
            if depth == DEPTH and level == 1:
                # From here on only the texts of large buckets are left, and so are their sketches.
                sketches = saved(sketches.join(frontier.select("doc_id").distinct(), "doc_id", "left_semi"), "sketches")
            level += 1
        depth = max(depth, level)
    return groups


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    scan = Scanner(NON_WORD, lower=True)
    for batch in batches:
        for begin, stop in chunks(batch.column(1)):
            values, text, _ = shingles(scan, batch.column(1)[begin:stop])
            edge = np.searchsorted(text, np.arange(stop - begin + 1))
            sets = [np.unique(values[a:b]).tobytes() for a, b in zip(edge[:-1], edge[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0)[begin:stop], batch.column(2)[begin:stop], batch.column(3)[begin:stop], pa.array(sets, pa.binary())], ["doc_id", "root", "blocks", "shingles"])


def similar(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Which pairs of sorted sets have at least this Jaccard similarity, as a matrix."""
    size = np.array([len(s) for s in sets])
    if len(sets) == 2:
        shared = len(np.intersect1d(*sets, assume_unique=True))
        common = np.array([[size[0], shared], [shared, size[1]]])
    else:
        token, inverse, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        member = np.repeat(np.arange(len(sets)), size)
        everywhere = counts == len(sets)  # shared by all: counted without a column
        column = np.cumsum((counts > 1) & ~everywhere) - 1
        used = ((counts > 1) & ~everywhere)[inverse]
        member, column = member[used], column[inverse[used]]
        order = np.argsort(column, kind="stable")
        member, column = member[order], column[order]
        common = np.full((len(sets), len(sets)), float(everywhere.sum()))
        for begin in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
            a, b = np.searchsorted(column, [begin, begin + 4096])
            table = np.zeros((len(sets), 4096), np.float32)
            table[member[a:b], column[a:b] - begin] = 1
            common += table @ table.T
    alike = common >= threshold * (size[:, None] + size[None] - common) - 1e-9
    np.fill_diagonal(alike, False)
    return alike


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Exact links in each pair of blocks; rows come sorted by group and blocks."""

    def links(key: tuple, ids: list[int], own: list[int], sets: list[np.ndarray]) -> pa.RecordBatch:
        order = np.argsort(ids, kind="stable")
        ids, own, sets = np.array(ids)[order], np.array(own)[order], [sets[i] for i in order]
        alike = similar(sets, SIMILARITY)
        if key[1] != key[2]:
            alike &= own[:, None] != own[None]  # links inside a block are counted where it meets itself
        return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(alike.sum(1)), pa.array(ids[_forest(alike)])], ["doc_id", "n_links", "parent"])

    key, held = None, ([], [], [])
    for batch in batches:
        for root, low, high, doc, own, raw in zip(*(batch.column(i).to_pylist() for i in range(6)), strict=True):
            if (root, low, high) != key:
                if len(held[0]) > 1:
                    yield links(key, *held)
                key, held = (root, low, high), ([], [], [])
            for part, value in zip(held, (doc, own, np.frombuffer(raw, np.uint64)), strict=True):
                part.append(value)
    if len(held[0]) > 1:
        yield links(key, *held)


def near_duplicates(documents: DataFrame) -> DataFrame:
    """``doc_id, class_id, copy_of, n_links`` of every row of ``doc_id, text``.

    ``class_id`` is the smallest id among texts connected by links, ``copy_of``
    the smallest with the same words, and ``n_links`` the number of other
    different texts that this one is similar to.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    known = saved(documents.mapInArrow(_sketch, "doc_id long, words_a long, words_b long, sketch binary"), "sketches")
    worded = known.where("sketch is not null")
    copies = worded.groupBy("words_a", "words_b").agg(F.min("doc_id").alias("copy_of"))
    first = worded.join(copies.select(F.col("copy_of").alias("doc_id")).distinct(), "doc_id").select("doc_id", "sketch").dropDuplicates(["doc_id"])
    groups = candidate_groups(saved(first, "sketches"))

    # Blocks of each group, and every pair of blocks as a unit of work.
    sizes = groups.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = groups.join(sizes, "root").select(F.col("node").alias("doc_id"), "root", "blocks")
    texts = documents.join(members.hint("shuffle_hash"), "doc_id").select("doc_id", "text", "root", "blocks")
    sets = texts.mapInArrow(_sets, "doc_id long, root long, blocks int, shingles binary")
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    paired = sets.withColumn("own", own).withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    units = paired.select("root", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "doc_id", "own", "shingles")
    ordered = units.repartition("root", "low", "high").sortWithinPartitions("root", "low", "high")
    checked = saved(ordered.mapInArrow(_verify, "doc_id long, n_links long, parent long"), "links")
    classes = components(checked.select(F.col("doc_id").alias("a"), F.col("parent").alias("b")))
    counts = checked.groupBy("doc_id").agg(F.sum("n_links").alias("n_links")).where("n_links > 0")
    linked = counts.join(classes.withColumnRenamed("node", "doc_id"), "doc_id").select(F.col("doc_id").alias("copy_of"), "root", "n_links")

    rows = known.select("doc_id", "words_a", "words_b", F.col("sketch").isNotNull().alias("worded"))
    joined = rows.join(copies.withColumn("worded", F.lit(True)), ["words_a", "words_b", "worded"], "left").withColumn("copy_of", F.coalesce("copy_of", "doc_id"))
    return joined.join(linked, "copy_of", "left").select(
        "doc_id", F.coalesce("root", "copy_of").alias("class_id"), "copy_of", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class, copies and number of links of every document."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
