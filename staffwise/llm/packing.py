"""Pack tokenised documents into training sequences with little padding.

Documents are cut into full windows and one remainder each.  Lengths are
rounded up to classes, and only the histogram of classes reaches the driver,
however many documents there are.  All ways to fill a window with up to three
classes are enumerated, non-negative least squares finds how often to repeat
each so that the histogram is used up, the counts are rounded down, and what is
left is packed greedily, class by class.  Pieces then look up their place by
their rank within their class, and the ids of each sequence are joined and padded.

A null or empty text is the end-of-document id alone.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from staffwise.llm.storage import saved
from staffwise.llm.tokens import WordTokens, tokenizer_path
from staffwise.llm.wordscan import chunks

WINDOW = 2048
CLASSES = 256
END_ID = 1

PIECES = "doc_id long, start long, length long, doc_tokens long, part int, size_class int, rank_in_part long"


def token_pieces(documents: DataFrame, tokenizer_file: str, window: int = WINDOW, with_ids: bool = False) -> DataFrame:
    """Tokenise ``doc_id, text`` and cut each document, with its end id, at multiples of ``window``.

    ``with_ids`` adds the ids of each piece.  The last three columns number the
    pieces of each length class within their partition.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shipped = documents.sparkSession.sparkContext.broadcast(file.read())
    unit = -(-window // CLASSES)
    schema = PIECES + (", ids array<int>" if with_ids else "")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = WordTokens(shipped.value), TaskContext.get().partitionId()
        ranks = np.zeros(CLASSES + 1, np.int64)
        for batch in batches:
            for begin, stop in chunks(batch.column(1)):
                ids, sizes = encode(batch.column(1)[begin:stop])
                ends = np.cumsum(sizes)
                ids = np.insert(ids, ends, END_ID).astype("<u4")
                sizes = sizes + 1
                pieces = -(-sizes // window)
                doc = np.repeat(np.arange(len(sizes)), pieces)
                start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * window
                length = np.minimum(sizes[doc] - start, window)
                first = (np.cumsum(sizes) - sizes)[doc] + start
                kind = -(-length // unit)
                order = np.argsort(kind, kind="stable")
                counts = np.bincount(kind, minlength=CLASSES + 1)
                rank = np.empty(len(kind), np.int64)
                rank[order] = np.arange(len(kind)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(ranks, counts)
                ranks += counts
                columns = [batch.column(0)[begin:stop].take(pa.array(doc)), pa.array(start), pa.array(length), pa.array(sizes[doc])]
                columns += [pa.array(np.full(len(doc), part, np.int32)), pa.array(kind.astype(np.int32)), pa.array(rank)]
                names = ["doc_id", "start", "length", "doc_tokens", "part", "size_class", "rank_in_part"]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(pa.array(np.append(first, len(ids)).astype(np.int32)), pa.array(ids.astype(np.int32))))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema)


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Minimise ``|matrix @ x - target|`` over x >= 0 with an active set of columns."""
    columns = matrix.shape[1]
    x, used = np.zeros(columns), np.zeros(columns, bool)
    tolerance = 1e-9 * max(1.0, float(np.abs(target).max(initial=0)))
    for _ in range(3 * len(target)):
        slope = matrix.T @ (target - matrix @ x)
        slope[used] = -np.inf
        best = int(np.argmax(slope))
        if slope[best] <= tolerance:
            break
        used[best] = True
        while True:
            active = np.flatnonzero(used)
            trial = np.linalg.lstsq(matrix[:, active], target, rcond=None)[0]
            if (trial > 0).all():
                x[:] = 0
                x[active] = trial
                break
            falling = trial <= 0
            now = x[active]
            step = np.min(now[falling] / np.maximum(now[falling] - trial[falling], 1e-300))
            x[active] = now + step * (trial - now)
            used[active[x[active] <= 1e-12]] = False
            x[~used] = 0
            if not used.any():
                break
    return x


def shallow_fillings(classes: int = CLASSES) -> list[tuple[int, ...]]:
    """Every multiset of one to three class sizes that fills a window exactly."""
    found: list[tuple[int, ...]] = [(classes,)]
    found += [(classes - b, b) for b in range(1, classes // 2 + 1)]
    for c in range(1, classes // 3 + 1):
        found += [(classes - b - c, b, c) for b in range(c, (classes - c) // 2 + 1)]
    return found


def plan_sequences(histogram: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Fillings and how often to repeat each, using every piece of the histogram once.

    ``histogram[c]`` counts the pieces of class c.
    """
    left, classes, plan = histogram.astype(np.int64).copy(), len(histogram) - 1, []

    def take(filling: tuple[int, ...], times: int) -> None:
        sizes, counts = np.unique(filling, return_counts=True)
        times = min(times, int((left[sizes] // counts).min()))
        if times > 0:
            left[sizes] -= times * counts
            plan.append((filling, times))

    fillings = [f for f in shallow_fillings(classes) if all(left[c] for c in f)]
    if fillings:
        matrix = np.zeros((classes + 1, len(fillings)))
        for column, filling in enumerate(fillings):
            np.add.at(matrix[:, column], list(filling), 1)
        scale = float(left.sum())
        repeats = non_negative_least_squares(matrix, left / scale) * scale
        for column in np.argsort(-repeats, kind="stable"):
            take(fillings[column], int(repeats[column] + 1e-6))
    while left.any():
        filling, room, free = [], classes, left.copy()
        while room and len(fits := np.flatnonzero(free[: room + 1])):
            size = int(fits[-1])
            times = min(int(free[size]), room // size)
            filling += [size] * times
            free[size] -= times
            room -= times * size
        take(tuple(filling), int(left.max()))
    return plan


def pack(pieces: DataFrame, classes: int = CLASSES) -> DataFrame:
    """Give each row of a stored ``token_pieces`` table a ``sequence_id`` and an ``offset`` in it."""
    # One row per partition and class.  Saved, so that its size is known when the join below is planned:
    # a small table goes to every task, a large one is joined by key.
    counted = pieces.groupBy("part", "size_class").agg(F.count("*").alias("n"))
    earlier = F.sum("n").over(Window.partitionBy("size_class").orderBy("part")) - F.col("n")
    per_part = saved(counted.withColumn("earlier", earlier), "places")
    histogram = np.zeros(classes + 1, np.int64)
    for row in per_part.groupBy("size_class").agg(F.sum("n").alias("n")).collect():
        histogram[row["size_class"]] = row["n"]
    # Slots of each class in plan order: first rank they serve, first sequence, place in the sequence.
    slots: list[list[tuple[int, int, int]]] = [[] for _ in range(classes + 1)]
    served, sequence = [0] * (classes + 1), 0
    for filling, times in plan_sequences(histogram):
        for place, size in enumerate(filling):
            slots[size].append((served[size], sequence, place))
            served[size] += times
        sequence += times
    table = [np.array(s, np.int64).reshape(-1, 3) for s in slots]

    @arrow_udf("struct<sequence_id: long, place: long>")
    def seat(size_class: pa.Array, rank: pa.Array) -> pa.Array:
        kind, rank = np.asarray(size_class), np.asarray(rank)
        out = np.zeros((2, len(kind)), np.int64)
        for size in np.unique(kind):
            rows = np.flatnonzero(kind == size)
            slot = table[size][np.searchsorted(table[size][:, 0], rank[rows], side="right") - 1]
            out[0, rows], out[1, rows] = slot[:, 1] + rank[rows] - slot[:, 0], slot[:, 2]
        return pa.StructArray.from_arrays([pa.array(out[0]), pa.array(out[1])], ["sequence_id", "place"])

    # Token ids are large; with a small table they are shuffled only once, to their sequence.
    ranked = pieces.join(per_part.drop("n"), ["part", "size_class"])
    seated = ranked.withColumn("seat", seat("size_class", F.col("rank_in_part") + F.col("earlier"))).withColumns({"sequence_id": F.col("seat.sequence_id"), "place": F.col("seat.place")})
    before = Window.partitionBy("sequence_id").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    placed = seated.drop("part", "size_class", "rank_in_part", "earlier", "seat").withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)).cast("long"))
    return placed.drop("place")


def sequences(placed: DataFrame, window: int = WINDOW, pad_id: int = 0) -> DataFrame:
    """The packed sequences themselves: ids in order, padded to ``window``, and the pieces they hold.

    ``placed`` is the result of ``pack`` on pieces that carry their ids.
    """
    fields = ("offset", "doc_id", "start", "length", "doc_tokens")
    rows = placed.groupBy("sequence_id").agg(F.array_sort(F.collect_list(F.struct(*fields, "ids"))).alias("held"))
    joined = F.flatten(F.transform("held", lambda piece: piece["ids"]))
    pieces = F.transform("held", lambda piece: F.struct(*(piece[f].alias(f) for f in fields)))
    rows = rows.select("sequence_id", joined.alias("ids"), pieces.alias("pieces"))
    return rows.withColumn("ids", F.concat("ids", F.array_repeat(F.lit(pad_id), F.lit(window) - F.size("ids"))))


def pack_documents(documents: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Tokenise and pack all documents; one row per padded sequence, with the pieces it holds."""
    return sequences(pack(saved(token_pieces(documents, tokenizer_file or tokenizer_path(), with_ids=True), "pieces")))


def checksums(ids: str, pieces: str) -> Column:
    """CRC-32 of each piece's ids, as they stand in the sequence."""

    @arrow_udf("array<long>")
    def check(ids: pa.Array, offsets: pa.Array, lengths: pa.Array) -> pa.Array:
        counts = np.asarray(offsets.value_lengths())
        before = np.cumsum(np.asarray(ids.value_lengths()), dtype=np.int64) - np.asarray(ids.value_lengths())
        first = np.asarray(offsets.flatten()) + np.repeat(before, counts)
        raw = memoryview(np.ascontiguousarray(ids.flatten(), "<u4")).cast("B")
        crc = [zlib.crc32(raw[4 * a : 4 * (a + n)]) for a, n in zip(first.tolist(), lengths.flatten().to_pylist(), strict=True)]
        return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)).astype(np.int32)), pa.array(crc, pa.int64()))

    return check(ids, F.col(f"{pieces}.offset"), F.col(f"{pieces}.length"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its ids there."""
    packed = pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
    checked = packed.select("sequence_id", "pieces", checksums("ids", "pieces").alias("crc"))
    rows = checked.select("sequence_id", F.explode(F.arrays_zip("pieces", "crc")).alias("row"))
    piece = F.col("row.pieces")
    return rows.select(piece["doc_id"].alias("doc_id"), piece["start"].alias("start"), piece["length"].alias("length"), F.col("row.crc").alias("ids_crc32"), piece["doc_tokens"].alias("doc_tokens"), "sequence_id", piece["offset"].alias("offset"))
