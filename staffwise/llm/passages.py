"""Remove passages that repeat an earlier passage, found with suffix automata.

A word goes if some window of ``size`` words around it also starts earlier: in a
document of smaller id, or further up in its own.  Decisions compare the texts
as given, not what is left of them.

The reference is the whole corpus, so it is split into shards by content.  The
least hash among a window's short word sequences is its anchor; equal windows
have equal anchors and meet in one shard.  Anchors that occur once cannot
repeat and are dropped first.  In a shard, the pieces of text around an anchor
stream in document order through a suffix automaton that grows with them.
After each word it tells the longest suffix seen before, and a suffix of
``size`` words or more marks a repeated window.  Automata hold few anchors at a
time.  Anchors with very many pieces, such as a line that stands in every third
document, are divided further: each of their windows goes by its own hash to
where equal ones are, and all but the earliest are repeats.  So no task holds a
whole group, and memory stays bounded.  Automata stay with the task that holds the shard
and the pieces come to them, since sending every automaton to every document
would cost the square of the corpus.

Words are separated by ASCII white space and compared exactly.  Null and empty
texts have no words; texts shorter than a window lose none.  Rows that share an
id count as one document, so a repeated row keeps its text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from staffwise.llm.wordscan import SPACES, Scanner, Words, chunks, covered, mix, spans, windows

WINDOW = 20
ANCHOR = 6  # words in the sequences that anchors are chosen from
PIECE = 20  # most windows in one piece; the first and last then cover all its words
AUTOMATON_WORDS = 50_000
COMMON = 2_000  # pieces around one anchor that an automaton takes at most


class SuffixAutomaton:
    """All word sequences of the streams fed so far."""

    def __init__(self):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]

    def _clone(self, state: int, word: int, split: int) -> int:
        copy = len(self.next)
        self.next.append(self.next[split].copy())
        self.link.append(self.link[split])
        self.length.append(self.length[state] + 1)
        self.link[split] = copy
        while state >= 0 and self.next[state].get(word) == split:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def feed(self, words: list[int]) -> list[int]:
        """Add a stream; per word, the length of the longest suffix that had ended anywhere before."""
        following, link, length = self.next, self.link, self.length
        last, known = 0, []
        for word in words:
            target = following[last].get(word)
            if target is not None:
                last = target if length[target] == length[last] + 1 else self._clone(last, word, target)
                known.append(length[last])
                continue
            new, state = len(following), last
            following.append({})
            link.append(0)
            length.append(length[last] + 1)
            while state >= 0 and word not in following[state]:
                following[state][word] = new
                state = link[state]
            if state >= 0:
                target = following[state][word]
                link[new] = target if length[target] == length[state] + 1 else self._clone(state, word, target)
            last = new
            known.append(length[link[new]])
        return known


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - (width - span)], values[width - span :]) if width > span else values


def _pieces(words: Words, size: int, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of consecutive windows with one anchor: text, first word, windows, anchor."""
    owner, none = words.owner(), np.zeros(0, np.int64)
    if len(owner) < size:
        return none, none, none, none.astype(np.uint64)
    anchor = _least(windows(words.hash, ANCHOR), size - ANCHOR + 1)
    inside = owner[: len(anchor)] == owner[size - 1 :]
    turn = np.ones(len(anchor), bool)
    turn[1:] = (anchor[1:] != anchor[:-1]) | (inside[1:] != inside[:-1]) | (owner[1 : len(anchor)] != owner[: len(anchor) - 1])
    first = np.flatnonzero(turn)
    length = np.diff(np.append(first, len(anchor)))
    kept = inside[first]
    first, length = first[kept], length[kept]
    parts = -(-length // most)
    step = (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)) * most
    start = np.repeat(first, parts) + step
    return owner[start], start, np.minimum(np.repeat(length, parts) - step, most), anchor[start]


def _anchors(size: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan = Scanner(SPACES)
        for batch in batches:
            for begin, stop in chunks(batch.column(1)):
                words = scan(batch.column(1)[begin:stop])
                text, start, n, anchor = _pieces(words, size, 1 << 40)
                # The anchor may also stand several times within its run of windows.
                reach = n + size - ANCHOR
                same = windows(words.hash, ANCHOR)[spans(start, reach)] == np.repeat(anchor, reach)
                times = np.add.reduceat(same.astype(np.int64), np.cumsum(reach) - reach) if len(text) else n
                yield pa.RecordBatch.from_arrays([batch.column(0)[begin:stop].take(pa.array(text)), pa.array(anchor.view(np.int64)), pa.array(times)], ["doc_id", "anchor", "times"])

    return find


def _listed(lists: pa.Array, text: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """Whether each anchor is in the list of its text."""
    owner = np.repeat(np.arange(len(lists)), np.asarray(lists.value_lengths().fill_null(0)))
    return np.isin(mix(anchor + text.astype(np.uint64)), mix(np.asarray(lists.flatten()).view(np.uint64) + owner.astype(np.uint64)))


def _rows(route: np.ndarray, doc: np.ndarray, place: np.ndarray, bits: np.ndarray, words: pa.Array) -> pa.RecordBatch:
    columns = [pa.array(route.view(np.int64)), pa.array(doc), pa.array(place.astype(np.int32)), pa.array(bits.astype(np.int32)), words]
    return pa.RecordBatch.from_arrays(columns, ["anchor", "doc_id", "start", "bits", "words"])


def _leaders(content: np.ndarray, doc: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The earliest member of each group of equal content, and which members stand later than theirs."""
    order = np.lexsort((place, doc, content))
    turn = np.ones(len(order), bool)
    turn[1:] = content[order[1:]] != content[order[:-1]]
    first = np.empty(len(order), np.int64)
    first[order] = order[np.maximum.accumulate(np.where(turn, np.arange(len(order)), 0))]
    return order[turn], (doc != doc[first]) | (place != place[first])


def _single_windows(doc: np.ndarray, place: np.ndarray, n: np.ndarray, window: np.ndarray) -> pa.RecordBatch:
    """The earliest of each window of these pieces, routed by content, and the others as repeats."""
    piece, offset = np.repeat(np.arange(len(n)), n), spans(np.zeros(len(n), np.int64), n)
    own_doc, own_place = doc[piece], place[piece] + offset
    lead, later = _leaders(window, own_doc, own_place)
    bits = np.bincount(piece, later.astype(np.int64) << offset, len(n)).astype(np.int64)
    again = np.flatnonzero(bits)
    route = np.concatenate([window[lead], mix(doc[again].astype(np.uint64) + mix(place[again].astype(np.uint64)))])
    parts = zip((own_doc[lead], own_place[lead], np.zeros(len(lead), np.int64)), (doc[again], place[again], bits[again]), strict=True)
    return _rows(route, *(np.concatenate(p) for p in parts), pa.nulls(len(route), pa.binary()))


def _suspects(size: int):
    """Pieces around repeated anchors.  Of equal pieces in a batch only the earliest is sent with its words.

    Rows without words are repeats, as bits, or without bits a single window.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan = Scanner(SPACES)
        for batch in batches:
            ids = np.asarray(batch.column(0))
            for begin, stop in chunks(batch.column(1)):
                words = scan(batch.column(1)[begin:stop])
                text, start, n, anchor = _pieces(words, size, PIECE)
                kept = _listed(batch.column(2)[begin:stop], text, anchor)
                text, start, n, anchor = text[kept], start[kept], n[kept], anchor[kept]
                if not len(text):
                    continue
                whole = windows(words.hash, size)
                doc, place = ids[begin:stop][text], start - words.first[text]
                common = _listed(batch.column(3)[begin:stop], text, anchor)
                if common.any():
                    yield _single_windows(doc[common], place[common], n[common], whole[spans(start[common], n[common])])
                    start, n, anchor, doc, place = (x[~common] for x in (start, n, anchor, doc, place))
                content = mix(whole[start] + n.astype(np.uint64)) + whole[start + n - 1]
                later = _leaders(content, doc, place)[1]
                sent = np.where(later, 0, n + size - 1)
                symbols = (words.hash[spans(start, sent)] >> np.uint64(32)).astype(np.uint32)
                ends = np.concatenate([[0], np.cumsum(sent)]).astype(np.int32) * 4
                binary = pa.Array.from_buffers(pa.binary(), len(sent), [None, pa.py_buffer(ends), pa.py_buffer(symbols)])
                route = np.where(later, mix(doc.astype(np.uint64) + mix(place.astype(np.uint64))), anchor)
                yield _rows(route, doc, place, np.where(later, (1 << n) - 1, 0), binary)

    return find


def _repeats(size: int):
    """Windows of each piece that occur earlier, as bits; pieces come sorted by anchor and place."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, anchor, seen = SuffixAutomaton(), None, {}
        window, earliest = None, None
        for batch in batches:
            found: list[tuple[int, int, int]] = []
            for key, doc, start, bits, words in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if bits:
                    found.append((doc, start, bits))
                    continue
                if not words:
                    if key != window:
                        window, earliest = key, (doc, start)
                    elif earliest != (doc, start):
                        found.append((doc, start, 1))
                    continue
                if key != anchor:
                    anchor, seen = key, {}
                    if len(automaton.next) > AUTOMATON_WORDS:
                        automaton = SuffixAutomaton()
                if words in seen:
                    # The same place again is a repeated row, not a repeated passage.
                    if seen[words] != (doc, start):
                        found.append((doc, start, (1 << (len(words) // 4 - size + 1)) - 1))
                    continue
                seen[words] = doc, start
                known = automaton.feed(np.frombuffer(words, np.uint32).tolist())
                bits = sum(1 << i for i, length in enumerate(known[size - 1 :]) if length >= size)
                if bits:
                    found.append((doc, start, bits))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found, strict=True), (pa.int64(), pa.int32(), pa.int32()), strict=True)], ["doc_id", "start", "bits"])

    return find


KEPT = "struct<n_words: long, n_removed: long, kept_sha256: string, text: string>"


def _cut(size: int, with_text: bool):
    """Remove the words of repeated windows from each text."""

    @arrow_udf(KEPT)
    def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        scan = Scanner(SPACES)
        for texts, repeats in batches:
            rows = []
            for begin, stop in chunks(texts):
                words, listed = scan(texts[begin:stop]), repeats[begin:stop]
                flat = listed.flatten()
                owner = np.repeat(np.arange(stop - begin), np.asarray(listed.value_lengths().fill_null(0)))
                start, bits = (np.asarray(flat.field(i)).astype(np.int64) for i in (0, 1))
                which, bit = np.nonzero((bits[:, None] >> np.arange(PIECE)) & 1)
                at = (words.first[owner] + start)[which] + bit
                gone = covered(len(words.hash), at, at + size)
                removed = np.concatenate([[0], np.cumsum(gone)])[words.first]
                # Kept words with the one byte after each, as a space.
                kept = np.flatnonzero(~gone)
                first, length = words.start[kept], words.end[kept] - words.start[kept] + 1
                joined = np.append(words.data, np.uint8(32))[spans(first, length)]
                joined[np.cumsum(length) - 1] = 32
                edge = np.concatenate([[0], np.cumsum(length)])[np.searchsorted(kept, words.first)]
                for i in range(stop - begin):
                    n, lost = int(words.first[i + 1] - words.first[i]), int(removed[i + 1] - removed[i])
                    digest = hashlib.sha256(joined[edge[i] : max(edge[i + 1] - 1, edge[i])]).hexdigest()
                    text = None
                    if with_text and lost:
                        # A removed word takes the white space after it along.
                        a, b = int(words.first[i]), int(words.first[i + 1])
                        until = np.append(words.start[a + 1 : b], words.edge[i + 1])
                        left = ~gone[a:b]
                        text = words.data[spans(words.start[a:b][left], until[left] - words.start[a:b][left])].tobytes().decode()
                    rows.append((n, lost, digest, text))
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.string())
            columns = zip(*rows, strict=True) if rows else [[], [], [], []]
            yield pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["n_words", "n_removed", "kept_sha256", "text"])

    return cut


def _suspect_pieces(keyed: DataFrame, size: int) -> DataFrame:
    """The pieces of ``doc_id, text`` that could repeat, with the key by which equal ones meet."""
    anchors = keyed.mapInArrow(_anchors(size), "doc_id long, anchor long, times long")
    repeated = anchors.groupBy("anchor").agg(F.sum("times").alias("all_times")).where("all_times > 1")
    common = F.when(F.col("all_times") > COMMON, F.col("anchor"))
    by_doc = anchors.select("doc_id", "anchor").join(repeated, "anchor").groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors"), F.collect_set(common).alias("common"))
    listed = keyed.join(by_doc.hint("shuffle_hash"), "doc_id", "left").select("doc_id", "text", "anchors", "common")
    return listed.mapInArrow(_suspects(size), "anchor long, doc_id long, start int, bits int, words binary")


def without_repeats(documents: DataFrame, size: int = WINDOW, with_text: bool = True) -> DataFrame:
    """``documents`` with a ``passages`` column: word counts, a digest of the kept words, and the new text.

    ``passages.text`` is null where nothing was removed, and everywhere without
    ``with_text``.  The other columns stay; one called ``passages`` is replaced.
    """
    keyed = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ordered = _suspect_pieces(keyed, size).repartition("anchor").sortWithinPartitions("anchor", "doc_id", "start")
    repeats = ordered.mapInArrow(_repeats(size), "doc_id long, start int, bits int")
    lists = repeats.groupBy("doc_id").agg(F.collect_list(F.struct("start", "bits")).alias("repeats")).withColumnRenamed("doc_id", "repeats_of")
    joined = documents.join(lists.hint("shuffle_hash"), documents["doc_id"].cast("long") == lists["repeats_of"], "left")
    return joined.select(*(documents[c] for c in documents.columns if c != "passages"), _cut(size, with_text)(documents["text"], lists["repeats"]).alias("passages"))


def kept_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without its repeated passages."""
    found = without_repeats(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"), with_text=False)
    return found.select("doc_id", "passages.n_words", "passages.n_removed", "passages.kept_sha256")
