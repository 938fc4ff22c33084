"""Benchmark phrases found in training text with one FM-index per shard.

A shard is a run of consecutive documents.  Its words become a string over the
benchmark's vocabulary, sorted into a Burrows-Wheeler transform whose ranks are
answered by a wavelet matrix.  All phrases are searched backward at once, one
vector operation per phrase position, and the matches are located by walking to
the nearest sampled suffix position.  Overlapping matches merge into removal
spans.

Two neighbouring words that never stand side by side in the benchmark cannot be
inside a match, so the indexed string holds only the stretches between such
places that are long enough for the shortest phrase.  Nothing that could match
is left out.

Words are runs of letters, digits and non-ASCII characters with A-Z in lower
case.  A phrase is ``size`` consecutive words of an item, or the whole item if
it is shorter.  Items and documents that are null or have no words match nothing.

A large benchmark is searched in parts of bounded size, each against all
documents.  What the parts find is merged by text, word by word, so the result
does not depend on how the benchmark was divided.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from staffwise.llm.storage import saved
from staffwise.llm.wordscan import NON_WORD, Scanner, Words, chunks, covered, spans, windows

WINDOW = 10

# The phrases of one part of the benchmark are shipped to every task at a time.
PART_WORDS = 2_000_000
PIECE_WORDS = 100_000  # longer items are divided, with phrases across the cut in the later piece

FOUND = "struct<n_words: long, n_hit: long, items: array<string>, spans: array<struct<start: int, end: int>>>"
FOUND_TYPE = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())), ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))])


class WaveletMatrix:
    """Counts of a symbol in any prefix of an integer string."""

    def __init__(self, text: np.ndarray, bits: int):
        self.levels, self.size = [], len(text)
        for shift in range(bits - 1, -1, -1):
            bit = (text >> shift) & 1
            ones = np.concatenate([[0], np.cumsum(bit)]).astype(np.int32)
            self.levels.append((shift, ones, self.size - int(ones[-1])))
            text = np.concatenate([text[bit == 0], text[bit == 1]])

    def rank(self, symbol: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """How often ``symbol[i]`` occurs before position ``stop[i]``."""
        begin = np.zeros_like(stop)
        for shift, ones, zeros in self.levels:
            up = ((symbol >> shift) & 1).astype(bool)
            begin = np.where(up, zeros + ones[begin], begin - ones[begin])
            stop = np.where(up, zeros + ones[stop], stop - ones[stop])
        return stop - begin


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Sorted suffixes of an integer string, by prefix doubling."""
    rank = np.unique(text, return_inverse=True)[1].astype(np.int64)
    width, n = 1, len(text)
    while True:
        after = np.zeros(n, np.int64)
        after[: n - width] = rank[width:] + 1
        key = rank * (n + 1) + after
        order = np.argsort(key, kind="stable")
        steps = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        rank = np.empty(n, np.int64)
        rank[order] = steps
        width *= 2
        if steps[-1] == n - 1 or width >= n:
            return order


class FMIndex:
    """Backward search and location over a string of symbols from 1 up."""

    def __init__(self, text: np.ndarray, sample: int = 8):
        text = np.concatenate([text, [0]])
        order = suffix_array(text)
        self.bwt = text[order - 1]
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.ranks = WaveletMatrix(self.bwt, max(1, int(text.max()).bit_length()))
        self.sampled = np.where(order % sample == 0, order, -1)

    def _back(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        return self.before[symbol] + self.ranks.rank(symbol, row)

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row ranges of equally long phrases, given as a matrix."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.bwt), np.int64)
        known = (phrases < len(self.before) - 1).all(1)
        high[~known] = 0
        phrases = np.where(known[:, None], phrases, 0)
        for symbol in phrases.T[::-1]:
            alive = np.flatnonzero(low < high)
            low[alive] = self._back(symbol[alive], low[alive])
            high[alive] = self._back(symbol[alive], high[alive])
        return low, np.maximum(high, low)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of the suffixes in the given rows."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        while len(walking := np.flatnonzero(self.sampled[rows] < 0)):
            rows[walking] = self._back(self.bwt[rows[walking]], rows[walking])
            steps[walking] += 1
        return self.sampled[rows] + steps


@dataclass
class Phrases:
    """Distinct phrases over a sorted vocabulary of word hashes."""

    vocabulary: np.ndarray
    pairs: np.ndarray  # sorted codes of neighbouring words
    shortest: int
    by_size: dict[int, np.ndarray]  # phrase length -> matrix of symbols from 1 up
    holders: dict[int, tuple[np.ndarray, np.ndarray]]  # where the holders of each phrase begin, and all holders
    items: list[str]  # the ids that holders point to


def phrases_of_words(item_ids: list, hashes: np.ndarray, counts: np.ndarray, size: int = WINDOW) -> Phrases:
    """Collect the phrases of items given as word hashes, ``counts[i]`` of them for item ``i``."""
    vocabulary, symbols = np.unique(hashes, return_inverse=True)
    symbols = (symbols + 1).astype(np.int32)
    first, owner = np.cumsum(counts) - counts, np.repeat(np.arange(len(counts)), counts)
    pairs = symbols[:-1].astype(np.int64) * (len(vocabulary) + 1) + symbols[1:]
    lengths = np.minimum(counts, size)
    by_size, holders = {}, {}
    for length in np.unique(lengths[lengths > 0]).tolist():
        own = np.flatnonzero(lengths == length)
        n = counts[own] - length + 1
        start, item = spans(first[own], n), np.repeat(own, n)
        phrase = windows(hashes, length)[start]
        order = np.lexsort((item, phrase))
        phrase = phrase[order]
        begin = np.flatnonzero(np.append(True, phrase[1:] != phrase[:-1]))
        by_size[length] = symbols[start[order[begin]][:, None] + np.arange(length)]
        holders[length] = np.append(begin, len(item)), item[order]
    return Phrases(vocabulary, np.unique(pairs[owner[1:] == owner[:-1]]), min(by_size, default=size), by_size, holders, [str(i) for i in item_ids])


def phrases_of(item_ids: list, texts: list[str | None], size: int = WINDOW) -> Phrases:
    """Collect the phrases of all benchmark items."""
    words = Scanner(NON_WORD, lower=True)(pa.array(texts, pa.large_string()))
    return phrases_of_words(item_ids, words.hash, words.counts(), size)


def _stretches(symbols: np.ndarray, text: np.ndarray, phrases: Phrases) -> np.ndarray:
    """Word positions that could lie inside a match, in order."""
    known = symbols > 0
    joined = np.zeros(len(symbols), bool)  # word i continues the stretch of word i - 1
    code = symbols[:-1] * (len(phrases.vocabulary) + 1) + symbols[1:]
    at = np.searchsorted(phrases.pairs, code)
    at[at == len(phrases.pairs)] = 0
    if len(phrases.pairs):
        joined[1:] = known[1:] & known[:-1] & (text[1:] == text[:-1]) & (phrases.pairs[at] == code)
    begin = np.flatnonzero(known & ~joined)
    stop = np.concatenate([begin[1:], [len(symbols)]])
    known_before = np.concatenate([[0], np.cumsum(known)])
    length = known_before[stop] - known_before[begin]
    long = length >= phrases.shortest
    return spans(begin[long], length[long])


def search(words: Words, phrases: Phrases) -> tuple[np.ndarray, dict[int, set[str]]]:
    """Which words of one shard lie inside a match, and the matching items by text."""
    owner = words.owner()
    at = np.searchsorted(phrases.vocabulary, words.hash)
    at[at == len(phrases.vocabulary)] = 0
    hit = phrases.vocabulary[at] == words.hash if len(phrases.vocabulary) else np.zeros(len(at), bool)
    symbols = np.where(hit, at + 1, 0)
    held = _stretches(symbols, owner, phrases) if len(symbols) else np.zeros(0, np.int64)
    if not len(held):
        return np.zeros(len(symbols), bool), {}
    # A separator symbol of its own stands between stretches, so that no match crosses them.
    gap = np.flatnonzero(np.diff(held) != 1) + 1
    apart = np.concatenate([gap, np.flatnonzero(np.diff(owner[held])) + 1])
    apart = np.unique(apart)
    text = np.insert(symbols[held], apart, len(phrases.vocabulary) + 1)
    place = np.insert(held, apart, -1)
    index = FMIndex(text)
    starts, ends, items = [], [], {}
    for length, matrix in phrases.by_size.items():
        low, high = index.search(matrix)
        found = index.locate(spans(low, high - low))
        first = place[found]
        starts.append(first)
        ends.append(first + length)
        which = np.repeat(np.arange(len(matrix)), high - low)
        for doc, phrase in np.unique(np.stack([owner[first], which], 1), axis=0).tolist():
            begin, holder = phrases.holders[length]
            items.setdefault(doc, set()).update(phrases.items[i] for i in holder[begin[phrase] : begin[phrase + 1]])
    return covered(len(symbols), np.concatenate(starts), np.concatenate(ends)), items


def described(words: Words, inside: np.ndarray, items: dict[int, Iterable[str]]) -> list[dict]:
    """Per text its counts, items and merged spans in code points."""
    owner = words.owner()
    out = [{"n_words": int(n), "n_hit": 0, "items": [], "spans": []} for n in words.counts()]
    same = np.zeros(len(inside), bool)
    same[1:] = inside[1:] & inside[:-1] & (owner[1:] == owner[:-1])
    begin = np.flatnonzero(inside & ~same)
    stop = np.flatnonzero(inside & ~np.append(same[1:], False))
    letters = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
    base = letters[words.edge[:-1]]
    for doc, first, last in zip(owner[begin].tolist(), begin.tolist(), stop.tolist(), strict=True):
        out[doc]["spans"].append({"start": int(letters[words.start[first]] - base[doc]), "end": int(letters[words.end[last]] - base[doc])})
        out[doc]["n_hit"] += last - first + 1
    for doc, ids in items.items():
        out[doc]["items"] = sorted(ids)
    return out


def find(scan: Scanner, texts: pa.Array, phrases: Phrases) -> list[dict]:
    """Matches of all phrases in one shard: per text its counts, items and spans in code points."""
    words = scan(texts)
    return described(words, *search(words, phrases))


def _item_words(size: int):
    """Word hashes of each item, in pieces that share ``size - 1`` words with the next."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan, step = Scanner(NON_WORD, lower=True), PIECE_WORDS - size + 1
        for batch in batches:
            for begin, stop in chunks(batch.column(1)):
                words = scan(batch.column(1)[begin:stop])
                for item, a, b in zip(batch.column(0)[begin:stop].to_pylist(), words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
                    starts = range(a, max(a + 1, b - size + 1), step) if b > a else ()
                    for at in starts:
                        piece = words.hash[at : min(at + PIECE_WORDS, b)].tobytes()
                        yield pa.RecordBatch.from_arrays([pa.array([item], pa.string()), pa.array([piece], pa.binary())], ["item_id", "words"])

    return cut


def benchmark_parts(benchmark: DataFrame, size: int = WINDOW) -> Iterator[Phrases]:
    """The phrases of ``item_id, text``, in parts of about ``PART_WORDS`` words; one part at least."""
    items = benchmark.select(F.col("item_id").cast("string"), "text").mapInArrow(_item_words(size), "item_id string, words binary")
    ids, held, n, parts = [], [], 0, 0

    def part() -> Phrases:
        counts = np.array([len(words) // 8 for words in held], np.int64)
        return phrases_of_words(ids, np.frombuffer(b"".join(held), np.uint64), counts, size)

    for row in items.toLocalIterator():
        if n >= PART_WORDS:
            yield part()
            ids, held, n, parts = [], [], 0, parts + 1
        ids.append(row.item_id)
        held.append(bytes(row.words))
        n += len(row.words) // 8
    if ids or not parts:
        yield part()


def matches(phrases: Phrases, text: Column | str) -> Column:
    """A struct per text: words, words hit, matching items, and merged spans in code points."""

    @arrow_udf(FOUND)
    def look(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scan = Scanner(NON_WORD, lower=True)
        for texts in batches:
            found = []
            for begin, stop in chunks(texts):
                found += find(scan, texts[begin:stop], phrases)
            yield pa.array(found, FOUND_TYPE)

    return look(text)


def _hits(phrases: Phrases):
    """Texts with matches: their items, and where runs of matched words begin and end by turns."""

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan = Scanner(NON_WORD, lower=True)
        for batch in batches:
            for begin, stop in chunks(batch.column(1)):
                words = scan(batch.column(1)[begin:stop])
                inside, items = search(words, phrases)
                docs = list(items)
                turns = [np.flatnonzero(np.diff(inside[words.first[doc] : words.first[doc + 1]], prepend=False, append=False)) for doc in docs]
                columns = [batch.column(0)[begin:stop].take(pa.array(docs, pa.int64())), pa.array([sorted(items[doc]) for doc in docs], pa.list_(pa.string())), pa.array(turns, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, ["text_key", "hit_items", "turns"])

    return look


def _merged(text: Column, hit_items: Column, turns: Column) -> Column:
    """What ``matches`` gives, from the hits of all parts."""

    @arrow_udf(FOUND)
    def merge(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        scan = Scanner(NON_WORD, lower=True)
        for texts, items, listed in batches:
            found = []
            for begin, stop in chunks(texts):
                words, own = scan(texts[begin:stop]), listed[begin:stop]
                edge = np.asarray(own.flatten()) + np.repeat(words.first[:-1], np.asarray(own.value_lengths().fill_null(0)))
                inside = covered(len(words.hash), edge[::2], edge[1::2])
                found += described(words, inside, {i: ids for i, ids in enumerate(items[begin:stop].to_pylist()) if ids})
            yield pa.array(found, FOUND_TYPE)

    return merge(text, hit_items, turns)


def with_matches(documents: DataFrame, benchmark: DataFrame, size: int = WINDOW) -> DataFrame:
    """``documents`` with a ``found`` column: the matches of all benchmark phrases in ``text``.

    The other columns stay; one called ``found`` is replaced.
    """
    parts = benchmark_parts(benchmark, size)
    phrases, following = next(parts), next(parts, None)
    if following is None:
        return documents.withColumn("found", matches(phrases, "text"))
    key = F.sha2(F.col("text").cast("binary"), 256)
    texts, hits = documents.where("text is not null").select(key.alias("text_key"), "text"), None
    while phrases is not None:
        found = saved(texts.mapInArrow(_hits(phrases), "text_key string, hit_items array<string>, turns array<long>").dropDuplicates(["text_key"]), "benchmark-hits")
        hits = found if hits is None else hits.unionByName(found)
        phrases, following = following, next(parts, None)
    merged = hits.groupBy("text_key").agg(F.array_distinct(F.flatten(F.collect_list("hit_items"))).alias("hit_items"), F.flatten(F.collect_list("turns")).alias("turns"))
    joined = documents.join(merged, F.sha2(documents["text"].cast("binary"), 256) == merged["text_key"], "left")
    kept = [documents[c] for c in documents.columns if c != "found"]
    return joined.select(*kept, _merged(documents["text"], merged["hit_items"], merged["turns"]).alias("found"))


def without_spans(text: Column, found: Column) -> Column:
    """The text with its matched spans taken out."""
    kept = F.aggregate(
        found,
        F.struct(F.lit("").alias("kept"), F.lit(0).alias("at")),
        lambda done, span: F.struct(
            F.concat(done["kept"], F.substring(text, done["at"] + 1, span["start"] - done["at"])).alias("kept"),
            span["end"].alias("at"),
        ),
    )
    return F.when(F.size(found) == 0, text).otherwise(F.concat(kept["kept"], F.substring(text, kept["at"] + 1, F.length(text))))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold benchmark phrases, how many of their words, and from which items."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = with_matches(documents.select("doc_id", "text"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select(
        "doc_id",
        "found.n_words",
        "found.n_hit",
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("found.n_hit") > 0).alias("contaminated"),
        F.col("found.spans").alias("removal_spans"),
    )
