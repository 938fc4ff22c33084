"""Personal data in texts, and the terms that give it away.

Addresses and numbers are found by their form.  Removing them is not enough if a
word that stays behind still tells whose they were, so the corpus is asked how much
every term near a protected value reveals of it.  Seeing a value unexpectedly carries
``log(documents / documents with it)`` of information.  Knowing a term leaves
``log(documents with the term / documents with the term near the value)`` of that
open, and the rest is disclosed.  Terms that disclose most of it are generalised to
the kind of word they are, and terms that disclose nearly all of it are removed,
wherever in the corpus they stand.  Pairs seen in fewer than three documents prove
nothing, nor do values that mostly stand between the same words: those are copies of one
passage, which tie every word in it to the value.

Terms are runs of letters, digits and non-ASCII characters, with A-Z in lower case.
Null texts count as empty and have no spans.  Repeated rows count as often as they
stand.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from staffwise.llm.storage import saved
from staffwise.llm.wordscan import NON_WORD, Scanner, Words, chunks

# Kinds of spans; the last two are terms.
KINDS = ("email", "ip", "card", "phone", "generalised", "removed")
EMAIL, IP, CARD, PHONE, GENERALISED, REMOVED = range(6)

NEAR_WORDS = 5  # on either side of a protected value
MIN_DOCUMENTS = 3
GENERALISE = 0.7  # share of a value's information
REMOVE = 0.95
COPIED = 2 / 3  # share of a value's surroundings that most of its documents have in common
SIEVE_BITS = 1 << 24

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
# Possessive, and only from where a run of digits begins, so that long runs are read once.
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP_FORM = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD_FORM = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE_FORM = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NO_DIGITS = str.maketrans("", "", " ().+-")

SPANS = "array<struct<start:int,kind:int,end:int>>"


def _luhn(digits: str) -> bool:
    """Whether the last digit checks the others."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def find_personal(text: str) -> list[tuple[int, int, int]]:
    """``start, kind, end`` of addresses and numbers, in this order; each kind is found on its own."""
    found, done, before = [], 0, 0
    at = text.find("@")
    while at >= 0:
        local = text[max(done, before) : at]
        size = len(local) - len(local.rstrip(LOCAL_PART))
        before = at + 1
        if size and (domain := DOMAIN.match(text, at + 1)):
            done = domain.end()
            found.append((at - size, EMAIL, done))
        at = text.find("@", before)
    for match in IP_FORM.finditer(text):
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in (group.lstrip("0") for group in match.groups())):
            found.append((match.start(), IP, match.end()))
    for match in CARD_FORM.finditer(text):
        if match.end() - match.start() < 40 and 14 <= len(digits := match[0].translate(NO_DIGITS)) <= 19 and _luhn(digits):
            found.append((match.start(), CARD, match.end()))
    for match in PHONE_FORM.finditer(text):
        if 10 <= len(match[0].translate(NO_DIGITS)) <= 15:
            found.append((match.start(), PHONE, match.end()))
    return sorted(found)


def _value(kind: int, text: str) -> int:
    """A number for a protected value, whatever its spacing and case."""
    plain = text.translate(NO_DIGITS) if kind in (CARD, PHONE) else text.lower()
    return int.from_bytes(hashlib.blake2b(f"{kind}:{plain}".encode(), digest_size=8).digest(), "little", signed=True)


def _places(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word in characters of its text."""
    before = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
    text = np.repeat(before[words.edge[:-1]], words.counts())
    return before[words.start] - text, before[words.end] - text


def _near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's protected values (as term 0, with the number of terms near) and the terms near them."""
    scan = Scanner(NON_WORD, lower=True)
    for batch in batches:
        for begin, stop in chunks(batch.column(0)):
            texts = batch.column(0)[begin:stop]
            found = [find_personal(text or "") for text in texts.to_pylist()]
            some = [i for i, spans in enumerate(found) if spans]
            words = scan(texts.take(pa.array(some, pa.int64())))
            starts, ends = _places(words)
            rows = []
            for i, first, last in zip(some, words.first[:-1], words.first[1:], strict=True):
                text, start, end, hashes = texts[i].as_py(), starts[first:last], ends[first:last], words.hash[first:last]
                low = [int(np.searchsorted(end, span[0], "right")) for span in found[i]]
                high = [int(np.searchsorted(start, span[2], "left")) for span in found[i]]
                free = np.ones(len(start), bool)
                for a, b in zip(low, high, strict=True):
                    free[a:b] = False
                seen = {}
                for (a, kind, b), before, after in zip(found[i], low, high, strict=True):
                    near = np.r_[max(before - NEAR_WORDS, 0) : before, after : min(after + NEAR_WORDS, len(start))]
                    seen.setdefault(_value(kind, text[a:b]), set()).update(hashes[near[free[near]]].view(np.int64).tolist())
                for value, terms in seen.items():
                    rows += [(value, 0, len(terms)), *((value, term, 0) for term in terms)]
            columns = zip(*rows, strict=True) if rows else ([], [], [])
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["value", "term", "around"])


def _sieve(terms: DataFrame) -> np.ndarray:
    """A bit for the low part of every term's hash; of fixed size, however many terms there are."""
    slot = F.col("term").bitwiseAND(F.lit(SIEVE_BITS - 1))
    bits = terms.groupBy((slot / 64).cast("int").alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, cast(term & 63 as int))")).alias("bits")).toPandas()
    out = np.zeros(SIEVE_BITS // 64, np.int64)
    out[bits["at"].to_numpy()] = bits["bits"].to_numpy()
    return out.view(np.uint8)


def _passing(words: Words, bits: np.ndarray) -> np.ndarray:
    """Words whose hash has its bit in the sieve."""
    slot = (words.hash & np.uint64(SIEVE_BITS - 1)).astype(np.int64)
    return np.flatnonzero(bits[slot >> 3] >> (slot & 7).astype(np.uint8) & 1)


def _uses(bits: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """How many documents use each term of the sieve."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan = Scanner(NON_WORD, lower=True)
        for batch in batches:
            for begin, stop in chunks(batch.column(0)):
                words = scan(batch.column(0)[begin:stop])
                kept = _passing(words, bits)
                used = np.unique(np.stack([words.owner()[kept].view(np.uint64), words.hash[kept]]), axis=1)[1]
                term, documents = np.unique(used, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(term.view(np.int64)), pa.array(documents)], ["term", "documents"])

    return count


def revealing_terms(documents: DataFrame) -> DataFrame:
    """``term, disclosed``: terms that disclose at least the share ``GENERALISE`` of some protected value."""
    texts = documents.select("text")
    near = texts.mapInArrow(_near, "value long, term long, around long").groupBy("value", "term").agg(F.count("*").alias("together"), F.sum("around").alias("around"))
    kept = saved(near.where(F.col("together") >= MIN_DOCUMENTS), "near-personal-data")
    values = kept.where("term = 0").select("value", F.col("together").alias("known"), (F.col("around") / F.col("together")).alias("around"))
    pairs = kept.where("term <> 0").select("value", "term", "together").join(values, "value")
    copied = pairs.where("2 * together > known").groupBy("value", "around").count().where(F.col("count") > COPIED * F.col("around"))
    pairs = saved(pairs.join(copied, "value", "left_anti"), "ties-to-personal-data")
    bits = _sieve(pairs)
    if not bits.any():
        return pairs.select("term", F.lit(1.0).alias("disclosed")).limit(0)
    uses = texts.mapInArrow(_uses(bits), "term long, documents long").groupBy("term").agg(F.sum("documents").alias("documents"))
    total = texts.count()
    open_ = F.log(F.col("documents") / F.col("together")) / F.log(total / F.col("known"))
    joined = pairs.where(F.col("known") < total).join(uses, "term")
    return joined.groupBy("term").agg(F.max(1 - open_).alias("disclosed")).where(F.col("disclosed") >= GENERALISE)


def _occurrences(bits: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Where the terms of the sieve stand outside of personal data."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan = Scanner(NON_WORD, lower=True)
        for batch in batches:
            for begin, stop in chunks(batch.column(1)):
                words = scan(batch.column(1)[begin:stop])
                kept, owner = _passing(words, bits), words.owner()
                start, end = _places(words)
                free = np.ones(len(kept), bool)
                for i in np.unique(owner[kept]):
                    mine = np.arange(*np.searchsorted(owner[kept], [i, i + 1]))
                    for first, _, last in find_personal(batch.column(1)[begin + int(i)].as_py()):
                        low, high = np.searchsorted(end[kept[mine]], first, "right"), np.searchsorted(start[kept[mine]], last)
                        free[mine[low:high]] = False
                kept = kept[free]
                document = batch.column(0)[begin:stop].take(pa.array(owner[kept]))
                yield pa.RecordBatch.from_arrays([document, pa.array(words.hash[kept].view(np.int64)), pa.array(start[kept], pa.int32()), pa.array(end[kept], pa.int32())], ["document", "term", "start", "end"])

    return find


def _personal(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        found = [find_personal(text or "") for text in texts.to_pylist()]
        rows = [span for spans in found for span in spans]
        columns = zip(*rows, strict=True) if rows else ([], [], [])
        ends = np.cumsum([0, *map(len, found)])
        yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays([pa.array(c, pa.int32()) for c in columns], ["start", "kind", "end"]))


def with_private_spans(documents: DataFrame, name: str = "private") -> DataFrame:
    """Add column ``name``: spans of personal data and revealing terms in each ``text``, as ``start, kind, end``.

    Positions count characters, and kinds are places in ``KINDS``.  The other
    columns stay; one called ``name`` is replaced.
    """
    found = documents.withColumn(name, arrow_udf(_personal, SPANS)("text"))
    terms = saved(revealing_terms(documents), "revealing-terms")
    bits = _sieve(terms)
    if not bits.any():
        return found
    # Rows are told apart by id and text; the digest is a column, so that the join needs no texts.
    key = F.unhex(F.sha2(F.concat_ws(":", F.col("doc_id").cast("string"), "text"), 256))
    places = documents.select(key.alias("document"), "text").mapInArrow(_occurrences(bits), "document binary, term long, start int, end int")
    kind = F.when(F.col("disclosed") >= REMOVE, REMOVED).otherwise(GENERALISED)
    listed = places.join(terms, "term").groupBy("document").agg(F.collect_set(F.struct("start", kind.alias("kind"), "end")).alias("_terms"))
    joined = found.withColumn("_document", key).join(listed.withColumnRenamed("document", "_document"), "_document", "left")
    return joined.withColumn(name, F.when(F.col("_terms").isNull(), F.col(name)).otherwise(F.array_sort(F.concat(name, "_terms")))).drop("_document", "_terms")


def sanitised(text: Column | str, spans: Column | str) -> Column:
    """The text with its spans taken out: a label for personal data, the kind of word for generalised terms, nothing for removed ones."""

    @arrow_udf("string")
    def replace(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, listed in batches:
            out = []
            for text, found in zip(texts.to_pylist(), listed.to_pylist(), strict=True):
                if text is None:
                    out.append(None)
                    continue
                parts, done = [], 0
                for span in found or []:
                    if span["start"] >= done:
                        word = text[span["start"] : span["end"]]
                        general = "<number>" if any(c.isdigit() for c in word) else "<name>" if word[0].isupper() else "<word>"
                        label = {GENERALISED: general, REMOVED: ""}.get(span["kind"], f"<{KINDS[span['kind']]}>")
                        parts += [text[done : span["start"]], label]
                    done = max(done, span["end"])
                out.append("".join([*parts, text[done:]]))
            yield pa.array(out, pa.string())

    return replace(text, spans)


def _written(spans: Column) -> Column:
    """``kind:start:end`` of all spans, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def private_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data and revealing terms of every document."""
    found = with_private_spans(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    kinds = F.col("private.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{KINDS[k]}") for k in (EMAIL, IP, CARD, PHONE)]
    base = F.filter("private", lambda s: s["kind"] < GENERALISED)
    return found.select("doc_id", *counts, F.sha2(_written(base), 256).alias("base_sha256"), _written(F.col("private")).alias("spans"))
