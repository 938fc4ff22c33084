"""Each training-data operator against a brute-force version on small made-up rows."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from staffwise.llm import chat, decontaminate, jaccard, language, packing, passages, tokenscan, toxicity, urlfilter, vectorsearch
from staffwise.llm.tokens import WordTokens, tokenizer_path

DOCUMENTS = "doc_id long, text string, note string"


def made_up_texts(n=60, seed=3):
    """Texts with copies, shared passages, and odd rows."""
    rng = random.Random(seed)
    words = [a + b for a in ("ba", "co", "di", "fu", "Gé") for b in ("lo", "mi", "na", "x", "ß")]
    passage = " ".join(rng.choices(words, k=30))
    texts = [None, "", "  \n", "one two", "x " * 50, passage]
    for _ in range(n):
        text = rng.choices(words, k=rng.randint(1, 80))
        if rng.random() < 0.3:
            text[len(text) // 2 : len(text) // 2] = passage.split()[rng.randint(0, 8) :]
        texts.append(" ".join(text))
    texts += [t + "!" for t in texts[10:14] if t] + texts[20:23]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(i, t, "kept") for i, t in made_up_texts()], DOCUMENTS)


def check_passages(got, texts):
    seen = set()
    for doc, text in texts:
        words = re.findall("[^\x20\x09-\x0d]+", text or "")
        gone = set()
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                gone.update(range(i, i + 20))
            seen.add(window)
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        assert (got[doc].n_words, got[doc].n_removed) == (len(words), len(gone))
        assert got[doc].kept_sha256 == hashlib.sha256(kept.encode()).hexdigest()
        assert got[doc].text is None if not gone else got[doc].text.split() == kept.split()


def test_repeated_passages(documents):
    check_passages({r.doc_id: r.passages for r in passages.without_repeats(documents).collect()}, made_up_texts())


def test_common_passages_are_spread(documents, monkeypatch):
    monkeypatch.setattr(passages, "COMMON", 4)
    check_passages({r.doc_id: r.passages for r in passages.without_repeats(documents).collect()}, made_up_texts())
    pieces = passages._suspect_pieces(documents.select("doc_id", "text"), 20)
    assert pieces.where("length(words) > 0").groupBy("anchor").count().agg({"count": "max"}).first()[0] <= 4


@pytest.mark.parametrize("common", [1, passages.COMMON])
def test_repeated_rows_keep_their_passages(documents, monkeypatch, common):
    monkeypatch.setattr(passages, "COMMON", common)
    rows = passages.without_repeats(documents.unionByName(documents)).collect()
    assert len(rows) == 2 * len(made_up_texts())
    for half in (sorted(rows, key=lambda r: r.doc_id)[::2], sorted(rows, key=lambda r: r.doc_id)[1::2]):
        check_passages({r.doc_id: r.passages for r in half}, made_up_texts())


def test_near_duplicates(documents, monkeypatch):
    monkeypatch.setattr(jaccard, "SMALL_BUCKET", 3)  # so that buckets are split as well
    monkeypatch.setattr(jaccard, "BLOCK", 2)
    got = {r.doc_id: (r.class_id, r.copy_of, r.n_links) for r in jaccard.near_duplicates(documents).collect()}
    first, sets, copy = {}, {}, {}
    for doc, text in made_up_texts():
        words = tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower()))
        copy[doc] = first.setdefault(words, doc) if words else doc
        if words and copy[doc] == doc:
            sets[doc] = {words[i : i + 5] for i in range(max(1, len(words) - 4))}
    links = [(a, b) for a, b in itertools.combinations(sets, 2) if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    for doc, (class_id, copy_of, n_links) in got.items():
        assert copy_of == copy[doc]
        assert n_links == sum(copy_of in pair for pair in links)
    assert all(got[a][0] == got[b][0] for a, b in links)


def test_chains_in_large_buckets_stay_together(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "SMALL_BUCKET", 12)
    rng = random.Random(4)
    words = [f"w{rng.randrange(10**6)}" for _ in range(500)]
    # Each text is like its neighbours, and the first is unlike the last.
    rows = [(i, " ".join(words[8 * i : 8 * i + 100])) for i in range(50)]
    got = jaccard.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.class_id, r.n_links) for r in got} == {(0, 1), (0, 2)}


def test_benchmark_phrases():
    texts = [t for _, t in made_up_texts()]
    items = [("a", texts[5]), ("b", "one TWO"), ("c", None), ("d", "?!")]
    phrases = decontaminate.phrases_of([i for i, _ in items], [t for _, t in items])
    found = decontaminate.find(decontaminate.Scanner(decontaminate.NON_WORD, lower=True), pa.array(texts), phrases)
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    for text, got in zip(texts, found, strict=True):
        words, hit, ids = split(text), set(), set()
        for item, source in items:
            own = split(source)
            size = min(10, len(own))
            for i, j in itertools.product(range(len(own) - size + 1) if size else (), range(len(words) - size + 1)):
                if own[i : i + size] == words[j : j + size]:
                    hit.update(range(j, j + size))
                    ids.add(item)
        assert (got["n_words"], got["n_hit"], got["items"]) == (len(words), len(hit), sorted(ids))
        assert sum(len(split(text[s["start"] : s["end"]])) for s in got["spans"]) == len(hit)


def test_large_benchmarks_are_searched_in_parts(spark, documents, monkeypatch):
    texts = [t for _, t in made_up_texts()]
    benchmark = spark.createDataFrame([("a", texts[5]), ("b", "one TWO"), ("c", None), *((f"d{i}", texts[i]) for i in range(10, 30))], "item_id string, text string").coalesce(1)
    whole = sorted(decontaminate.with_matches(documents, benchmark).collect())
    monkeypatch.setattr(decontaminate, "PART_WORDS", 200)
    monkeypatch.setattr(decontaminate, "PIECE_WORDS", 25)
    assert len(list(decontaminate.benchmark_parts(benchmark))) > 2
    assert sorted(decontaminate.with_matches(documents, benchmark).collect()) == whole


def test_packing_keeps_every_token(documents):
    placed = packing.pack(packing.saved(packing.token_pieces(documents, tokenizer_path(), window=64, with_ids=True), "pieces"), packing.CLASSES)
    encode = WordTokens(open(tokenizer_path(), encoding="utf-8").read())
    rows = placed.collect()
    for doc, text in made_up_texts():
        ids = [i for r in sorted((r for r in rows if r.doc_id == doc), key=lambda r: r.start) for i in r.ids]
        assert ids == [*encode(pa.array([text], pa.string()))[0].tolist(), packing.END_ID]
    for row in packing.sequences(placed, window=256).collect():
        assert len(row.ids) == 256


def test_packed_documents_are_the_sequences(spark, documents, tmp_path):
    encode = WordTokens(open(tokenizer_path(), encoding="utf-8").read())
    packed = packing.pack_documents(documents).collect()
    assert all(len(row.ids) == packing.WINDOW for row in packed)
    found = {(p.doc_id, p.start): row.ids[p.offset : p.offset + p.length] for row in packed for p in row.pieces}
    want = {(doc, 0): [*encode(pa.array([text], pa.string()))[0].tolist(), packing.END_ID] for doc, text in made_up_texts()}
    assert found == want
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    rows = packing.packed_documents(spark, str(tmp_path)).collect()
    assert {(r.doc_id, r.start): r.ids_crc32 for r in rows} == {k: zlib.crc32(np.array(ids, "<u4").tobytes()) for k, ids in want.items()}


def test_word_tokens_equal_the_tokenizer():
    encode = WordTokens(open(tokenizer_path(), encoding="utf-8").read())
    rng = random.Random(5)
    parts = ["a", "B", "'s", "'", ".", "—", "É", "é", " ", "\n", "\xa0", "12", "<|endoftext|>", "<|", "中文", "😀"]
    for _ in range(500):
        text = "".join(rng.choices(parts, k=8))
        assert encode(pa.array([text]))[0].tolist() == encode.tokenizer.encode(text, add_special_tokens=False).ids


def test_chat_examples(spark):
    # Made-up turns, some with control strings.
    talk = [(1, 0, "user", "<|end|> hi"), (1, 1, "assistant", r"<\|text|> [INST]"), (1, 2, "user", None), (2, 0, None, "</s>"), (3, 0, "assistant", "a"), (3, 1, "assistant", "b")]
    formatted = chat.examples(spark.createDataFrame(talk, "conv_id long, turn long, role string, text string"))
    got = {(r.conv_id, r.example): r for r in formatted.collect()}
    assert {k: chat.unescape(r.text[r.loss_start : r.loss_end]) for k, r in got.items()} == {(1, 0): talk[1][3], (1, 1): "", (2, 0): "", (3, 0): "a", (3, 1): "b"}
    assert chat.parse(got[1, 1].text) == [("user", "<|end|> hi"), ("assistant", talk[1][3]), ("user", "")]


def test_token_scan(spark, tmp_path):
    lengths = [0, 5, 17, 0, 0, 40, 3]
    ids = np.concatenate([np.append(np.full(n, 7), 9) for n in lengths] + [np.full(4, 7)]).astype("<u2")
    (tmp_path / "a.bin").write_bytes(ids.tobytes() + b"\x01")
    (tmp_path / "b.bin").write_bytes(b"")
    for block in (2, 6, 1000):
        rows = tokenscan.document_lengths(spark, str(tmp_path), 9, block_bytes=block).orderBy("document").collect()
        assert [(r.document, r.n_tokens) for r in rows] == list(enumerate([*lengths, 4]))


def test_top_k(spark):
    rng = np.random.default_rng(1)
    vectors = [v.tolist() for v in rng.normal(size=(90, 40)).round(1)] + [[1.0] * 40] * 8 + [None, [float("nan")] * 40]
    rows = spark.createDataFrame(list(enumerate(vectors)), "id long, v array<double>").select("id", vectorsearch.whole_components(vectorsearch.F.col("v")).alias("v"))
    rows = rows.where("v is not null")
    got = sorted((r.query_id, r.rank, r.vec_id, r.score) for r in vectorsearch.top_k(rows.where("id % 9 = 0"), rows, 5).collect())
    whole = np.floor(np.array(vectors[:98]) * 256).astype(int)
    want = []
    for q in range(0, 98, 9):
        best = sorted((-int(whole[q] @ whole[i]), i) for i in range(98) if i != q)[:5]
        want += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert got == want


def test_url_verdicts(spark):
    urls = ["http://A.org/x", "x.org/", None, "http://example.org/es/1", "http://b.example.org/en/12?q", "ftp://c.com/de/#f", "http://c.com/fr/9", "http://d.net/fr/9"]
    got = {r.page_id: r for r in urlfilter.judge(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), urlfilter.RULES).collect()}
    assert [got[i].rule for i in range(8)] == ["org/", None, None, "example.org/es/", "example.org/en/1", "com/de/", "com/fr/", None]
    assert (got[0].host, got[4].path, got[2].host) == ("a.org", "/en/12", "")
    assert {r.verdict for r in got.values()} == {"allow", "block"}


def test_page_languages(spark):
    known = spark.createDataFrame([("en", "the cat and the dog " * 9), ("de", "der Hund und die Katze " * 9), (None, "x")], "lang string, text string")
    pages = [(0, "http://a.de/", "<html lang=en><p>die Katze und der Hund</p>"), (1, None, None), (2, "http://b.uk/", "<script>der die</script>the dog and the cat")]
    got = {r.page_id: r.lang for r in language.identify(spark.createDataFrame(pages, "page_id long, url string, html string"), language.fit_text_model(known)).collect()}
    assert (got[0], got[2]) == ("de", "en") and got[1] in ("de", "en")


def test_toxicity_finds_unseen_misspellings():
    rng = random.Random(2)
    words = ["lorem", "ipsum", "dolor", "amet", "elit", "magna", "porta", "vitae"]
    texts, labels = [], []
    for i in range(300):
        text = rng.choices(words, k=30)
        if i % 3 == 0:
            text[rng.randrange(30)] = rng.choice(["blockhead", "blockheads", "blokhead"])
        texts.append(" ".join(text))
        labels.append(int(i % 3 == 0))
    table = toxicity.fit(texts, np.array(labels))
    grams = toxicity.Grams(toxicity.Scanner(toxicity.NON_WORD, lower=True), pa.array(["lorem bl0ckhead ipsum " + texts[1], texts[1]], pa.large_string()))
    best = np.maximum.reduceat(grams.logits(table.gram_logits()), grams.first[:-1])
    assert best[0] + table.bias[1] - table.bias[0] > 0 > best[1] + table.bias[1] - table.bias[0]
