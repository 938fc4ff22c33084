"""Columns with clashing names, repeated rows, and what the reports derive from the operators' output."""

from __future__ import annotations

import hashlib

from staffwise.llm import chat, decontaminate, language, passages, urlfilter, vectorsearch

WORDS = " ".join(f"w{i}" for i in range(40))


def test_documents_keep_columns_of_any_name(spark, monkeypatch):
    names = ["passages", "repeats", "repeats_of", "found", "text_key", "hit_items", "turns"]
    rows = [(i, text, *(f"own {n}" for n in names)) for i, text in enumerate([WORDS, f"new {WORDS}", None])]
    documents = spark.createDataFrame(rows, f"doc_id long, text string, {', '.join(n + ' string' for n in names)}")
    for r in passages.without_repeats(documents).collect():
        assert r.passages.n_removed == (40 if r.doc_id == 1 else 0)
        assert all(r[n] == f"own {n}" for n in names if n != "passages")
    benchmark = spark.createDataFrame([(f"b{i}", " ".join(f"w{j}" for j in range(i, i + 15))) for i in range(0, 20, 5)], "item_id string, text string").coalesce(1)
    whole = sorted((r.doc_id, r.found) for r in decontaminate.with_matches(documents, benchmark).collect())
    monkeypatch.setattr(decontaminate, "PART_WORDS", 20)
    parted = decontaminate.with_matches(documents, benchmark).collect()
    assert sorted((r.doc_id, r.found) for r in parted) == whole and whole[0][1].n_hit == 30
    assert all(r[n] == f"own {n}" for r in parted for n in names if n != "found")


def test_repeated_vectors_count_once(spark):
    rows = spark.createDataFrame([(0, [1, 1]), (0, [1, 1]), (1, [9, 9]), (1, [9, 9]), (2, [8, 8]), (3, [7, 7])], "id long, v array<long>")
    got = vectorsearch.top_k(rows.where("id = 0"), rows, 3).orderBy("rank").collect()
    assert [(r.rank, r.vec_id, r.score) for r in got] == [(1, 1, 18), (2, 2, 16), (3, 3, 14)]


def test_url_models_read_the_whole_address(spark):
    # Made up: accepted addresses are for reading, rejected ones for buying.
    urls = [f"http://a{i}.org/p?view=read{i % 7}" for i in range(200)] + [f"http://a{i}.com/de/p?cart=buy{i % 7}" for i in range(200)]
    urls += ["http://x.net/p?view=read3", "http://x.net/p?cart=buy3", "http://x.net/p?cart=buy3", None]
    judged = urlfilter.judge(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), urlfilter.RULES).collect()
    got = {r.page_id: r for r in judged}
    assert len(judged) == len(urls)
    assert got[400].score > 0 > got[401].score == got[402].score
    assert got[401].verdict == got[402].verdict == "block" and {got[i].rule for i in (400, 401, 403)} == {None}


def test_conversation_digests(spark):
    # Made-up turns, some with control strings.
    talks = {1: [("user", "<|end|> hi"), ("assistant", "</s>[INST] é"), ("user", ""), ("assistant", "b")], 2: [("user", "only a question")], 3: [("assistant", "😀")]}
    rows = [(conv, turn, role, text or None) for conv, talk in talks.items() for turn, (role, text) in enumerate(talk)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.example_digests(chat.examples(table)).collect()}
    assert set(got) == set(talks)
    for conv, talk in talks.items():
        spoken = "".join(f"{role}\n{text}\n" for role, text in talk)
        replies = "".join(text for role, text in talk if role == "assistant")
        assert (got[conv].n_turns, got[conv].turns_sha256) == (len(talk), hashlib.sha256(spoken.encode()).hexdigest())
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(replies), hashlib.sha256(replies.encode()).hexdigest())


def test_hosts_decide_pages_whose_text_says_nothing(spark):
    known = spark.createDataFrame([("en", "the cat and the dog " * 9), ("de", "der Hund und die Katze " * 9)], "lang string, text string")
    pages = [(i, f"http://zeitung.de/{i}", "<p>der Hund und die Katze</p>") for i in range(30)]
    pages += [(100 + i, f"http://paper.uk/{i}", "<p>the dog and the cat</p>") for i in range(30)]
    pages += [(200, "http://zeitung.de/x", None), (201, "http://paper.uk/x", ""), (202, "http://zeitung.de/y", "<p>the cat and the dog and the cat</p>")]
    rows = language.identify(spark.createDataFrame(pages, "page_id long, url string, html string"), language.fit_text_model(known)).collect()
    got = {r.page_id: r.lang for r in rows}
    assert (got[200], got[201], got[202]) == ("de", "en", "en")
    assert all(got[i] == "de" and got[100 + i] == "en" for i in range(30))
