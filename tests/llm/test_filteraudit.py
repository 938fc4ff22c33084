"""Filter interactions against a plain run of all 120 orders."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

from staffwise.llm import filteraudit


def plain_report(documents, labels):
    """Run every order over all documents; returns rows keyed by part, order and step."""
    first = {}
    for doc, text, _ in documents:
        if doc is not None:
            first[text or ""] = min(first.get(text or "", doc), doc)
    rejects = []
    for doc, text, _ in documents:
        text = text or ""
        words = re.findall("[^\x20\x09-\x0d]+", text)
        checks = {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": re.search("[#$%&*|]", text) is not None,
            "E": doc is not None and first[text] < doc,
        }
        rejects.append({name for name, hit in checks.items() if hit})
    good, toxic = {d for d, q, _ in labels if q == 1}, {d for d, _, t in labels if t == 1}
    out, shares = {}, Counter()
    for part in {source or "" for _, _, source in documents}:
        rows = [(doc, fails) for (doc, _, source), fails in zip(documents, rejects) if (source or "") == part]
        for order in permutations("ABCDE"):
            left = rows
            for step, name in enumerate(order, 1):
                gone = [doc for doc, fails in left if name in fails]
                left = [(doc, fails) for doc, fails in left if name not in fails]
                shares[part, name] += len(gone)
                out[part, "".join(order), step] = (
                    len(left), len(gone), sum(name in fails for _, fails in rows) - len(gone), sum(fails == {name} for _, fails in rows),
                    sum(doc in good for doc in gone), sum(doc in toxic for doc in gone),
                )
    return {key: (*value, shares[key[0], key[1][key[2] - 1]]) for key, value in out.items()}


def test_every_order_and_part(spark, tmp_path):
    rng = random.Random(4)
    words = ["alpha", "Beta", "gamma", "DELTA", "é", "a#b", "x", "50%"] + [f"w{i}" for i in range(90)]
    documents = [(0, None, None), (1, "", "web"), (2, " \n\t", ""), (None, "", "web"), (None, "one two", None), (3, "GÉ" * 40, "web")]
    for i in range(4, 120):
        text = " ".join(rng.choices(words[rng.choice([0, 3, 8]) :], k=rng.choice([5, 49, 50, 51, 80, 200])))
        documents.append((i, text if rng.random() < 0.7 else documents[rng.randrange(len(documents))][1], rng.choice(["web", "books", None, ""])))
    documents.append(documents[50])
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 130, 2)] + [(8, 1, 0), (8, 1, 0), (9, None, 1)]
    spark.createDataFrame([(*d, True) for d in documents], "doc_id long, text string, source string, failed boolean").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    rows = filteraudit.filter_interactions(spark, str(tmp_path)).collect()
    got = {(r.part, r.filter_order, r.step): (r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost, r.shapley) for r in rows}
    assert len(rows) == len(got) == 3 * 600
    assert got == plain_report(documents, labels)


def test_no_documents(spark):
    failed = spark.createDataFrame([], "part string, failed int, good boolean, toxic boolean")
    assert filteraudit.interactions(failed, "ABC").count() == 0
