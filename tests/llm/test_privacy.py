"""Personal data by plain patterns, and terms that the corpus ties to a protected value."""

from __future__ import annotations

import hashlib
import random
import re

from staffwise.llm import privacy


def plain_spans(text):
    """The patterns as stated, without any care for long runs."""
    def luhn(digits):
        total = 0
        for i, d in enumerate(reversed(digits)):
            total += int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d))))
        return total % 10 == 0

    def digits(found):
        return re.sub("[^0-9]", "", found)

    forms = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
    ]
    found = [(m.start(), i, m.end()) for i, (_, form, good) in enumerate(forms) for m in re.finditer(form, text) if good(m[0])]
    return sorted(found)


def test_forms_match_the_plain_patterns():
    rng = random.Random(2)
    pieces = ["a", "b-c", ".", "@", "@@", "x.y", "é", " ", "-", "+", "(", ")", "1", "22", "255", "256", "007", ".1.2.3", "4111 1111 1111 1111", "+49 (30) 1234-5678", "\n", "%", "_"]
    for _ in range(6000):
        text = "".join(rng.choices(pieces, k=rng.randint(1, 14)))
        assert privacy.find_personal(text) == plain_spans(text), text


def test_long_runs_take_no_longer():
    for text in ("a" * 10**6, "1" * 10**6, "@" * 10**6, "a@" * 10**5, "+1" + "(" * 10**6, "1." * 10**5, "1 " * 10**5, "+" * 10**6):
        privacy.find_personal(text)


def test_terms_that_reveal_a_value(spark):
    # Made up: Zorgl always stands with one address, Mipf in most cases, common words anywhere.
    rng = random.Random(3)
    common = "the a or of to and in was it for on with as at by from".split()

    def filler():
        return " ".join(rng.choices(common, k=12))

    texts = [f"{filler()} Éve Zorgl or Mipf z@mail.example {filler()}" for _ in range(8)]
    texts += [f"{filler()} Mipf {filler()}" for _ in range(2)]
    texts += ["copied unusual words q@mail.example stand here"] * 9
    texts += [filler() for _ in range(300)] + [None, "", "  "]
    documents = spark.createDataFrame([(None if i == 3 else i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, terms string").repartition(4)
    found = privacy.with_private_spans(documents)
    assert found.columns == ["doc_id", "text", "terms", "private"]
    rows = found.withColumn("clean", privacy.sanitised("text", "private")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = row.text or ""
        assert [tuple(s) for s in row.private if s["kind"] < privacy.GENERALISED] == plain_spans(text)
        named = {text[s["start"] : s["end"]]: privacy.KINDS[s["kind"]] for s in row.private if s["kind"] >= privacy.GENERALISED}
        expected = {"Zorgl": "removed", "Éve": "removed", "Mipf": "generalised"}
        assert named == {word: kind for word, kind in expected.items() if word in text}
        if "Zorgl" in text:
            assert row.clean.count("  or <name> <email> ") == 1 and "example" not in row.clean
    assert {r.clean for r in rows if r.text is None} == {None}


def test_report_of_spans(spark, tmp_path):
    texts = [None, "", "mail a.b@c.example, 10.0.0.1 or +1 (555) 010-9999", "é 4111-1111-1111-1111"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    for row in privacy.private_spans(spark, str(tmp_path)).collect():
        spans = plain_spans(texts[row.doc_id] or "")
        written = ",".join(f"{privacy.KINDS[kind]}:{start}:{end}" for start, kind, end in spans)
        assert (row.spans, row.base_sha256) == (written, hashlib.sha256(written.encode()).hexdigest())
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(kind == k for _, kind, _ in spans) for k in range(4)]
