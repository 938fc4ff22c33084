"""Vector codes against a plain search through all codebook entries."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from staffwise.llm import vectorcodes


def plain_codes(vectors, parts, entries, rounds):
    """(codes, errors, codebooks) by comparing every part with every entry; ``vectors`` is sorted by id."""
    size = max(-(-len(v) // parts) for v in vectors)
    vectors = [v + [0] * (parts * size - len(v)) for v in vectors]
    cut = [[v[p * size : (p + 1) * size] for p in range(parts)] for v in vectors]
    books = [[v[p] for v in cut[:entries]] for p in range(parts)]

    def assign():
        return [[min((sum((a - b) ** 2 for a, b in zip(v[p], e)), i) for i, e in enumerate(books[p])) for p in range(parts)] for v in cut]

    for _ in range(rounds):
        chosen = assign()
        for p in range(parts):
            for i in range(len(books[p])):
                mine = [v[p] for v, c in zip(cut, chosen) if c[p][1] == i]
                if mine:
                    books[p][i] = [sum(column) // len(mine) for column in zip(*mine)]
    final = assign()
    return ["".join(f"{i:02x}" for _, i in c) for c in final], [sum(d for d, _ in c) for c in final], books


def test_nearest_is_exact_with_ties():
    rng = np.random.default_rng(5)
    entries = rng.integers(-3, 4, (40, 3))
    parts = rng.integers(-6, 7, (500, 3))
    distance = ((parts[:, None] - entries[None]) ** 2).sum(2)
    index, best = vectorcodes.nearest(parts, entries)
    assert (index == distance.argmin(1)).all() and (best == distance.min(1)).all()


def test_codes_and_label_errors(spark, tmp_path):
    rng = random.Random(1)
    rows = [(i, [rng.choice([-0.5, 0.1, 0.24, 0.3]) + rng.random() / 50 for _ in range(32)], rng.choice([None, 1, 2])) for i in range(150)]
    rows[5], rows[6], rows[7] = (5, None, 1), (6, [None] * 32, 1), (7, [float("nan")] * 32, None)
    rows += [(200, [float("inf")] * 32, 2), (201, rows[0][1], None), (202, [0.0] * 32, None), (203, [0.5] * 7, 1)]
    table = spark.createDataFrame([(i, v, label, "kept") for i, v, label in rows], "vec_id long, embedding array<double>, label int, error string")
    table.repartition(5).write.parquet(str(tmp_path / "embeddings.parquet"))
    got = {r.vec_id: r for r in vectorcodes.compressed_vectors(spark, str(tmp_path)).collect()}

    usable = [r for r in rows if r[1] and all(x is not None and np.isfinite(x) for x in r[1])]
    codes, errors, books = plain_codes([[int(np.floor(256 * x)) for x in v] for _, v, _ in usable], 16, 64, 2)
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    assert sorted(got) == [i for i, _, _ in usable]
    for (i, _, label), code, error in zip(usable, codes, errors):
        shared = sum(e for (_, _, other), e in zip(usable, errors) if other == label)
        assert (got[i].code, got[i].error, got[i].label_error, got[i].codebooks_sha256) == (code, error, shared, digest)


def test_few_equal_and_no_vectors(spark):
    vectors = spark.createDataFrame([(1, [3, 4]), (1, [3, 4]), (2, [3, 4])], "id long, v array<long>")
    books = vectorcodes.fit_codebooks(vectors)
    assert books.shape == (16, 3, 1)
    assert [(r.id, r.code, r.error) for r in vectorcodes.encode(vectors, books).orderBy("id").collect()] == [(i, "00" * 16, 0) for i in (1, 1, 2)]
    none = vectors.where("id < 0")
    assert vectorcodes.encode(none, vectorcodes.fit_codebooks(none)).count() == 0
