"""Label and text jobs: reference SQL where it states them, NumPy for the SVD
factors, and the laws of augmentation and folds."""

from __future__ import annotations

import collections
import math
import os
import re

import numpy as np
import pytest

from staffwise.operators import labels as L
from staffwise.plans import text as X
from tests.conftest import data_root, duck


def test_metrics_worked_example(spark):
    truth = spark.createDataFrame([("1", "a"), ("1", "b"), ("2", "c")], "task_key string, label string")
    pred = spark.createDataFrame([("1", "a"), ("2", "b"), ("2", "c")], "task_key string, label string")
    ex = spark.createDataFrame([("1",), ("2",)], "task_key string")
    r = L.multilabel_counts(truth, pred, ex).first()
    assert (r.precision, r.recall, r.hamming_loss, r.jaccard) == pytest.approx((2 / 3, 2 / 3, 1 / 3, 1 / 2))


def test_text_factors_match_numpy(spark, sf_dir):
    con = duck(sf_dir)
    docs = dict(con.sql(
        "SELECT DISTINCT t.task_key, coalesce(t.text, '') FROM tasks t JOIN employees e "
        "ON t.assignee_code = e.employee_code WHERE t.skills IS NOT NULL AND e.skills IS NOT NULL"
    ).fetchall())
    pattern = re.compile(r"[^\W]{2,}")
    toks = {k: [t for t in pattern.findall(v.lower())] for k, v in docs.items()}
    count = collections.Counter(t for ts in toks.values() for t in ts)
    vocab = [t for t, _ in sorted(count.items(), key=lambda kv: (-kv[1], kv[0]))[:250]]
    index = {t: i for i, t in enumerate(vocab)}
    n = len(docs)
    dfreq = collections.Counter(t for ts in toks.values() for t in set(ts) if t in index)
    idf = np.array([math.log((1 + n) / (1 + dfreq[t])) + 1 for t in vocab])

    def vec(ts):
        x = np.zeros(len(vocab))
        for t in ts:
            if t in index:
                x[index[t]] += 1
        x *= idf
        norm = np.linalg.norm(x)
        return x / norm if norm else x

    keys = sorted(docs)
    X_ = np.array([vec(toks[k]) for k in keys])
    _, _, vt = np.linalg.svd(X_, full_matrices=False)
    V = vt[:5].T
    for c in range(V.shape[1]):
        if V[np.argmax(np.abs(V[:, c])), c] < 0:
            V[:, c] *= -1
    want = {k: X_[i] @ V for i, k in enumerate(keys)}
    got = {r.task_key: r.factors for r in X.text_factors(spark, sf_dir).collect()}
    assert set(want) <= set(got)
    for k, w in want.items():
        assert np.allclose(got[k], w, rtol=1e-6, atol=1e-9), k


def test_augmentation_laws(spark, sf_dir):
    labelled = X.labelled_task_texts(spark, sf_dir).collect()
    aug = X.augment_labelled_texts(spark, sf_dir).collect()
    assert len(aug) == 5 * len(labelled)
    corpus_contexts = collections.defaultdict(set)
    for r in labelled:
        w = r.text.split(" ")
        for i in range(1, len(w) - 1):
            corpus_contexts[(w[i - 1], w[i + 1])].add(w[i])
    sources = collections.defaultdict(list)
    for r in labelled:
        sources[r.task_key].append(r)
    changed = 0
    for a in aug:
        j = int(a.task_key.rsplit("_aug", 1)[1])
        assert 0 <= j < 5 and a.task_key == f"{a.source_key}_aug{j}"
        src = [s for s in sources[a.source_key] if list(s.labels) == list(a.labels)]
        assert src
        ok = False
        for s in src:
            sw, aw = s.text.split(" "), a.text.split(" ")
            if len(sw) != len(aw):
                continue
            good = all(
                x == y or (0 < i < len(sw) - 1 and y in corpus_contexts[(sw[i - 1], sw[i + 1])])
                for i, (x, y) in enumerate(zip(sw, aw))
            )
            ok = ok or good
            changed += sw != aw
        assert ok
    assert changed > 0
    # Reused while labels, texts and seed are unchanged.
    again = X.augment_labelled_texts(spark, sf_dir).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, aug))


def test_training_corpus_has_six_rows_per_labelled_row(spark, sf_dir):
    labelled = X.labelled_task_texts(spark, sf_dir).count()
    corpus = X.training_corpus(spark, sf_dir)
    assert corpus.count() == 6 * labelled
    assert corpus.where("augmented").count() == 5 * labelled


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_fold_laws(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    rows = X.stratified_folds(spark, data_dir).collect()
    keys = [r.task_key for r in rows]
    assert len(keys) == len(set(keys)) == X.labelled_task_texts(spark, data_dir).select("task_key").distinct().count()
    by_stratum = collections.defaultdict(collections.Counter)
    for r in rows:
        assert 0 <= r.fold < 5
        by_stratum[r.stratum][r.fold] += 1
    for counts in by_stratum.values():
        sizes = [counts.get(f, 0) for f in range(5)]
        assert max(sizes) - min(sizes) <= 1
