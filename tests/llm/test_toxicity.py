"""Scores of documents that the model was not fitted on, and rows without anything to score."""

from __future__ import annotations

import random
import zlib

from staffwise.llm import toxicity


def test_scores_of_held_out_documents(spark, tmp_path):
    # Made-up words; "blockhead" and its misspellings stand for insults.
    rng = random.Random(6)
    rows, labels = [], []
    for i in range(400):
        words = rng.choices("lorem ipsum dolor amet elit magna porta vitae".split(), k=25)
        if i % 4 == 0:
            words[rng.randrange(25)] = rng.choice(["blockhead", "blockheads", "blokhead", "bl0ckhead"])
        rows.append((i, " ".join(words), "kept"))
        labels.append((i, 1, int(i % 4 == 0)))
    rows += [(400, None, "kept"), (401, "", "kept"), (402, "lorem " * 20_000, "kept"), rows[5]]
    labels += [(5, 1, 0), (400, 1, None)]
    spark.createDataFrame(rows, "doc_id long, text string, score string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    got = toxicity.toxicity_scores(spark, str(tmp_path)).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0)
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5)
        assert r.predicted == int(r.doc_id < 400 and r.doc_id % 4 == 0)


def test_no_labels(spark):
    documents = spark.createDataFrame([(1, "lorem"), (2, None)], "doc_id long, text string")
    model = toxicity.fit_labelled(documents, spark.createDataFrame([], "doc_id long, toxic int"))
    assert all(r[0] < 0.5 for r in documents.select(toxicity.score_column(model, "text")).collect())
