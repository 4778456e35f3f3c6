"""The quality classifier on rows made up here: prose against symbol noise, lists and repeated words."""

from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import functions as F

from shoplens.llm.quality_classifier import accepted, fit, held_out, score, train

rng = np.random.default_rng(5)


def prose():
    return " ".join(f"{'The' if k % 9 == 0 else ''}w{x}" for k, x in enumerate(rng.integers(0, 4000, rng.integers(20, 200)))) + "."


def noise():
    words = prose().split()
    return [" | ".join(words), "### ".join(words) + "$$$", " ".join(w for w in words for _ in range(4)), "!! ".join(words).upper()][rng.integers(4)]


def test_held_out_accuracy(spark, documents):
    rows = [(i, prose() if i % 3 else noise()) for i in range(900)]
    docs = documents(*rows, (1001, None), (1002, ""), (None, prose()), (1, rows[1][1]))
    labels = spark.createDataFrame([(i, int(i % 3 > 0), 0) for i in range(900)] + [(7777, 1, 0), (5, None, 0)], "doc_id long, quality int, toxic int")
    model = train(docs, labels)
    found = score(docs.withColumn("score", F.lit("x")), model).withColumn("held_out", held_out(F.col("doc_id"))).collect()
    assert len(found) == 904 and all(0 <= r.score <= 1 for r in found)
    assert all(r.held_out == (r.doc_id is None or zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in found)
    unseen = [r for r in found if r.held_out and r.doc_id is not None and r.doc_id < 900]
    assert np.mean([(r.score >= 0.3) == (r.doc_id % 3 > 0) for r in unseen]) > 0.97
    kept = accepted(docs, model)
    assert kept.schema == docs.schema
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(str(r.doc_id) for r in found if r.score >= 0.3)


def test_without_labels_or_rows(spark, documents):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    model = train(documents("a b", None), labels)
    assert [r.score for r in score(documents("a b", None), model).collect()] == [0.5, 0.5]
    assert score(documents(), model).count() == accepted(documents(), model).count() == 0


def test_one_class_gives_its_share():
    model = fit([np.array([1, 2]), np.array([3])], np.array([True, True]))
    assert abs(1 / (1 + np.exp(-model.offset)) - 0.75) < 1e-9
