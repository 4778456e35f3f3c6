"""Mixing: raked shares against plain fitting, and the sample's shares against the targets."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from shoplens.llm.mixing import Target, document_targets, misfit, mix, rake, sampled_documents, sampling_rates, word_count

SHARES = {"source": {"a": 0.3, "b": 0.3, "c": 0.4}, "lang": {"en": 0.6, "fr": 0.4}}


def table(spark, n=6000):
    rng = np.random.default_rng(0)
    sources, langs = rng.choice(["a", "b", "c"], n, p=[0.8, 0.15, 0.05]), rng.choice(["en", "fr"], n, p=[0.7, 0.3])
    rows = [(i, "word " * int(k), str(l), str(s), 0) for i, (k, l, s) in enumerate(zip(rng.integers(1, 30, n), langs, sources))]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_tokens long")


def test_weights_fit_every_marginal(spark):
    targets = {name: Target(F.col(name), shares) for name, shares in SHARES.items()}
    rows = mix(table(spark), targets, F.col("n_tokens") + F.size(F.split("text", " ")) - 1, kept=0.3).collect()
    assert len(rows) == 6000
    total = sum(r.n_tokens * r.weight for r in rows)
    for name, target in targets.items():
        for value, share in target.shares.items():
            got = sum(r.n_tokens * r.weight for r in rows if r[name] == value) / total
            assert abs(got - share) < 0.02 * share + 1e-6
    ratio = {(r.source, r.lang): r.weight for r in rows}
    odds = [ratio[s, "en"] / ratio[s, "fr"] for s in "abc"]  # raking keeps the table's own odds
    assert max(odds) - min(odds) < 0.02 * max(odds)
    kept = sum(r.n_tokens for r in rows if r.sampled) / sum(r.n_tokens for r in rows)
    assert abs(kept - sum(r.n_tokens * r.probability for r in rows) / sum(r.n_tokens for r in rows)) < 0.03
    assert 0.27 < kept < 0.36


def test_weights_are_those_of_plain_fitting(spark):
    rng = np.random.default_rng(3)
    names = {"source": [*"abcdefgh", None], "lang": ["en", "fr", None], "topic": ["x", "y"]}
    counts = rng.integers(1, 1000, (9, 3, 2)).astype(float)
    cells = [(s, l, t, int(counts[i, j, k]), int(counts.sum())) for i, s in enumerate(names["source"]) for j, l in enumerate(names["lang"]) for k, t in enumerate(names["topic"])]
    targets = {"source": Target(F.col("source"), power=0.5), "lang": Target(F.col("lang"), {"en": 0.7}), "topic": Target(F.col("topic"))}
    frame = spark.createDataFrame(cells, "source string, lang string, topic string, tokens long, corpus long")
    found = {(r.source, r.lang, r.topic): r.weight for r in rake(frame, targets, close=1e-9).collect()}
    own = [counts.sum(axis=tuple({0, 1, 2} - {d})) / counts.sum() for d in range(3)]
    wanted = [own[0] ** 0.5, np.array([0.7, *own[1][1:]]), own[2]]
    plain = counts.copy()
    for _ in range(100):
        for d, w in enumerate(wanted):
            now = plain.sum(axis=tuple({0, 1, 2} - {d}), keepdims=True)
            plain *= (w / w.sum() * counts.sum()).reshape(now.shape) / now
    for i, s in enumerate(names["source"]):
        for j, l in enumerate(names["lang"]):
            for k, t in enumerate(names["topic"]):
                assert abs(found[s, l, t] / plain[i, j, k] - 1) < 1e-4


def test_targets_that_cant_be_met_are_logged(spark, caplog):
    cells = [(f"s{i}", "en" if i < 190 else "fr", 100, 20_000) for i in range(200)]  # many small sources, each of one language
    frame = spark.createDataFrame(cells, "source string, lang string, tokens long, corpus long")
    targets = {"source": Target(F.col("source")), "lang": Target(F.col("lang"), {"en": 0.5, "fr": 0.5})}
    weighed = rake(frame, targets)
    assert misfit(weighed, ["source", "lang"], "weight") > 0.3
    sampling_rates(weighed, ["source", "lang"], kept=0.9)
    assert "misses its wanted shares" in caplog.text


def test_sample_has_the_wanted_shares_with_a_hot_source(spark):
    """A third of all tokens come from one source; numbers in a text make it a record."""
    rng = np.random.default_rng(1)
    n = 20000
    sources = rng.choice([f"src{k}" for k in range(12)], n, p=[1 / 3] + [2 / 33] * 11)
    langs, records = rng.choice(["en", "fr", "de", "es"], n, p=[0.62, 0.15, 0.15, 0.08]), rng.random(n) < 0.04
    rows = [(i, "123456 " * 20 if r else "word " * 20, str(l), str(s)) for i, (r, l, s) in enumerate(zip(records, langs, sources))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = mix(docs, document_targets(), word_count(F.col("text"))).toPandas()
    assert found.probability.max() <= 1 and found.n_tokens[found.sampled].sum() > 0.35 * found.n_tokens.sum()
    weight, expected = found.n_tokens * found.weight, found.n_tokens * found.probability
    for name in ("source", "lang", "topic"):
        wanted = weight.groupby(found[name]).sum() / weight.sum()
        assert (abs(expected.groupby(found[name]).sum() / expected.sum() / wanted - 1) < 0.02).all()
        drawn = found.n_tokens[found.sampled].groupby(found[name]).sum() / found.n_tokens[found.sampled].sum()
        assert (abs(drawn - wanted) < 0.015).all()
    assert abs(found[found.sampled].lang.eq("en").mean() - 0.5) < 0.015


def test_odd_rows_keep_their_columns(spark, documents):
    docs = documents("a b", None, "", "a b").withColumn("weight", F.lit("x")).withColumn("topic", F.lit(1))
    docs = docs.unionByName(docs.withColumn("lang", F.lit(None).cast("string")).withColumn("source", F.lit(None).cast("string")))
    left = sampled_documents(docs)
    assert left.schema == docs.schema and 0 < left.count() <= 8
    assert sampled_documents(documents()).count() == 0
