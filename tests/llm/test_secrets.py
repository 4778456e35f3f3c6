"""The secret scan against plain regular expressions. All credentials here are made up for the test."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from shoplens.llm.secrets import scan

KEY = "AKIA" + "Q7Z2" * 4
OWN = "9f8e7d6c5b4a39281706f5e4d3c2b1a098765432"
SHARED = "0123456789abcdef0123456789abcdef"
TEXTS = [
    None, "", "nothing here", f'é😀 token = "{OWN}" and Token: short password=x1', f"api_key='{SHARED}'", f"{KEY} AKIASHORT {KEY}{KEY}",
    "token=token: abcdefgh", "secret:abc secret : ab_cdef", "deadbeef " * 3 + "a" * 24, f"({SHARED}\nPASSWD={SHARED}", SHARED, "a" * 100000,
    "Zk3+vbQ9/Lm2Xy7TtRw0aa==", "password = ſecret99 toKen=abcdefgh",
]
PLAIN = [
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), lambda m: len(m[2]) >= 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20),
    ("hex", re.compile(r"[0-9a-f]+"), lambda m: len(m[0]) >= 24),
]


def plain(text):
    found = [(m.start(), k, f"{kind}:{m.start()}:{m.end()}") for k, (kind, p, ok) in enumerate(PLAIN) for m in p.finditer(text or "") if ok(m)]
    return [s for _, _, s in sorted(found)]


def test_spans_and_ownership(spark, documents):
    docs = documents(*TEXTS, (3, TEXTS[3])).withColumn("kind", F.lit(1)).withColumn("owner", F.lit("x"))
    owner = F.when(F.col("doc_id") < 8, F.concat(F.lit("o"), F.col("doc_id"))).when(F.col("doc_id") < 12, F.concat(F.lit("p"), F.col("doc_id")))
    rows = scan(docs, owner, owner).collect()
    assert len(rows) == len(TEXTS) + 1
    for r in rows:
        assert r.base == plain(TEXTS[r.doc_id])
        assert [s for s in r.spans.split(",") if s and not s.startswith("live")] == r.base
    spans = {r.doc_id: r.spans for r in rows}
    start = TEXTS[3].index(OWN)
    assert f"live:{start}:{start + len(OWN)}" in spans[3]
    assert "live" not in spans[4] + spans[9] + spans[10]  # the shared example has four owners
    assert spans[12] == "live:0:24"


def test_empty_table(documents):
    assert scan(documents(), F.col("source"), F.col("lang")).count() == 0
