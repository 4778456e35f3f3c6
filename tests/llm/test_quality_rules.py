"""Text figures against plain counting, and the model's verdict on held-out rows made up here."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, strategies as st
from pyspark.sql import functions as F

from shoplens.llm.ngrams import cut_words
from shoplens.llm.quality_rules import figures, judge, train, trigrams

TEXTS = [None, "", " \n ", "a", "one two three four five six seven eight nine ten", "x\x1cy É#é <b> |", "same line\nsame line\n\n \n \nsame line",
         "a b c d e f a b c d e", "a b c d e " * 3 + "z", "a a a a a a", "Ä " * 40000]


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
        len({i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}),
    )


def counted(texts):
    texts = pa.array(texts, pa.string())
    return list(zip(*(x.tolist() for x in figures(texts, *cut_words(texts)).values())))


def test_figures_of_odd_texts():
    assert counted(TEXTS) == [plain(t) for t in TEXTS]


@given(st.lists(st.none() | st.text("ab \n#é", max_size=60), min_size=1, max_size=6))
def test_figures_match_plain_counting(texts):
    assert counted(texts) == [plain(t) for t in texts]


def test_trigrams_stay_inside_words():
    owner, feature = trigrams(pa.array(["the", "é", "cat"]))
    assert np.bincount(owner).tolist() == [3, 1, 3]
    assert feature[4:].tolist() == trigrams(pa.array(["cat"]))[1].tolist()


def test_verdicts(spark, documents):
    rng = np.random.default_rng(2)
    texts = [" ".join(f"w{x}{'###' if i % 4 == 0 else ''}" for x in rng.integers(0, 3000, rng.integers(12, 90))) for i in range(600)]
    docs = documents(*texts, None, "short text").withColumn("n_words", F.lit("x")).withColumn("kept", F.lit(1))
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(600)], "doc_id long, quality int")
    rows = judge(docs, train(docs, labels)).collect()
    assert np.mean([r.kept == (r.doc_id % 4 > 0) for r in rows if r.doc_id < 600]) > 0.97
    assert [r.base_failed for r in sorted(rows, key=lambda r: r.doc_id)[-2:]] == [True, True]
    model = train(documents(), labels)
    assert judge(documents(), model).count() == 0 and abs(judge(documents("a"), model).first().probability - 0.5) < 1e-9
