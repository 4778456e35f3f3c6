"""Exact de-duplication against plain grouping, and the filters against plain counting."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, strategies as st
from pyspark.sql import functions as F

from shoplens.llm.exact_dedup import build_filter, copies, merge_filters, read_filter, without_copies

TEXTS = ["a b", "a  b", "a\n\tb", "A b", " a b", "", None, " ", "\n", "a b", "a b" * 9000, "a b" * 9000, "c"] + ["hot copy"] * 40


def brute(rows):
    texts = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for _, t in rows]
    ids = defaultdict(list)
    for (i, _), t in zip(rows, texts):
        ids[t].append(i)
    return [
        (i, min(ids[t]), len(ids[t]), i == min(ids[t]), hashlib.sha256(t.encode()).hexdigest()) for (i, _), t in zip(rows, texts)
    ]


def test_groups_match_plain_grouping(documents):
    rows = [(i * 7 % 101, t) for i, t in enumerate(TEXTS)] + [(5000, "c"), (5000, "c"), (5000, "d")]
    docs = documents(*rows).withColumn("fingerprint", F.lit("x")).withColumn("digest", F.lit(0)).withColumn("row", F.lit(1))
    assert sorted(map(tuple, copies(docs).collect())) == sorted(brute(rows))
    left = without_copies(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(k for k, _ in {(k, h) for _, k, _, _, h in brute(rows)})


def test_empty_table_and_null_ids(documents):
    assert copies(documents()).count() == without_copies(documents()).count() == 0
    rows = copies(documents((None, "x"), (None, "y"), (3, "x"))).collect()
    assert {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in rows} == {(None, 3, 2, False), (None, None, 1, True), (3, 3, 2, True)}


@given(st.lists(st.lists(st.integers(0, 2**64 - 1) | st.sampled_from([1, 2, 2**63]), max_size=50), min_size=1, max_size=5))
def test_filters_merge_without_loss(parts):
    blocks = defaultdict(list)
    for part in parts:
        for row in build_filter(np.array(part, np.uint64), np.ones(len(part), np.int64), 4):
            blocks[row[0]].append(read_filter(*row, 4))
    merged = [merge_filters(each) for each in blocks.values()]
    assert {int(f): int(c) for fs, cs in merged for f, c in zip(fs, cs)} == Counter(x for part in parts for x in part)
