"""The token store gives back every id, in order, and one document without the others."""

from __future__ import annotations

import tempfile
from collections import Counter
from unittest import mock

import numpy as np
from hypothesis import given, strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoplens.llm import token_store
from shoplens.llm.token_store import block_ids, compress, expand, expand_rules, read_tokens, write_tokens
from shoplens.llm.tokens import tokenizer_file

TEXTS = ["a b c " * 400, None, "", "the same words again " * 90, "the same words again " * 90, "é\x1c Z<|endoftext|>", "x " * 30000]


@given(st.lists(st.lists(st.integers(0, 4), max_size=40), min_size=1, max_size=5), st.integers(2, 5), st.sampled_from([1, 3, 1 << 14]))
def test_round_trip_leaves_no_frequent_pair(docs, least, at_a_time):
    ids, ends = np.array([x for d in docs for x in d], "<u4"), np.cumsum([0, *map(len, docs)])
    with mock.patch.object(token_store, "ROUND_PAIRS", at_a_time):
        symbols, symbol_ends, rules = compress(ids, ends, least)
    first = int(ids.max()) + 1 if len(ids) else 0
    flat, lengths = expand_rules(rules, first)
    pairs = Counter()
    for k, doc in enumerate(docs):
        mine = symbols[symbol_ends[k] : symbol_ends[k + 1]].tolist()
        pairs.update(zip(mine, mine[1:]))
        assert expand(np.array(mine, np.int64), flat, lengths, first).tolist() == doc
    assert max(pairs.values(), default=0) < least


def test_store_and_read(spark, documents):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/tokens"
    rows = [(50 - i, t) for i, t in enumerate(TEXTS)] + [(50, TEXTS[0]), (None, "null id")]
    write_tokens(documents(*rows).withColumn("shard", F.lit("x")), path, tokenizer_file(), end_id=1)
    plain = Tokenizer.from_file(tokenizer_file())
    found = read_tokens(spark, path).orderBy("start").collect()
    assert [r.doc_id for r in found] == sorted((i for i, _ in rows), key=lambda i: -1 if i is None else i)
    text, start = dict(rows), 0
    for r in found:
        assert np.frombuffer(r.ids, "<u4").tolist() == [*plain.encode(text[r.doc_id] or "", add_special_tokens=False).ids, 1]
        assert (r.start, r.n_tokens) == (start, len(r.ids) // 4)
        start += r.n_tokens
    block = next(b.asDict() for b in spark.read.parquet(path).collect() if 44 in b.doc_ids)
    assert block_ids(block, block["doc_ids"].index(44)).tobytes() == next(r.ids for r in found if r.doc_id == 44)
    assert len(block["symbols"]) < 4 * block["n_ids"] / 2


def test_starts_add_up_over_blocks_and_shards(spark, documents, monkeypatch):
    monkeypatch.setitem(write_tokens.__globals__, "BLOCK_TEXT", 300)
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/tokens"
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_tokens(documents(*(f"{k} words " * (k % 40) for k in range(400))), path, tokenizer_file(), end_id=1)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert spark.read.parquet(path).groupBy("shard").count().where("count > 1").count() > 1
    start = 0
    for number, r in enumerate(read_tokens(spark, path).orderBy("doc_id").collect()):
        assert (r.doc_id, r.start, len(r.ids)) == (number, start, 4 * r.n_tokens)
        start += r.n_tokens


def test_empty_table(spark, documents):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/tokens"
    write_tokens(documents(), path, tokenizer_file(), end_id=1)
    assert read_tokens(spark, path).count() == 0
