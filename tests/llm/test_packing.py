"""Packing: every id lies in exactly one power-of-two sequence, and nothing crosses documents."""

from __future__ import annotations

import numpy as np
from hypothesis import given, strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoplens.llm.packing import binary_lengths, pack, packed_pieces
from shoplens.llm.tokens import tokenizer_file

TEXTS = ["", None, "one two three", "Don't STOP. x\x1cy", "word " * 5000, "é É\t\n<|endoftext|> 12", "one two three", " "]


def test_pieces_give_back_every_document(documents):
    docs = documents(*TEXTS).withColumn("length", F.lit("x")).withColumn("ids", F.lit(1))
    rows = pack(docs, tokenizer_file(), end_id=2, max_length=256).collect()
    plain = Tokenizer.from_file(tokenizer_file())
    for i, text in enumerate(TEXTS):
        mine = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = [x for r in mine for x in np.frombuffer(r.ids, "<u4").tolist()]
        assert ids == [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        assert [r.start for r in mine] == np.cumsum([0, *(r.length for r in mine)]).tolist()[:-1]
        assert all(r.length & (r.length - 1) == 0 and r.length <= 256 and r.doc_tokens == len(ids) for r in mine)
    assert len({r.sequence_id for r in rows}) == len(rows)


@given(st.lists(st.integers(1, 20000), max_size=20))
def test_binary_lengths_add_up(totals):
    lengths, owner = binary_lengths(np.array(totals, dtype=np.int64), 4096)
    assert [int(lengths[owner == i].sum()) for i in range(len(totals))] == totals
    for i, n in enumerate(totals):
        assert (owner == i).sum() == n // 4096 + bin(n % 4096).count("1")


def test_repeated_rows_null_ids_and_an_empty_table(documents):
    rows = packed_pieces(documents((1, "a b"), (1, "a b"), (None, "a b"))).collect()
    assert sorted((r.doc_id is None, r.start, r.length) for r in rows) == sorted(
        [(n, s, k) for n in (False, False, True) for s, k in ((0, 2), (2, 1))]
    )
    assert packed_pieces(documents()).count() == 0
