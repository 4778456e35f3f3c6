"""Counts from shared prefixes against trying every split."""

from __future__ import annotations

import re

from hypothesis import given, strategies as st
from pyspark.sql import functions as F

from shoplens.llm.token_counts import WORD_START, UnigramCounts, count_tokens, vocabulary
from shoplens.llm.tokens import tokenizer_file

PIECES = {WORD_START: -3.0, WORD_START + "a": -2.0, "a": -2.5, "b": -2.5, "ab": -4.0, "aba": -6.0, "bb": -9.0}


def plain(text, pieces):
    """(score, -tokens) of the best split, trying every first piece."""
    lowest = min(pieces.values()) - 10
    best = [(0.0, 0)]
    for end in range(1, len(text) + 1):
        size = len(text[end - 1].encode())
        options = [(best[end - 1][0] + size * lowest, best[end - 1][1] - size)]
        options += [(best[s][0] + pieces[text[s:end]], best[s][1] - 1) for s in range(end) if text[s:end] in pieces]
        best.append(max(options))
    return -best[-1][1]


@given(st.lists(st.text("abé", max_size=8), max_size=12))
def test_every_word_has_its_best_split(words):
    assert UnigramCounts(PIECES, most=500).counts(words) == [plain(WORD_START + w, PIECES) for w in words]


def test_texts(documents):
    texts = [None, "", " ", "The the theory\tof\n théories x\x1cy 漢字", "word " * 30000, "z" * 3000]
    pieces = vocabulary(tokenizer_file("piece_bpe_32k.model"))
    rows = count_tokens(documents(*texts, (3, texts[3])).withColumn("n_words", F.lit("x")), tokenizer_file("piece_bpe_32k.model")).collect()
    assert len(rows) == 7
    for r in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id] or "")
        known = {w: plain(WORD_START + w, pieces) for w in set(words)}
        assert (r.n_words, r.n_tokens) == (len(words), sum(known[w] for w in words))
    assert count_tokens(documents(), tokenizer_file("piece_bpe_32k.model")).count() == 0
