"""Token alignment against a plain one that walks through the tokens of the original tokenizers."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shoplens.llm import alignment
from shoplens.llm.alignment import coalesce, overlaps, token_alignment


def plain_tokens(text):
    """(id, end) of each token on both sides, or none."""
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    letters = alignment._byte_letters()
    if not text:
        return [], []
    whole, sides = (" " + text).encode(), []
    left = [(i, bytes(letters[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
    right = []
    for i in b.encode(text):
        piece = b.id_to_piece(i)
        byte = re.fullmatch("<0x(..)>", piece)
        right.append((i, bytes([int(byte[1], 16)]) if byte else piece.replace("▁", " ").encode()))
    for side in (left, right):
        if b"".join(t for _, t in side) != whole:
            return [], []
        sides.append([(i, len(b"".join(t for _, t in side[: k + 1]))) for k, (i, _) in enumerate(side)])
    return sides


def plain_rows(texts):
    cut = [plain_tokens(t) for t in texts]
    links = [[(i, j) for i, e in a for j, f in b if e == f] for a, b in cut]
    counts = Counter(p for x in links for p in x)
    best = defaultdict(int)
    for (_, j), n in counts.items():
        best[j] = max(best[j], n)
    rows = []
    for (a, b), x in zip(cut, links):
        ends = sorted({e for _, e in a} & {e for _, e in b})
        inside = lambda side, lo, hi: ",".join(str(i) for i, e in side if lo < e <= hi)
        text = ";".join(f"{inside(a, lo, hi)}|{inside(b, lo, hi)}" for lo, hi in zip([0, *ends], ends))
        rows.append((len(a), len(b), len(ends), len(x), sum(counts[p] == best[p[1]] for p in x), sum(counts[p] for p in x),
                     hashlib.sha256(text.encode()).hexdigest() if text else ""))
    return rows


TEXTS = [
    "The internationalisation of tokenizers", "", None, " ", "  two  spaces ", "tab\tand\nlines\n\n\n", "<s> </s> <|endoftext|> <unk>",
    "▁marks", "naïve café 東京都 \U0001f600\U0001f600", "x\x00y\x7f", "The internationalisation of tokenizers", "é​﻿",
    "word " * 3000, "A" * 3000, "1234567 -- it's we'll THE the tHe", "\u0085 　 odd spaces",
]


@pytest.mark.parametrize("size", [4 << 20, 20])
def test_documents_align_as_token_by_token(spark, documents, monkeypatch, size):
    monkeypatch.setattr(alignment, "BLOCK_BYTES", size)
    docs = documents(*TEXTS).repartition(3).withColumn("n_a", F.lit("x")).withColumn("block", F.lit("y"))
    found = token_alignment(docs).orderBy("doc_id").collect()
    short = [t for t in TEXTS if t is None or len(t) < 3000]
    assert [r[0] for r in found] == list(range(len(TEXTS)))
    if size == 20:  # the plain version takes the square of a text's length
        found = token_alignment(documents(*short)).orderBy("doc_id").collect()
        assert [tuple(r)[1:] for r in found] == plain_rows(short)


def test_repeated_rows_and_empty_tables(spark, documents):
    found = token_alignment(documents((1, "same text"), (1, "same text"), (None, "other"))).collect()
    assert len(found) == 3 and sorted(r.count_sum for r in found if r.doc_id == 1) == [4, 4]
    assert token_alignment(documents()).count() == 0


def test_intervals_coalesce_and_overlap():
    rng = np.random.default_rng(5)
    for _ in range(50):
        cuts = [np.unique(np.r_[0, 40, rng.integers(1, 40, n)]) for n in rng.integers(0, 30, 2)]
        i, j = overlaps(*cuts)
        plain = [(x, y) for x in range(len(cuts[0]) - 1) for y in range(len(cuts[1]) - 1)
                 if cuts[0][x] < cuts[1][y + 1] and cuts[1][y] < cuts[0][x + 1]]
        assert list(zip(i, j)) == plain
        groups = coalesce(np.concatenate([c[:-1] for c in cuts]), np.concatenate([c[1:] for c in cuts]))
        common = np.intersect1d(*cuts)
        assert groups.tolist() == [int(np.searchsorted(common, x, "right")) - 1 for c in cuts for x in c[:-1]]
    assert len(coalesce(np.empty(0), np.empty(0))) == 0
