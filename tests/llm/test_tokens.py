"""Ids of whole texts agree with the tokenizer's own, and the store of known words stays small."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings, strategies as st
from tokenizers import Tokenizer

from shoplens.llm.tokens import WordIds, encode_texts, tokenizer_file

PLAIN = Tokenizer.from_file(tokenizer_file())
WORDS = WordIds(tokenizer_file(), most=20_000)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(st.sampled_from("abtTs' .,é\x1c\n漢1<|>"), max_size=40) | st.text(max_size=20), max_size=6))
def test_same_ids_as_the_tokenizer(texts):
    ids, at = encode_texts(WORDS, pa.array(texts, pa.string()))
    assert [ids[a:b].tolist() for a, b in zip(at, at[1:])] == [PLAIN.encode(t, add_special_tokens=False).ids for t in texts]


def test_every_letter_before_a_mark():
    every = pa.array([chr(k) for k in range(0x110000) if not 0xD800 <= k < 0xE000])
    letters = every.filter(pc.utf8_is_alpha(every)).to_pylist()
    ids, at = encode_texts(WORDS, pa.array([f"a{c}." for c in letters]))
    coded = PLAIN.encode_batch_fast([f"a{c}." for c in letters], add_special_tokens=False)
    assert [c for c, a, b, whole in zip(letters, at, at[1:], coded) if ids[a:b].tolist() != whole.ids] == []


def test_long_words_are_forgotten():
    words, rng = WordIds(tokenizer_file(), most=1 << 20), np.random.default_rng(0)
    for k in range(60):  # random letters, made up to stand for encoded files inside texts
        word = rng.integers(97, 123, 50_000, np.uint8).tobytes()
        found = words.ids([word, b"%d" % k])
        if k % 20 == 0:
            assert np.frombuffer(found[0], "<u4").tolist() == PLAIN.encode(word.decode(), add_special_tokens=False).ids
    held = sum(sys.getsizeof(x) for known in (words._recent, words._older) for pair in known.items() for x in pair)
    assert held < 2 << 20
