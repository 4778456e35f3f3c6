"""Token ids of whole texts from a word-based tokenizer, each different word encoded once.

A tokenizer that splits at white space gives a text the ids of its words in a
row. A batch of texts is cut into words, the different words among them are
looked up or encoded, and their ids are laid out in text order by Arrow. The
store of known words is bounded and never changes a result.
"""

from __future__ import annotations

import os
import string
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Bytes of known words that a Python worker keeps, and what a word takes besides its own bytes and its ids'.
KNOWN_BYTES, WORD_COST = 160 << 20, 170
#: Words encoded as one text, and how the vocabulary marks a token that ends a word.
_JOINED, _WORD_END = 512, "</w>"
_ENDINGS = string.punctuation.replace("'", "")


def tokenizer_file(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder`` (default: the folder TOKENIZER_DIR names)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _pieces(words: pa.Array) -> pa.Array:
    """Two pieces a word, which the tokenizer never joins: letters, ASCII ones in lower case, and the ASCII marks after them.

    Any other word is one piece as it stands, followed by an empty one.
    """
    stems = pc.ascii_rtrim(words, _ENDINGS)
    # Some letters become a letter and a mark in normal form, and İ does in lower case; that mark would join the next ones.
    letters = pc.and_not(pc.utf8_is_alpha(pc.utf8_normalize(stems, "NFC")), pc.match_substring(stems, "İ"))
    letters = np.asarray(letters)
    begins = np.frombuffer(words.buffers()[1], np.int64, len(words) + 1, words.offset * 8)
    ends = np.where(letters, begins[:-1] + np.asarray(pc.binary_length(stems)), begins[1:])
    bounds = np.append(np.column_stack([begins[:-1], ends]).ravel(), begins[-1])
    pieces = pa.LargeStringArray.from_buffers(2 * len(words), pa.py_buffer(bounds), words.buffers()[2])
    return pc.if_else(pa.array(np.repeat(letters, 2)), pc.ascii_lower(pieces), pieces)


class WordIds:
    """Ids of words and pieces of words (UTF-8 without ASCII white space) as little-endian unsigned 32-bit bytes.

    Known words take up to ``most`` bytes, besides those of the last call.
    """

    def __init__(self, path: str, most: int = KNOWN_BYTES):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_file(path)
        self._last = np.zeros(self._tokenizer.get_vocab_size(), bool)
        self._last[[k for token, k in self._tokenizer.get_vocab().items() if token.endswith(_WORD_END)]] = True
        self._recent: dict[bytes, bytes] = {}
        self._older: dict[bytes, bytes] = {}
        self._held, self._most = 0, most

    def ids(self, words: list[bytes]) -> list[bytes]:
        """The ids of each of ``words``, which are all different."""
        if self._held > self._most // 2:  # words not seen since the last turn are forgotten
            self._recent, self._older, self._held = {}, self._recent, 0
        known, older = self._recent, self._older
        missing = [w for w in words if w not in known]
        known.update((w, older[w]) for w in missing if w in older)
        new = [w for w in missing if w not in known]
        plain = [w for w in new if w.decode("utf-8", "replace").isalpha()]
        for k in range(0, len(plain), _JOINED):
            known.update(self._joined(plain[k : k + _JOINED]))
        known.update(self._single([w for w in new if w not in known]))
        found = [known[w] for w in words]
        self._held += WORD_COST * len(missing) + sum(map(len, missing)) + sum(len(known[w]) for w in missing)
        return found

    def _single(self, words: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
        coded = self._tokenizer.encode_batch_fast([w.decode("utf-8", "replace") for w in words], add_special_tokens=False)
        return zip(words, (array("I", c.ids).tobytes() for c in coded))

    def _joined(self, words: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
        """Words of letters encoded as one text, whose ids are cut after each token that ends a word.

        Nothing where some word isn't one for the tokenizer, or the vocabulary doesn't mark where words end.
        """
        ids = np.array(self._tokenizer.encode_batch_fast([b" ".join(words).decode()], add_special_tokens=False)[0].ids, "<u4")
        ends = 4 * (np.flatnonzero(self._last[ids]) + 1)
        if len(ends) != len(words):
            return iter(())
        data, ends = ids.tobytes(), ends.tolist()
        return zip(words, map(data.__getitem__, map(slice, [0, *ends], ends)))


@lru_cache(maxsize=2)
def word_ids(path: str) -> WordIds:
    """The word store of this Python worker; tasks that run later in the worker go on using it."""
    return WordIds(path)


def encode_texts(words: WordIds, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(ids, ends)``: the ids of all texts in a row, and for each text where its ids begin.

    ``ends`` has one entry more than ``texts``; null texts count as empty. Words are
    cut at ASCII white space only; other white space is left to the tokenizer.
    """
    cut = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
    coded = cut.values.dictionary_encode()
    if not len(coded):
        return np.empty(0, "<u4"), np.zeros(len(texts) + 1, np.int64)
    pieces = _pieces(coded.dictionary).dictionary_encode()
    found = pa.array(words.ids(pieces.dictionary.cast(pa.large_binary()).to_pylist()), pa.large_binary()).take(pieces.indices)
    bounds = np.frombuffer(found.buffers()[1], np.int64, len(found) + 1, found.offset * 8)[::2].copy()
    found = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(coded.dictionary), [None, pa.py_buffer(bounds), found.buffers()[2]])
    laid = found.take(coded.indices)
    at = np.frombuffer(laid.buffers()[1], np.int64, len(laid) + 1, laid.offset * 8) // 4
    ids = np.frombuffer(laid.buffers()[2], "<u4") if len(laid) and laid.buffers()[2] else np.empty(0, "<u4")
    return ids, at[np.asarray(cut.offsets)]
