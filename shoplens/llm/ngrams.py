"""Hashed n-grams of many texts at once, for linear text classifiers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh32_intdigest

FEATURE_BITS = 20
FEATURES = 1 << FEATURE_BITS
_REPEAT = 0x9E3779B1
_SHAPES = ((r"\p{Ll}+", "a"), (r"\p{Lu}+", "A"), (r"\p{Nd}+", "0"), (r"[^\x00-\x7F]", "a"))


def cut_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """``(words, index, ends)``: the different words, which of them stands at each place, and where texts begin.

    Words are cut at ASCII white space; a text without words has none. ``ends`` has one
    entry more than ``texts``.
    """
    clean = pc.ascii_trim_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
    cut = pc.ascii_split_whitespace(pc.if_else(pc.equal(clean, ""), None, clean))
    coded = cut.values.dictionary_encode()
    sizes = pc.fill_null(pc.list_value_length(cut), 0).to_numpy(zero_copy_only=False)
    return coded.dictionary, coded.indices.to_numpy(zero_copy_only=False), np.concatenate([[0], np.cumsum(sizes)])


def hashes(values: pa.Array) -> np.ndarray:
    return np.fromiter(map(xxh32_intdigest, values.cast(pa.large_binary()).to_pylist()), np.uint32, len(values))


def shapes(words: pa.Array) -> pa.Array:
    """Words with runs of small letters, capitals and digits as one sign each; other signs stay."""
    for pattern, sign in _SHAPES:
        words = pc.replace_substring_regex(words, pattern, sign)
    return words


def mix(*grams: np.ndarray) -> np.ndarray:
    """The feature number of the grams that stand at the same place in each array."""
    mixed = np.full(len(grams[0]), len(grams), np.uint32)
    for g in grams:
        mixed = (mixed ^ g) * np.uint32(0x85EBCA6B)
        mixed ^= mixed >> np.uint32(15)
    return mixed >> np.uint32(32 - FEATURE_BITS)


def word_and_shape_ngrams(texts: pa.Array, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """``(owner, feature)`` of each different n-gram in each text, in order of owner.

    The n-grams are single words in lower case, and two and three word shapes in a row, in
    which a word equal to the one before it counts as a repeat. Whole texts are read.
    ``wanted``, a flag for each feature, leaves the others out.
    """
    words, index, ends = cut_words(texts)
    owner = np.repeat(np.arange(len(texts)), np.diff(ends))
    shape = hashes(shapes(words))[index]
    shape[1:][(index[1:] == index[:-1]) & (owner[1:] == owner[:-1])] = _REPEAT
    keys = []

    def add(owner: np.ndarray, feature: np.ndarray, inside: np.ndarray | None = None) -> None:
        keep = inside if wanted is None else wanted[feature] if inside is None else wanted[feature] & inside
        owner, feature = (owner, feature) if keep is None else (owner[keep], feature[keep])
        keys.append(np.unique(owner << FEATURE_BITS | feature))

    add(owner, mix(hashes(pc.utf8_lower(words)))[index])
    for n in (2, 3):
        k = max(len(owner) - n + 1, 0)
        add(owner[:k], mix(*(shape[j : k + j] for j in range(n))), owner[n - 1 :] == owner[:k])
    found = np.unique(np.concatenate(keys))
    return found >> FEATURE_BITS, found & (FEATURES - 1)
