"""Quality rules: text figures with fixed limits, then a calibrated n-gram model for what passes them.

The model is a logistic regression on hashed words and character trigrams. A text's
score is the mean weight of its words plus the mean weight of its trigrams, so a batch is
scored from its different words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.batches import slices
from shoplens.llm.ngrams import FEATURES, cut_words, hashes, mix
from shoplens.llm.quality_classifier import TRAINING_CHARS, TRAINING_ROWS, fit_logistic, held_out, logistic
from shoplens.sources.tables import read_table

WINDOW = 5
SYMBOLS = r"[#*$%&|<>]"
FEWEST_WORDS = 10
MOST_REPEATED_PERCENT = 20
LEAST_PROBABILITY = 0.3
FIGURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated_words(index: np.ndarray, ends: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """For each text, its words that lie in a window of words found twice or more in the text."""
    count = len(ends) - 1
    owner = np.repeat(np.arange(count), np.diff(ends))
    last = max(len(index) - window + 1, 0)
    start = np.flatnonzero(owner[:last] == owner[window - 1 :]) if last else np.empty(0, np.int64)
    key = owner[start].astype(np.uint64)
    for k in range(window):
        key = (key ^ index[start + k].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        key ^= key >> np.uint64(29)
    order = np.argsort(key)
    same = key[order][1:] == key[order][:-1]
    start = np.sort(start[order][np.r_[same, False] | np.r_[False, same]]) if len(start) else start
    # Equal hashes only narrow the choice: what is left is compared word for word.
    group = owner[start].astype(np.int64)
    for k in range(window):
        group = pd.factorize(group * (int(index.max()) + 1 if len(index) else 1) + index[start + k])[0].astype(np.int64)
    start = start[np.bincount(group, minlength=1)[group] > 1] if len(start) else start
    edge = np.zeros(len(index) + 1, np.int64)
    np.add.at(edge, start, 1)
    np.add.at(edge, start + window, -1)
    return np.diff(np.concatenate([[0], np.cumsum(np.cumsum(edge[:-1]) > 0)])[ends])


def repeated_lines(text: bytes) -> int:
    """Lines that hold a word and equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def _sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(values)])[ends])


def trigrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(word, feature)`` of every three characters in a row, with a space before and after each word."""
    text = b" " + b" ".join(words.cast(pa.large_binary()).to_pylist()) + b" "
    signs = np.frombuffer(text.decode("utf-8", "replace").encode("utf-32-le"), "<u4")
    owner = np.repeat(np.arange(len(words)), pc.utf8_length(words).to_numpy(zero_copy_only=False) + 1)
    inner = np.repeat(False, len(signs))
    starts = np.flatnonzero(np.diff(owner, prepend=-1))
    inner[1:] = True
    inner[starts] = False  # the middle sign of a trigram is never the space between words
    middle = np.flatnonzero(inner[: len(signs) - 1])
    return owner[middle - 1], mix(signs[middle - 1], signs[middle], signs[middle + 1])


def figures(texts: pa.Array, words: pa.Array, index: np.ndarray, ends: np.ndarray) -> dict[str, np.ndarray]:
    each = texts.cast(pa.large_binary())
    return {
        "n_words": np.diff(ends),
        "word_chars": _sums(pc.utf8_length(words).to_numpy(zero_copy_only=False)[index], ends),
        "n_symbols": _sums(pc.count_substring_regex(words, SYMBOLS).to_numpy(zero_copy_only=False)[index], ends),
        "n_dup_lines": np.array([repeated_lines(t.as_py() or b"") for t in each], np.int64),
        "n_repeat_words": repeated_words(index, ends),
    }


@dataclass
class NgramModel:
    """Weights of words and of trigrams; a probability is ``logistic(slope * (means + bias) + offset)``."""

    words: np.ndarray
    trigrams: np.ndarray
    bias: float = 0.0
    slope: float = 1.0
    offset: float = 0.0

    def probabilities(self, words: pa.Array, index: np.ndarray, ends: np.ndarray) -> np.ndarray:
        owner, feature = trigrams(words)
        sums = np.bincount(owner, self.trigrams[feature], len(words))
        sizes = np.bincount(owner, minlength=len(words))
        own = self.words[mix(hashes(pc.utf8_lower(words)))]
        means = _sums(own[index], ends) / np.maximum(np.diff(ends), 1)
        means += _sums(sums[index], ends) / np.maximum(_sums(sizes[index], ends), 1)
        return logistic(self.slope * (means + self.bias) + self.offset)


def fit(owner: np.ndarray, feature: np.ndarray, share: np.ndarray, good: np.ndarray, passes: int = 200) -> NgramModel:
    """Logistic regression by accelerated gradient steps; every fifth row is left for calibration.

    Features from ``FEATURES`` on are trigrams. Without rows of both classes every text gets
    the share of good rows.
    """
    learn = np.arange(len(good)) % 5 > 0
    if good.all() or not good.any() or good[learn].all() or not good[learn].any():
        part = (good.sum() + 1) / (len(good) + 2)
        return NgramModel(np.zeros(FEATURES), np.zeros(FEATURES), offset=float(np.log(part / (1 - part))))
    weight = np.where(good, 0.5 / good[learn].sum(), 0.5 / (~good[learn]).sum()) * learn
    used, place = np.unique(feature, return_inverse=True)
    w = v = np.zeros(len(used))
    bias = v_bias = 0.0
    largest = np.max(np.bincount(owner, share**2, len(good))) + 1
    for k in range(passes):
        error = weight * (logistic(np.bincount(owner, v[place] * share, len(good)) + v_bias) - good)
        new = v - 4 / largest * (np.bincount(place, error[owner] * share, len(used)) + 1e-6 * v)
        new_bias = v_bias - 4 / largest * error.sum()
        v, v_bias = new + k / (k + 3) * (new - w), new_bias + k / (k + 3) * (new_bias - bias)
        w, bias = new, new_bias
    weights = np.zeros(2 * FEATURES)
    weights[used] = w
    model = NgramModel(weights[:FEATURES], weights[FEATURES:], float(bias))
    means = np.bincount(owner, w[place] * share, len(good)) + bias
    model.slope, model.offset = fit_logistic(means[~learn] * (scale := 1 / max(means.std(), 1e-9)), good[~learn])
    model.slope *= scale
    return model


def _shares(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Each text's features with their share of its words or trigrams."""
    words, index, ends = cut_words(batch["text"])
    features, shares = [], []
    owner, feature = trigrams(words)
    at = np.searchsorted(owner, np.arange(len(words) + 1))
    own = mix(hashes(pc.utf8_lower(words)))
    for a, b in zip(ends, ends[1:]):
        each, times = np.unique(index[a:b], return_counts=True)
        three = np.concatenate([feature[at[w] : at[w + 1]] for w in each] or [feature[:0]]).astype(np.int64) + FEATURES
        often = np.repeat(times, at[each + 1] - at[each])
        found, where = np.unique(np.concatenate([own[each].astype(np.int64), three]), return_inverse=True)
        features.append(found.astype(np.int32))
        shares.append(np.bincount(where, np.concatenate([times / max(times.sum(), 1), often / max(often.sum(), 1)]), len(found)).astype(np.float32))
    return pa.RecordBatch.from_arrays([batch["doc_id"], batch["good"], pa.array(features), pa.array(shares)], ["doc_id", "good", "features", "shares"])


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> NgramModel:
    """Fit to the quality labels of at most ``rows`` documents that are not held out, by lowest hash of the id."""
    chosen = (
        labels.where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id")))
        .groupBy("doc_id").agg(F.max("quality").cast("boolean").alias("good"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    )
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).where(F.length("text") <= TRAINING_CHARS)
    found = texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "good", "text").mapInArrow(
        lambda batches: map(_shares, slices(batches, "text")),
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, good boolean, features array<int>, shares array<float>",
    )
    table = found.toArrow().sort_by("doc_id")
    lists = table["features"].combine_chunks()
    owner = np.repeat(np.arange(len(lists)), np.diff(np.asarray(lists.offsets)))
    shares = np.asarray(table["shares"].combine_chunks().values)
    return fit(owner, np.asarray(lists.values), shares, table["good"].to_numpy().astype(bool))


def judge(docs: DataFrame, model: NgramModel, least: float = LEAST_PROBABILITY) -> DataFrame:
    """One row per input row: its figures, ``base_failed``, ``kept`` and the model's ``probability``.

    Words are cut at ASCII white space in the whole text; null has none. A text fails the
    base rules with under 10 words, or with over 20 percent of its words in repeated windows
    of five. It is kept if it passes them and its probability is at least ``least``. Repeated
    rows are each judged; columns beside ``doc_id`` and ``text`` are ignored.
    """

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words, index, ends = cut_words(batch["text"])
            found = figures(batch["text"], words, index, ends)
            failed = (found["n_words"] < FEWEST_WORDS) | (100 * found["n_repeat_words"] > MOST_REPEATED_PERCENT * found["n_words"])
            chance = model.probabilities(words, index, ends)
            columns = {**found, "base_failed": failed, "kept": ~failed & (chance >= least), "probability": chance}
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, columns.values())], ["doc_id", *columns])

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    types = ", ".join([f"doc_id {rows.schema['doc_id'].dataType.simpleString()}", *(f"{f} long" for f in FIGURES)])
    return rows.mapInArrow(judged, f"{types}, base_failed boolean, kept boolean, probability double")


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Quality figures and the verdict on every document."""
    docs = read_table(spark, folder, "documents")
    return judge(docs, train(docs, read_table(spark, folder, "labels")))
