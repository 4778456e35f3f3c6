"""Text quality by naive Bayes support vectors.

Each n-gram's indicator is scaled by the logarithm of how much more common it is in good
than in bad texts; a linear model with hinge loss is then fitted to the scaled indicators
by dual coordinate descent. The margin becomes a probability by a logistic curve fitted
to rows that the model had not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.batches import give_back_memory, slices
from shoplens.llm.ngrams import FEATURES, word_and_shape_ngrams
from shoplens.sources.tables import read_table

#: Labelled rows that a model is fitted to, and the longest text among them in characters.
TRAINING_ROWS = 12_000
TRAINING_CHARS = 1_000_000
FOLDS = 5
ACCEPTED = 0.3


@dataclass
class TextModel:
    """A text's score is ``logistic(slope * margin + offset)``; the margin is linear in its n-grams."""

    scale: np.ndarray
    weights: np.ndarray
    bias: float = 0.0
    slope: float = 1.0
    offset: float = 0.0

    def margins(self, owner: np.ndarray, feature: np.ndarray, texts: int) -> np.ndarray:
        length = np.sqrt(np.bincount(owner, self.scale[feature].astype(float) ** 2, texts))
        total = np.bincount(owner, (self.scale[feature] * self.weights[feature]).astype(float), texts)
        return total / np.maximum(length, 1e-9) + self.bias

    def scores(self, texts: pa.Array) -> np.ndarray:
        owner, feature = word_and_shape_ngrams(texts, self.scale != 0)
        return logistic(self.slope * self.margins(owner, feature, len(texts)) + self.offset)


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def count_ratios(rows: list[np.ndarray], good: np.ndarray, least: int = 3) -> np.ndarray:
    """Logarithm of each n-gram's share of good rows over its share of bad ones; 0 if in under ``least`` rows."""
    counts = [np.bincount(np.concatenate([r for r, g in zip(rows, good) if g == k] or [[]]).astype(int), minlength=FEATURES) for k in (True, False)]
    ratio = np.log((counts[0] + 1) / (good.sum() + 2)) - np.log((counts[1] + 1) / ((~good).sum() + 2))
    return np.where(counts[0] + counts[1] >= least, ratio, 0).astype(np.float32)


def fit_hinge(rows: list[np.ndarray], good: np.ndarray, scale: np.ndarray, cost: float = 1.0, passes: int = 30) -> tuple[np.ndarray, float]:
    """Weights and bias of the smallest hinge loss, both classes counting alike, by dual coordinate descent."""
    weights, bias = np.zeros(FEATURES), 0.0
    sides = np.where(good, 1.0, -1.0)
    most = cost * len(rows) / 2 / np.where(good, max(good.sum(), 1), max((~good).sum(), 1))
    dual = np.zeros(len(rows))
    values = [scale[r] / max(np.linalg.norm(scale[r]), 1e-9) for r in rows]
    order = np.random.default_rng(0)
    for _ in range(passes):
        moved = 0.0
        for i in order.permutation(len(rows)):
            slack = sides[i] * (weights[rows[i]] @ values[i] + bias) - 1
            new = min(max(dual[i] - slack / 2, 0.0), most[i])
            if step := new - dual[i]:
                weights[rows[i]] += step * sides[i] * values[i]
                bias += step * sides[i]
                dual[i], moved = new, moved + abs(step)
        if moved < 1e-3 * len(rows):
            break
    return weights, bias


def fit_logistic(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn margins into probabilities, with targets held off 0 and 1."""
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    x, line = np.column_stack([margins, np.ones(len(margins))]), np.array([1.0, 0.0])
    for _ in range(50):
        p = logistic(x @ line)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (p - target) + 1e-3 * (line - [1, 0]))
        line = line - np.clip(step, -1, 1)
    return float(max(line[0], 0.0)), float(line[1])


def fit(rows: list[np.ndarray], good: np.ndarray) -> TextModel:
    """A model for n-gram rows; every fifth row is left for the logistic curve.

    Without rows of both classes, every text gets the share of good rows (a half without any).
    """
    if good.all() or not good.any():
        share = (good.sum() + 1) / (len(good) + 2)
        return TextModel(np.zeros(FEATURES, np.float32), np.zeros(FEATURES, np.float32), offset=float(np.log(share / (1 - share))))
    last = np.arange(len(rows)) % FOLDS == 0
    last &= not (good[~last].all() or not good[~last].any())
    learn = [r for r, k in zip(rows, last) if not k]
    scale = count_ratios(learn, good[~last])
    learn = [r[scale[r] != 0] for r in learn]
    weights, bias = fit_hinge(learn, good[~last], scale)
    model = TextModel(scale, weights.astype(np.float32), bias)
    seen = last if last.any() else ~last
    kept = [r for r, k in zip(rows, seen) if k]
    owner = np.repeat(np.arange(len(kept)), [len(r) for r in kept])
    model.slope, model.offset = fit_logistic(model.margins(owner, np.concatenate(kept), len(kept)), good[seen])
    return model


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: the CRC-32 of its id as text leaves 0 when divided by 5."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(True))


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", rows: int = TRAINING_ROWS) -> TextModel:
    """Fit to at most ``rows`` labelled documents (1 good, 0 bad), none of them held out.

    Which rows: those whose ids hash lowest, so the choice follows neither order nor source. Texts of
    over ``TRAINING_CHARS`` characters are left out, which bounds what the driver gathers.
    """
    chosen = (
        labels.where(F.col(label).isin(0, 1) & ~held_out(F.col("doc_id")))
        .groupBy("doc_id").agg(F.max(label).cast("boolean").alias("good"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    )
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).where(F.length("text") <= TRAINING_CHARS)

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            owner, feature = word_and_shape_ngrams(batch["text"])
            cuts = np.searchsorted(owner, np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["good"], pa.ListArray.from_arrays(cuts, feature.astype(np.int32))], ["doc_id", "good", "grams"]
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    found = texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "good", "text")
    table = found.mapInArrow(grams, f"doc_id {id_type}, good boolean, grams array<int>").toArrow().sort_by("doc_id")
    each = table["grams"].combine_chunks()
    cuts, flat = np.asarray(each.offsets), np.asarray(each.values)
    model = fit([flat[a:b] for a, b in zip(cuts, cuts[1:])], table["good"].to_numpy().astype(bool))
    del table, each, cuts, flat  # the driver goes on with other work
    give_back_memory()
    return model


def score(docs: DataFrame, model: TextModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher for better) of each row's whole text; null counts as empty."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(model.scores(batch["text"]))], ["doc_id", "score"])

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(scored, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")


def accepted(docs: DataFrame, model: TextModel, least: float = ACCEPTED) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``least``, all columns unchanged."""

    def good(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield batch.filter(pa.array(model.scores(batch["text"]) >= least))

    return docs.mapInArrow(good, docs.schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a model learned from the labels of documents not held out.

    Repeated rows are each scored; columns other than id and text are ignored.
    """
    docs = read_table(spark, folder, "documents")
    return score(docs, train(docs, read_table(spark, folder, "labels"))).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= ACCEPTED).cast("int").alias("predicted")
    )
