"""Alignment of two tokenizers: which tokens of one cover the same bytes as which tokens of the other.

Both tokenizers cut the same bytes. All tokens of a block of texts are sorted by their first
byte, with the furthest end so far as a running maximum: where a token starts at that maximum,
both have come to an end, and a new group begins. Within groups, overlapping tokens are paired.

Pairs that end together are counted over the whole corpus. Each block sends its different pairs
once, however often they occur, so no pair or text gathers more rows than there are blocks.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from shoplens.llm.batches import give_back_memory, slices
from shoplens.llm.storage import stored
from shoplens.llm.tokens import tokenizer_file
from shoplens.sources.tables import read_table

#: Bytes of text whose tokens are aligned at once; a longer text is a block of its own.
BLOCK_BYTES = 1 << 20
#: How a byte-level tokenizer cuts texts before merging bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in a byte-level vocabulary: printable Latin-1 for itself, the rest from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class ByteLevel:
    """Ids and bytes of tokens by a byte-level vocabulary file; special tokens in texts are plain text."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters, special = _byte_letters(), {t["content"] for t in spec["added_tokens"]}
        ranks = {bytes(map(letters.__getitem__, t)): i for t, i in spec["model"]["vocab"].items() if t not in special}
        self._encoding = tiktoken.Encoding(os.path.basename(path), pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        known = {i: t for t, i in ranks.items()}
        self.pieces = pa.array([known.get(i, b"") for i in range(max(known) + 1)], pa.large_binary())

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self._encoding.encode_ordinary(" " + t) for t in texts]


class Pieces:
    """Ids and bytes of tokens by a sentence-piece model, which puts a space before each text itself."""

    def __init__(self, path: str):
        self._model = SentencePieceProcessor(model_file=path)
        self.pieces = pa.array(map(self._bytes, range(self._model.vocab_size())), pa.large_binary())

    def _bytes(self, i: int) -> bytes:
        piece = self._model.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self._model.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self._model.encode(texts, num_threads=1)


@lru_cache(maxsize=2)
def _tokenizers(a_path: str, b_path: str) -> tuple[ByteLevel, Pieces]:
    return ByteLevel(a_path), Pieces(b_path)


def _bounds(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def _cut(side: ByteLevel | Pieces, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(ids, sizes, counts, exact)``: all tokens in a row with their bytes' number, tokens per text, and texts whose tokens spell them."""
    coded = side.encode(texts)
    counts = np.fromiter(map(len, coded), np.int64, len(coded))
    ids = np.fromiter(chain.from_iterable(coded), np.int64, int(counts.sum()))
    laid = side.pieces.take(pa.array(ids))
    at = np.frombuffer(laid.buffers()[1], np.int64, len(laid) + 1, laid.offset * 8)
    data, ends = memoryview(laid.buffers()[2] or b"").cast("B"), at[_bounds(counts)]
    exact = [bool(t) and data[a:b] == b" " + t.encode() for t, a, b in zip(texts, ends, ends[1:])]
    return ids, np.diff(at), counts, np.array(exact, bool)


def coalesce(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Group number of each interval; a group ends where the next interval starts at or behind the furthest end so far."""
    order = np.lexsort((ends, starts))
    reach = np.maximum.accumulate(ends[order])
    groups = np.empty(len(order), np.int64)
    groups[order] = np.cumsum(np.concatenate([[False], starts[order][1:] >= reach[:-1]])) if len(order) else 0
    return groups


def overlaps(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every two tokens that share bytes, as indexes; ``a`` and ``b`` are the bounds of tokens without gaps."""
    first = np.searchsorted(b, a[:-1], "right") - 1
    many = np.searchsorted(b, a[1:], "left") - first
    i = np.repeat(np.arange(len(many)), many)
    return i, np.arange(len(i)) - np.repeat(_bounds(many)[:-1], many) + first[i]


def _spelled(ids: list[np.ndarray], groups: list[np.ndarray], text_of_group: np.ndarray, texts: int) -> list[str]:
    """SHA-256 of each text's groups, written like ``a1,a2|b1;a3|b2,b3``; nothing for a text without any."""
    numbers = np.arange(max((int(i.max()) + 1 for i in ids if len(i)), default=0)).astype("U")
    signs = pa.array(np.char.add(numbers[:, None], np.array([",", "|", ";", "."])).ravel(), pa.large_string())
    sign = []
    for k, g in enumerate(groups):
        last = np.append(g[1:] != g[:-1], True) if len(g) else np.empty(0, bool)
        ends = np.append(text_of_group[1:] != text_of_group[:-1], True)[g] if len(g) else last
        sign.append(np.where(last, np.where(ends, 3, 2) if k else 1, 0))
    order = np.argsort(np.concatenate(groups), kind="stable")
    laid = signs.take(pa.array((np.concatenate(ids) * 4 + np.concatenate(sign))[order]))
    at = np.frombuffer(laid.buffers()[1], np.int64, len(laid) + 1, laid.offset * 8)
    tokens = np.bincount(np.concatenate([text_of_group[g] for g in groups]), minlength=texts)
    data, ends = memoryview(laid.buffers()[2] or b""), at[_bounds(tokens)]
    return [sha256(data[a : b - 1]).hexdigest() if b > a else "" for a, b in zip(ends, ends[1:])]


def align(a: ByteLevel, b: Pieces, texts: list[str]) -> tuple[dict, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Counts and groups of each text, then one entry for each two overlapping tokens: text, id, id, and whether they end together."""
    cuts = [_cut(side, texts) for side in (a, b)]
    exact = cuts[0][3] & cuts[1][3]
    kept = [np.repeat(exact, counts) for _, _, counts, _ in cuts]
    ids = [c[0][k] for c, k in zip(cuts, kept)]
    bounds = [_bounds(c[1][k]) for c, k in zip(cuts, kept)]
    both = coalesce(np.concatenate([x[:-1] for x in bounds]), np.concatenate([x[1:] for x in bounds]))
    groups = [both[: len(ids[0])], both[len(ids[0]) :]]
    numbers = [np.where(exact, c[2], 0) for c in cuts]
    text_of = np.repeat(np.arange(len(texts)), numbers[0])
    text_of_group = text_of[np.flatnonzero(np.diff(groups[0], prepend=-1))]
    i, j = overlaps(*bounds)
    per_text = {
        "n_a": numbers[0], "n_b": numbers[1], "n_groups": np.bincount(text_of_group, minlength=len(texts)),
        "groups_sha256": _spelled(ids, groups, text_of_group, len(texts)),
    }
    return per_text, text_of[i], ids[0][i], ids[1][j], bounds[0][i + 1] == bounds[1][j + 1]


def _aligned_blocks(docs: DataFrame, a_path: str, b_path: str, id_column: str, text_column: str) -> DataFrame:
    """One row for each block of texts: counts of its texts, its different pairs, and the pairs in text order as indexes."""
    rows = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = _tokenizers(a_path, b_path)
        first = TaskContext.get().partitionId() << 32
        for k, batch in enumerate(slices(batches, "text", BLOCK_BYTES)):
            per_text, text, left, right, together = align(a, b, batch["text"].to_pylist())
            pairs, links, n = np.unique((left << 32 | right)[together], return_inverse=True, return_counts=True)
            columns = {
                "doc_id": batch["doc_id"], **per_text, "n_links": np.bincount(text[together], minlength=batch.num_rows),
                "a": pairs >> 32, "b": pairs & 0xFFFFFFFF, "n": n,
            }
            lists = {c: pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), pa.array(v)) for c, v in columns.items()}
            lists |= {"links": pa.array([links.astype("<u4").tobytes()]), "block": pa.array([first + k])}
            yield pa.RecordBatch.from_pydict(lists)

    longs = ", ".join(f"{c} array<long>" for c in ("n_a", "n_b", "n_groups"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(work, (
        f"doc_id array<{kind}>, {longs}, groups_sha256 array<string>, n_links array<long>, "
        "a array<long>, b array<long>, n array<long>, links binary, block long"
    ))


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each text of a block, with its pairs' corpus-wide counts added up."""
    names = ["n_a", "n_b", "n_groups", "n_links"]
    for batch in batches:
        for k in range(batch.num_rows):
            row = {c: batch[c].slice(k, 1).flatten() for c in ("doc_id", *names, "groups_sha256")}
            counted = batch["counted"].slice(k, 1).flatten()
            total, best = np.zeros(len(counted), np.int64), np.zeros(len(counted), np.int64)
            at = np.asarray(counted.field("place"))
            total[at], best[at] = np.asarray(counted.field("total")), np.asarray(counted.field("best"))
            links, ends = np.frombuffer(batch["links"][k].as_buffer(), "<u4"), _bounds(np.asarray(row["n_links"]))
            sums = [pa.array(np.diff(_bounds(x[links])[ends])) for x in (best, total)]
            out = [row["doc_id"], *(row[c] for c in names), *sums, row["groups_sha256"]]
            yield pa.RecordBatch.from_arrays(out, ["doc_id", *names, "n_best", "count_sum", "groups_sha256"])
        give_back_memory()


def pair_counts(blocks: DataFrame) -> DataFrame:
    """``a``, ``b``, ``total``: how often two ids end together in the corpus, and ``best``: 1 if no other ``a`` does so more often with ``b``."""
    counts = blocks.select(F.explode(F.arrays_zip("a", "b", "n")).alias("p")).groupBy("p.a", "p.b").agg(F.sum("p.n").alias("total"))
    # At most as many rows for each b as there are ids of the other tokenizer.
    most = F.max("total").over(Window.partitionBy("b"))
    return counts.withColumn("best", (F.col("total") == most).cast("long"))


def token_alignment(
    docs: DataFrame, folder: str | None = None, a_file: str = "byte_bpe_50k.json", b_file: str = "piece_bpe_32k.model",
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """One row per input row: how the tokens of two vocabulary files in ``folder`` (default: TOKENIZER_DIR) fit together.

    ``n_a`` and ``n_b`` count tokens, ``n_groups`` the smallest stretches of bytes that both cut alike, and
    ``n_links`` the pairs of tokens that end together. ``count_sum`` adds up how often the corpus links each
    of these pairs of ids, and ``n_best`` counts those that are their second id's most frequent (ties included).
    ``groups_sha256`` identifies the groups. Null and empty texts, and texts that the tokens of either side
    don't spell exactly, have no tokens: their numbers are 0 and the hash is empty. Repeated rows are each
    returned and each counted. Other columns are ignored; an empty table gives an empty result.
    """
    blocks = stored(
        _aligned_blocks(docs, tokenizer_file(a_file, folder), tokenizer_file(b_file, folder), id_column, text_column), "aligned"
    )
    placed = blocks.select("block", F.posexplode(F.arrays_zip("a", "b")).alias("place", "p")).select("block", "place", "p.a", "p.b")
    counted = placed.join(pair_counts(blocks), ["a", "b"]).groupBy("block").agg(
        F.collect_list(F.struct("place", "total", "best")).alias("counted")
    )
    rows = blocks.drop("a", "b", "n").join(counted, "block", "left")
    rows = rows.withColumn("counted", F.coalesce("counted", F.array().cast(counted.schema["counted"].dataType)))
    kind = blocks.schema["doc_id"].dataType.elementType.simpleString()
    return rows.mapInArrow(_summed, (
        f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    ))


def document_token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and of a sentence-piece vocabulary fit together in every document."""
    return token_alignment(read_table(spark, folder, "documents"))
