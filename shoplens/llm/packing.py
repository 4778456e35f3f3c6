"""Training sequences by power-of-two decomposition: no padding, no sequence across documents.

A document of n ids becomes n // max_length sequences of the full length and one
for each binary digit 1 of the rest, longest first. Every sequence therefore has a
power-of-two length and belongs to one document; a training job reads the sequences
of one length together (``write_length_buckets``) and varies the batch size with the
length, so attention never looks across documents and nothing is padded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.batches import binary_slices, slices
from shoplens.llm.tokens import encode_texts, tokenizer_file, word_ids
from shoplens.sources.tables import read_table

MAX_LENGTH = 4096


def binary_lengths(totals: np.ndarray, max_length: int) -> tuple[np.ndarray, np.ndarray]:
    """``(lengths, owner)`` of the pieces of documents with ``totals`` ids, in document order."""
    powers = 1 << np.arange(max_length.bit_length() - 1, -1, -1)
    counts = (totals[:, None] % max_length) // powers % 2
    counts[:, 0] = totals // max_length
    return np.repeat(np.tile(powers, len(totals)), counts.ravel()), np.repeat(np.arange(len(totals)), counts.sum(1))


def pack(
    docs: DataFrame, tokenizer: str, end_id: int, max_length: int = MAX_LENGTH,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """One row per sequence: document id, ``start`` in it, ``length``, ``doc_tokens``, ``ids``, ``sequence_id``, ``offset``.

    ``ids`` are little-endian unsigned 32-bit numbers. A document is its text's ids and
    ``end_id``; a null or empty text is the end id alone. ``max_length`` is a power of two.
    Each input row counts as a document of its own, also when ids are null or repeat.
    Columns beside the two named are ignored; an empty table gives an empty result.
    Rows are packed where they are read: no shuffle, and memory for one slice of texts.
    """
    if max_length & (max_length - 1) or max_length < 1:
        raise ValueError("max_length must be a power of two")
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(tokenizer)
        for batch in slices(batches, "text"):
            ids, at = encode_texts(words, batch["text"])
            ids = np.insert(ids, at[1:], end_id)
            totals = np.diff(at) + 1
            lengths, owner = binary_lengths(totals, max_length)
            ends = np.concatenate([[0], np.cumsum(lengths)])
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"].take(pa.array(owner)),
                    pa.array(ends[:-1] - (np.cumsum(totals) - totals)[owner], pa.int64()),
                    pa.array(lengths, pa.int64()),
                    pa.array(totals[owner], pa.int64()),
                    binary_slices(ids, ends),
                ],
                ["doc_id", "start", "length", "doc_tokens", "ids"],
            )

    id_type = rows.schema["doc_id"].dataType.simpleString()
    pieces = rows.mapInArrow(cut, f"doc_id {id_type}, start long, length long, doc_tokens long, ids binary")
    return pieces.withColumn("sequence_id", F.monotonically_increasing_id()).withColumn("offset", F.lit(0).cast("long"))


def write_length_buckets(sequences: DataFrame, path: str) -> None:
    """Store sequences in one folder per length, so a training job reads equal lengths together."""
    sequences.write.partitionBy("length").parquet(path)


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its ids."""
    return pack(docs, tokenizer_file(), end_id=2).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as sequences of at most 4,096 tokens, one row per piece."""
    return packed_pieces(read_table(spark, folder, "documents"))
