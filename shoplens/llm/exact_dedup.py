"""Exact de-duplication: counting quotient filters find repeated fingerprints, then texts are compared.

1. Every row gets a 64-bit fingerprint of its normalised text.
2. Each partition builds counting quotient filters: a fingerprint's high bits (the
   quotient) name its run, the low bits (the remainder) are kept sorted in the run with
   a count. A filter is cut into blocks of quotients, one row each.
3. Blocks of the same quotients merge without loss: remainders are merged in order and
   their counts added. A block's size follows its share of *different* fingerprints, so a
   text that fills a third of the table is one entry.
4. Rows whose fingerprint counts more than one are grouped by the text itself, byte for
   byte. Spark combines equal texts before the shuffle, so a large group of copies sends
   one text per task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from shoplens.llm.storage import stored
from shoplens.operators.joins import broadcast_if_small, join_hot_split
from shoplens.sources.tables import read_table

#: Fingerprints that one task holds in a filter, and different ones that a merged block holds on average.
FILTER_ROWS = 4_000_000
BLOCK_ROWS = 250_000
RUN_BITS = 6
#: Repeated fingerprints (8 bytes each) that may be sent to every task; beyond, texts are shuffled.
BROADCAST_PRINTS = 4_000_000
FILTER = StructType([StructField("block", LongType()), *(StructField(c, BinaryType()) for c in ("runs", "remainders", "counts"))])


def normalised(text: Column) -> Column:
    """The text with every run of ASCII white space as one space; null as the empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def merge_filters(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted fingerprints of all parts with their counts added."""
    every, counts = (np.concatenate(x) for x in zip(*parts))
    order = np.argsort(every, kind="stable")
    every = every[order]
    first = np.flatnonzero(np.concatenate([[True], every[1:] != every[:-1]])) if len(every) else np.empty(0, np.int64)
    return every[first], np.add.reduceat(counts[order], first) if len(first) else counts


def build_filter(fingerprints: np.ndarray, counts: np.ndarray, block_bits: int) -> Iterator[tuple[int, bytes, bytes, bytes]]:
    """Blocks ``(block, runs, remainders, counts)`` of a counting quotient filter.

    A quotient is a fingerprint's first ``block_bits + RUN_BITS`` bits: the block, then the
    run in it. ``runs`` has the length of each run, the other two its sorted entries.
    """
    found, total = merge_filters([(fingerprints, counts)])
    low = np.uint64(64 - block_bits - RUN_BITS)
    quotients = found >> low
    remainders = found & ((np.uint64(1) << low) - np.uint64(1))
    blocks = (quotients >> np.uint64(RUN_BITS)).astype(np.int64)
    cuts = np.flatnonzero(np.diff(blocks, prepend=-1, append=-1)) if len(found) else np.empty(0, np.int64)
    for a, b in zip(cuts, cuts[1:]):
        runs = np.bincount((quotients[a:b] & np.uint64((1 << RUN_BITS) - 1)).astype(np.int64), minlength=1 << RUN_BITS)
        yield int(blocks[a]), runs.astype("<u4").tobytes(), remainders[a:b].astype("<u8").tobytes(), total[a:b].astype("<i8").tobytes()


def read_filter(block: int, runs: bytes, remainders: bytes, counts: bytes, block_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted fingerprints of a filter block, and their counts."""
    quotients = np.repeat(np.arange(1 << RUN_BITS, dtype=np.uint64), np.frombuffer(runs, "<u4"))
    quotients |= np.uint64(block << RUN_BITS)
    return (quotients << np.uint64(64 - block_bits - RUN_BITS)) | np.frombuffer(remainders, "<u8"), np.frombuffer(counts, "<i8")


def repeated_fingerprints(prints: DataFrame) -> DataFrame:
    """The values of ``prints.fingerprint`` that occur more than once, as one column."""
    block_bits = max(4, int(np.ceil(np.log2(prints.count() / BLOCK_ROWS + 1))))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def blocks() -> pa.RecordBatch:
            every = np.concatenate(held)
            held.clear()
            columns = zip(*build_filter(every, np.ones(len(every), np.int64), block_bits))
            types = (pa.int64(), pa.binary(), pa.binary(), pa.binary())
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], FILTER.names)

        for batch in batches:
            if batch.num_rows:
                held.append(batch["fingerprint"].to_numpy(zero_copy_only=False).view(np.uint64))
            if sum(map(len, held)) >= FILTER_ROWS:
                yield blocks()
        if held:
            yield blocks()

    def merge(frame: pd.DataFrame) -> pd.DataFrame:
        found, counts = merge_filters([read_filter(*row, block_bits) for row in frame.itertuples(index=False)])
        return pd.DataFrame({"fingerprint": found[counts > 1].view(np.int64)})

    return prints.select("fingerprint").mapInArrow(build, FILTER).groupBy("block").applyInPandas(merge, "fingerprint long")


def _split_off_repeated(docs: DataFrame, text_column: str, prints: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows as ``(row, text, fingerprint)``: those that may have copies, and the rest."""
    text = normalised(F.col(text_column))
    rows = docs.select(F.struct("*").alias("row"), text.alias("text"), F.xxhash64(text).alias("fingerprint"))
    repeated = broadcast_if_small(stored(repeated_fingerprints(prints), "repeated-prints"), BROADCAST_PRINTS)
    return rows.join(repeated, "fingerprint", "left_semi"), rows.join(repeated, "fingerprint", "left_anti")


def copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal when they agree byte for byte after each run of ASCII white space has
    become one space; null counts as empty. The row with the smallest id of a group stays
    (null ids come last). Rows that repeat an id each count in ``group_size``, and all those
    with the smallest id are marked kept; ``without_copies`` keeps one. Other columns are
    ignored. An empty table gives an empty result.
    """
    docs = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    text = normalised(F.col("text"))
    digest = F.unhex(F.sha2(F.col("text"), 256)).alias("digest")
    prints = stored(
        docs.select("doc_id", text.alias("text")).select("doc_id", F.xxhash64("text").alias("fingerprint"), digest),
        "text-prints",
    )
    groups = (
        _split_off_repeated(docs, "text", prints)[0]
        .groupBy("fingerprint", "text")
        .agg(F.min("row.doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .where("group_size > 1")
        .select("fingerprint", digest, "keep_id", "group_size")
    )
    alone = F.col("group_size").isNull()
    return join_hot_split(prints, groups, ["fingerprint", "digest"], "left").select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (alone | F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def without_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns unchanged.

    Equality and the row that stays are those of ``copies``; of rows that also repeat the
    smallest id, the one whose columns hash lowest stays.
    """
    prints = stored(docs.select(F.xxhash64(normalised(F.col(text_column))).alias("fingerprint")), "text-prints")
    repeated, alone = _split_off_repeated(docs, text_column, prints)
    row_id = F.col("row")[id_column]
    first = F.min_by("row", F.struct(row_id.isNull(), row_id, F.xxhash64("row"))).alias("row")
    return alone.select("row.*").unionByName(repeated.groupBy("fingerprint", "text").agg(first).select("row.*"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which document with an equal text stays in its place."""
    return copies(read_table(spark, folder, "documents"))
