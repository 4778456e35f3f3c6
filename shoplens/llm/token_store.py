"""Token ids on disk, compressed by a pair grammar that any document can be read from.

Documents are stored in order of their ids, in shards of blocks, one Parquet row per block.
In each block the most frequent pairs of neighbouring ids become new symbols, and pairs of
those again, until no pair is frequent. A block keeps the rules, the length that each rule expands to,
and where each document's symbols begin; pairs never cross documents, so one document is read
by expanding its own symbols.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.batches import binary_slices, slices
from shoplens.llm.tokens import encode_texts, tokenizer_file, word_ids
from shoplens.session import run_dir
from shoplens.sources.tables import read_table

#: Bytes of text that a block is made from; a longer text has a block of its own.
BLOCK_TEXT = 8 << 20
#: How often a pair must occur in a block to be replaced, and how many different pairs are replaced at a time.
LEAST_COUNT, ROUND_PAIRS = 8, 1 << 14
_TABLE_BITS = 18


def _slot(pairs: np.ndarray) -> np.ndarray:
    return (pairs * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _TABLE_BITS)


def compress(ids: np.ndarray, ends: np.ndarray, least: int = LEAST_COUNT) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(symbols, symbol_ends, rules)`` of documents ``ids[ends[i]:ends[i + 1]]``.

    Rule k makes symbol ``first + k`` from the two symbols in row k, where ``first`` is one more
    than the largest id. Of overlapping pairs the left one is taken. No pair is left that occurs
    ``least`` (2 or more) times within documents.
    """
    symbols, ends = ids.astype(np.uint64), ends.astype(np.int64)
    rules, new = [], int(symbols.max()) + 1 if len(symbols) else 0
    last, waiting = 0, np.zeros(1 << _TABLE_BITS, bool)
    while len(symbols) > 1:
        pairs = symbols[:-1] << np.uint64(32) | symbols[1:]
        inner = ends[(ends > 0) & (ends < len(symbols))]
        pairs[inner - 1] = np.uint64(2**64 - 1)  # the last symbol of a document and the first of the next
        # Only pairs with a symbol of the last round, and those that had to wait, can be frequent now.
        slots = _slot(pairs)
        ordered = np.sort(pairs[(symbols[:-1] >= last) | (symbols[1:] >= last) | waiting[slots]])
        if not len(ordered):
            break
        first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
        counts, found = np.diff(np.append(first, len(ordered))), ordered[first]
        often = np.flatnonzero((counts >= least) & (found != np.uint64(2**64 - 1)))
        frequent = found[often[np.argsort(-counts[often], kind="stable")]]
        often = frequent[:ROUND_PAIRS]
        table = np.full(1 << _TABLE_BITS, -1, np.int64)
        table[_slot(often)[::-1]] = np.arange(len(often))[::-1]  # of pairs in one slot, the most frequent
        often = often[table[table >= 0]]
        if not len(often):
            break
        table[_slot(often)] = np.arange(len(often))
        waiting[:] = False
        waiting[_slot(frequent[~np.isin(frequent, often)])] = True
        rule, last = table[slots], new
        at = np.flatnonzero((rule >= 0) & (often[rule] == pairs))
        run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, np.arange(len(at)), 0))
        at = at[(np.arange(len(at)) - run) % 2 == 0]
        symbols[at] = (rule[at] + new).astype(np.uint64)
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        symbols, ends = symbols[keep], np.concatenate([[0], np.cumsum(keep)])[ends]
        rules.append(np.column_stack([often >> np.uint64(32), often & np.uint64(0xFFFFFFFF)]))
        new += len(often)
    return symbols.astype("<u4"), ends, np.concatenate(rules).astype("<u4") if rules else np.empty((0, 2), "<u4")


def expand_rules(rules: np.ndarray, first: int) -> tuple[np.ndarray, np.ndarray]:
    """``(ids, lengths)``: what each rule's symbol stands for, all in a row, and how many ids that is."""
    symbols, owner = rules.ravel().astype(np.int64), np.repeat(np.arange(len(rules)), 2)
    while (inner := symbols >= first).any():
        size = 1 + inner
        starts = np.cumsum(size) - size
        out = np.repeat(symbols, size)
        out[starts[inner]], out[starts[inner] + 1] = rules[symbols[inner] - first].T
        symbols, owner = out, np.repeat(owner, size)
    return symbols.astype("<u4"), np.bincount(owner, minlength=len(rules)).astype("<u4")


def expand(symbols: np.ndarray, rules: np.ndarray, lengths: np.ndarray, first: int) -> np.ndarray:
    """The ids that ``symbols`` stand for; ``rules`` and ``lengths`` are those of ``expand_rules``."""
    single = np.arange(first, dtype="<u4")
    table = np.concatenate([single, rules])
    sizes = np.concatenate([np.ones(first, np.int64), lengths])
    begins = np.cumsum(sizes) - sizes
    size = sizes[symbols]
    place = np.arange(int(size.sum())) - np.repeat(np.cumsum(size) - size, size)
    return table[np.repeat(begins[symbols], size) + place]


def write_tokens(
    docs: DataFrame, path: str, tokenizer: str, end_id: int, id_column: str = "doc_id", text_column: str = "text"
) -> None:
    """Encode every whole text, add ``end_id``, and store the ids at ``path`` in ascending order of document id.

    Null and empty texts are the end id alone; rows with a null id come first, and rows that
    repeat an id follow each other in order of text. Other columns aren't stored.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, shard, before = word_ids(tokenizer), TaskContext.get().partitionId(), 0
        for batch in slices(batches, "text", BLOCK_TEXT):
            ids, at = encode_texts(words, batch["text"])
            ids, ends = np.insert(ids, at[1:], end_id), at + np.arange(len(at))
            symbols, symbol_ends, rules = compress(ids, ends)
            first = int(ids.max()) + 1
            numbers = [pa.array([x], pa.int64()) for x in (shard, before, len(ids), first)]
            lists = [pa.ListArray.from_arrays([0, len(x)], x) for x in (batch["doc_id"], pa.array(ends), pa.array(symbol_ends))]
            data = [pa.array([x.tobytes()]) for x in (symbols, rules, expand_rules(rules, first)[1])]
            yield pa.RecordBatch.from_arrays([*numbers, *lists, *data], names)
            before += len(ids)

    id_type = rows.schema["doc_id"].dataType.simpleString()
    names = ["shard", "before", "n_ids", "first_rule", "doc_ids", "ends", "symbol_ends", "symbols", "rules", "rule_lengths"]
    ordered.mapInArrow(
        blocks,
        f"shard long, before long, n_ids long, first_rule long, doc_ids array<{id_type}>, ends array<long>, "
        "symbol_ends array<long>, symbols binary, rules binary, rule_lengths binary",
    ).write.option("compression", "zstd").parquet(path)


def block_ids(block: dict, number: int | None = None) -> np.ndarray:
    """The ids of document ``number`` of a stored block, or of all its documents in a row."""
    symbols, rules = np.frombuffer(block["symbols"], "<u4"), np.frombuffer(block["rules"], "<u4").reshape(-1, 2)
    if number is not None:
        symbols = symbols[block["symbol_ends"][number] : block["symbol_ends"][number + 1]]
    first = block["first_rule"]
    return expand(symbols, expand_rules(rules, first)[0], np.frombuffer(block["rule_lengths"], "<u4"), first)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` of each stored document."""
    store = spark.read.parquet(path)
    shards = store.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    starts = shards.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("shard_start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                block = {n: batch[n][k].as_py() for n in batch.schema.names if n not in ("doc_ids", "ends")}
                ends = np.asarray(batch["ends"][k].values)
                columns = [pa.array(np.full(len(ends) - 1, block["shard"])), batch["doc_ids"][k].values, pa.array(ends[:-1] + block["before"])]
                columns += [pa.array(np.diff(ends)), binary_slices(block_ids(block), ends)]
                yield pa.RecordBatch.from_arrays(columns, ["shard", "doc_id", "at", "n_tokens", "ids"])

    id_type = store.schema["doc_ids"].dataType.elementType.simpleString()
    docs = store.mapInArrow(read, f"shard long, doc_id {id_type}, at long, n_tokens long, ids binary")
    # One row for each task that wrote the store.
    return docs.join(F.broadcast(starts), "shard").select("doc_id", (F.col("shard_start") + F.col("at")).alias("start"), "n_tokens", "ids")


def stored_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' ids to a token store, read it back, and describe each document's ids in it."""
    path = run_dir(spark, "token-store")
    write_tokens(read_table(spark, folder, "documents"), path, tokenizer_file(), end_id=1)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
