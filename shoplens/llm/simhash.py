"""Near-duplicate documents: SimHash fingerprints joined by the generalised pigeonhole principle.

Fingerprints within ``d`` bits of each other are found through parts of their bits. When
part i may differ in t_i bits and the t_i add up to d - parts + 1, two fingerprints within d
bits agree to within t_i in at least one part. Correlated bits share a part, which leaves the
other parts more selective, and the t_i are chosen by dynamic programming on the number of
candidates that the counted part values predict. Candidates are then compared in full.

A part value shared by very many fingerprints isn't compared pair by pair: its fingerprints
are linked through every fingerprint half the distance away, which finds the same groups with
a fixed number of rows for each fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shoplens.llm.batches import slices
from shoplens.llm.components import components
from shoplens.llm.storage import stored
from shoplens.operators.joins import broadcast_if_small, join_hot_split
from shoplens.sources.tables import read_table

BITS = 64
SEED = 42
#: Fingerprints with the same part value that are compared pair by pair.
PAIRED = 64
#: Ids and keys of dropped rows that may be sent to every task; beyond, texts are shuffled.
BROADCAST_COPIES = 4_000_000
_STEP = 1 << 16


def text_fingerprint(text: bytes, words: int = 3) -> int:
    """SimHash of a UTF-8 text: a bit is 1 if it is set in over half of the shingles' hashes.

    ASCII letters count in lower case, words are cut at ASCII white space, a shingle is
    ``words`` words joined by spaces (a shorter text is one shingle), repeats included.
    A text without words has fingerprint 0.
    """
    cut = text.lower().split()
    total, ones = max(len(cut) - words + 1, min(len(cut), 1)), np.zeros(BITS, np.int64)
    for a in range(0, total, _STEP):
        part = cut[a : a + _STEP + words - 1]
        shingles = map(b" ".join, zip(*(part[k:] for k in range(words)))) if len(cut) >= words else [b" ".join(cut)]
        hashes = np.array([xxh64_intdigest(s, SEED) for s in shingles], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0]) if total else 0


def fingerprints(docs: DataFrame, words: int, id_column: str, text_column: str) -> DataFrame:
    """``doc_id`` and the fingerprint of each whole text, as a signed 64-bit number."""
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("binary").alias("text"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = np.array([text_fingerprint(t.as_py() or b"", words) for t in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return rows.mapInArrow(hashed, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def bit_correlation(prints: DataFrame) -> np.ndarray:
    """Correlation of every two bits over all rows of ``prints``."""

    def together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS, BITS + 1))
        for batch in batches:
            values = np.ascontiguousarray(batch["fingerprint"].to_numpy(zero_copy_only=False)).view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(values, axis=1, bitorder="little").astype(np.float32)
            total[:, :BITS] += bits.T @ bits
            total[:, BITS] += len(bits)
        yield pa.RecordBatch.from_arrays([pa.array(range(BITS)), *map(pa.array, total.T)], ["bit", *names])

    names = [f"with_{k}" for k in range(BITS)] + ["n"]
    sums = prints.select("fingerprint").mapInArrow(together, "bit long, " + ", ".join(f"{n} double" for n in names))
    rows = sums.groupBy("bit").agg(*(F.sum(n).alias(n) for n in names)).orderBy("bit").collect()
    both = np.array([r[1:] for r in rows]) if rows else np.ones((BITS, BITS + 1))
    both, n = both[:, :BITS], max(both[0, BITS], 1)
    mean = np.diag(both) / n
    spread = np.sqrt(np.maximum(mean * (1 - mean), 1e-9))
    return (both / n - np.outer(mean, mean)) / np.outer(spread, spread)


def group_bits(correlation: np.ndarray, parts: int) -> list[int]:
    """Masks of ``parts`` disjoint parts of all bits, as equal in size as can be, correlated bits together."""
    left, masks = set(range(BITS)), []
    near = np.abs(correlation)
    for k in range(parts, 0, -1):
        group = [max(left, key=lambda b: near[b, list(left)].sum())]
        left.remove(group[0])
        while len(group) < (len(left) + len(group)) // k:
            group.append(max(left, key=lambda b: near[b, group].sum()))
            left.remove(group[-1])
        masks.append(sum(1 << b for b in group))
    return masks


def allot(costs: list[list[float]], total: int) -> tuple[float, list[int]]:
    """Cheapest thresholds, one for each part, that add up to ``total``.

    ``costs[i][t]`` is the cost of threshold t in part i; threshold -1 leaves a part out, for nothing.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for part in costs:
        new: dict[int, tuple[float, list[int]]] = {}
        for spent, (cost, chosen) in best.items():
            for t, more in enumerate([0.0, *part], start=-1):
                if spent + t not in new or cost + more < new[spent + t][0]:
                    new[spent + t] = (cost + more, [*chosen, t])
        best = new
    return best[total]


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _flips(mask: int, distance: int) -> list[int]:
    """Every way to flip up to ``distance`` bits of ``mask``."""
    bits = [1 << b for b in range(BITS) if mask >> b & 1]
    return [_signed(sum(c)) for k in range(distance + 1) for c in combinations(bits, k)]


def _part_values(prints: DataFrame, masks: list[int], distances: list[int]) -> DataFrame:
    """``part``, ``value``, ``fingerprint``: each part's value, and those up to its distance away."""
    probes = F.array(*(
        F.struct(F.lit(k).alias("part"), F.lit(_signed(m)).alias("mask"), F.array(*map(F.lit, _flips(m, t))).alias("flips"))
        for k, (m, t) in enumerate(zip(masks, distances)) if t >= 0
    ))
    each = prints.select("fingerprint", F.explode(probes).alias("p")).select("fingerprint", "p.part", "p.mask", F.explode("p.flips").alias("flip"))
    return each.select("part", F.expr("(fingerprint ^ flip) & mask").alias("value"), "fingerprint")


def plan_parts(prints: DataFrame, distance: int) -> tuple[list[int], list[int]]:
    """Bit masks of the parts and the threshold of each, cheapest by the counted part values."""
    correlation = bit_correlation(prints)
    plans = [group_bits(correlation, parts) for parts in range(1, distance + 2)]
    masks = [m for plan in plans for m in plan]
    sizes = _part_values(prints, masks, [0] * len(masks)).groupBy("part", "value").count()
    met = {r.part: (r.met, r.n) for r in sizes.groupBy("part").agg(
        F.sum(F.expr("double(count) * least(count, 64)")).alias("met"), F.sum("count").alias("n")).collect()}
    best, k = None, 0
    for plan in plans:
        costs = []
        for mask in plan:
            (pairs, n), k, width = met.get(k, (0.0, 0)), k + 1, mask.bit_count()
            ways = np.cumsum([comb(width, t) for t in range(distance + 1)])
            costs.append([float(w * (n + pairs)) for w in ways])
        cost, chosen = allot(costs, distance - len(plan) + 1)
        if best is None or cost < best[0]:
            best = (cost, plan, chosen)
    return best[1], best[2]


def near_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``(a, b)`` between different fingerprints that join all those within ``distance`` bits.

    Every link is between fingerprints within the distance, and any two within it are
    connected by links. ``prints`` holds each fingerprint once; ``distance`` is even.
    """
    masks, thresholds = plan_parts(prints, distance)
    held = _part_values(prints, masks, [min(t, 0) for t in thresholds])
    probes = _part_values(prints, masks, thresholds)
    crowded = stored(held.groupBy("part", "value").count().where(F.col("count") > PAIRED).select("part", "value"), "crowded")
    few = held.join(crowded, ["part", "value"], "left_anti")
    a, b = probes.alias("a"), few.alias("b")
    near = F.expr(f"a.fingerprint < b.fingerprint AND bit_count(a.fingerprint ^ b.fingerprint) <= {distance}")
    if max(thresholds) > 0:  # a value is probed from one side only where it is some bits away
        near = F.expr(f"a.fingerprint <> b.fingerprint AND bit_count(a.fingerprint ^ b.fingerprint) <= {distance}")
    pairs = a.join(b, (F.col("a.part") == F.col("b.part")) & (F.col("a.value") == F.col("b.value")) & near).select(
        F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b")
    )
    many = probes.join(crowded, ["part", "value"], "left_semi").select("fingerprint").distinct()
    middle = F.explode(F.array(*map(F.lit, _flips((1 << BITS) - 1, distance // 2)))).alias("flip")
    around = many.select("fingerprint", middle).select("fingerprint", F.expr("fingerprint ^ flip").alias("middle"))
    lowest = around.groupBy("middle").agg(F.min("fingerprint").alias("low"), F.count("*").alias("n")).where("n > 1").drop("n")
    through = around.join(lowest, "middle").where("fingerprint <> low").select(F.col("fingerprint").alias("a"), F.col("low").alias("b"))
    return pairs.unionByName(through)


def _lowest_of_group(each: DataFrame, distance: int) -> DataFrame:
    """``each`` with ``lowest``, the smallest ``doc_id`` that links reach from its fingerprint.

    Groups are named once for each different fingerprint; rows of a very frequent one are then dealt out to several tasks.
    """
    if distance % 2:
        raise ValueError("distance must be even")
    different = stored(each.groupBy("fingerprint").agg(F.min("doc_id").alias("own")), "distinct-fingerprints")
    roots = components(near_links(different.select("fingerprint"), distance)).withColumnRenamed("node", "fingerprint")
    rooted = different.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    rooted = stored(rooted, "fingerprint-roots")
    named = join_hot_split(rooted, rooted.groupBy("root").agg(F.min("own").alias("lowest")), ["root"], "inner")
    return join_hot_split(each, named.select("fingerprint", "lowest"), ["fingerprint"], "inner")


def near_copies(
    docs: DataFrame, words: int = 3, distance: int = 2, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per input row: ``doc_id``, ``fingerprint`` (16 hexadecimal digits), ``component_id``.

    Documents whose fingerprints differ in at most ``distance`` (even) bits are linked; a
    component is everything links reach, named by its smallest id. Null and empty texts have
    fingerprint 0 and link like any other; null ids are passed over when a component is named.
    Repeated rows are each returned. Other columns are ignored; an empty table gives an empty result.
    """
    each = _lowest_of_group(stored(fingerprints(docs, words, id_column, text_column), "fingerprints"), distance)
    return each.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("lowest").alias("component_id"))


def without_near_copies(
    docs: DataFrame, words: int = 3, distance: int = 2, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``docs`` with one row of each group of ``near_copies``, that of the smallest id, all columns unchanged.

    Null ids come last. Rows that repeat both id and text stay or go together, so exact copies
    are best dropped before.
    """
    row_id, key = F.col(id_column), F.xxhash64(F.col(id_column), F.col(text_column))
    keyed = docs.select(F.struct(row_id.isNull().alias("last"), row_id.alias("id"), key.alias("key")).alias("id"), F.col(text_column).alias("text"))
    each = _lowest_of_group(stored(fingerprints(keyed, words, "id", "text"), "fingerprints"), distance)
    copies = stored(each.where("doc_id <> lowest").select(F.col("doc_id.id").alias("copy"), F.col("doc_id.key").alias("copy_key")), "near-copies")
    rows = docs.select(F.struct("*").alias("row"), row_id.alias("id"), key.alias("key"))
    same = (F.col("key") == F.col("copy_key")) & F.col("id").eqNullSafe(F.col("copy"))
    return rows.join(broadcast_if_small(copies, BROADCAST_COPIES), same, "left_anti").select("row.*")


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint and the group of near copies that it belongs to."""
    return near_copies(read_table(spark, folder, "documents"))
