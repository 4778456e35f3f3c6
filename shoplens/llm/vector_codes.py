"""Short codes for vectors: each part of a vector is replaced by its nearest entry in a learned codebook.

Vectors are grouped into blocks of bounded size. For each part of a block's vectors, a tree of
balls is built once from the middle outwards: anchor points share out the rest among them, pairs
of anchors are merged upwards, large anchors are divided again. Each ball keeps the sum and the
number of its points. In every round of learning the codebooks go down the trees. A ball passes on
only those entries that can be nearest to one of its points, and where one entry is left, the sum
counts for it without a look at the points. Results are those of comparing every part with every entry.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from io import BytesIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.batches import give_back_memory
from shoplens.llm.storage import stored
from shoplens.operators.joins import join_hot_split
from shoplens.sources.tables import read_table

#: Vectors whose parts share a tree.
BLOCK_ROWS = 4096
#: Balls of up to so many points are not divided.
LEAF = 64
#: Largest scaled component; sums of squares stay exact below it.
LIMIT = 1 << 22


def _distances(points: np.ndarray, to: np.ndarray) -> np.ndarray:
    """Squared distances between the rows of two tables; exact for whole numbers up to ``LIMIT``."""
    return np.maximum((points * points).sum(1)[:, None] - 2 * (points @ to.T) + (to * to).sum(1), 0)


def anchors(points: np.ndarray, count: int) -> np.ndarray:
    """The anchor that owns each point: the nearest of up to ``count`` points, each chosen as the furthest from its owner."""
    chosen, owner = [0], np.zeros(len(points), np.int64)
    far = np.sqrt(_distances(points, points[:1])[:, 0])
    while len(chosen) < count and far.max() > 0:
        new = int(far.argmax())
        apart = np.sqrt(_distances(points[chosen], points[new : new + 1])[:, 0])
        # Points nearer to their owner than half the way to the new anchor can't be nearer to that one.
        maybe = np.flatnonzero(far >= apart[owner] / 2)
        there = np.sqrt(_distances(points[maybe], points[new : new + 1])[:, 0])
        won = there < far[maybe]
        owner[maybe[won]], far[maybe[won]] = len(chosen), there[won]
        owner[new], far[new] = len(chosen), 0
        chosen.append(new)
    return owner


def _merged(centres: np.ndarray, radii: np.ndarray) -> Iterator[tuple[int, int]]:
    """Pairs of balls to merge, the smallest common ball first; the merged ball takes the first one's place."""
    centres, radii = centres.copy(), radii.copy()
    size = np.sqrt(_distances(centres, centres)) + radii[:, None] + radii
    np.fill_diagonal(size, np.inf)
    for _ in range(len(radii) - 1):
        a, b = sorted(divmod(int(size.argmin()), len(radii)))
        yield a, b
        centres[a], radii[a] = (centres[a] + centres[b]) / 2, size[a, b] / 2
        size[b], size[:, b] = np.inf, np.inf
        alive = np.isfinite(size[a])
        size[a, alive] = np.sqrt(_distances(centres[a : a + 1], centres[alive])[0]) + radii[a] + radii[alive]
        size[alive, a] = size[a, alive]


@dataclass
class Tree:
    """Balls over ``points``; ball i holds ``points[span[i, 0]:span[i, 1]]`` and the balls ``below[i]`` (-1: none)."""

    points: np.ndarray
    order: np.ndarray
    span: np.ndarray
    below: np.ndarray
    sums: np.ndarray
    radius: np.ndarray

    @classmethod
    def of(cls, points: np.ndarray) -> Tree:
        order: list[np.ndarray] = []
        span: list[tuple[int, int]] = []
        below: list[tuple[int, int]] = []

        def laid(ball: tuple | np.ndarray, at: int) -> int:
            """Write down a ball whose points begin at ``at``; a ball is a pair of balls or an array of points."""
            me = len(span)
            span.append((at, at))
            below.append((-1, -1))
            if isinstance(ball, tuple):
                left = laid(ball[0], at)
                right = laid(ball[1], span[left][1])
                below[me], end = (left, right), span[right][1]
            else:
                order.append(ball)
                end = at + len(ball)
            span[me] = (at, end)
            return me

        def divided(rows: np.ndarray) -> tuple | np.ndarray:
            if len(rows) <= LEAF:
                return rows
            own = points[rows]
            owner = anchors(own, int(len(rows) ** 0.5))
            parts = [np.flatnonzero(owner == k) for k in range(owner.max() + 1)]
            if len(parts) == 1:
                return rows
            centres = np.array([own[p].mean(0) for p in parts])
            radii = np.array([np.sqrt(_distances(own[p], c[None]).max()) for p, c in zip(parts, centres)])
            balls: list = [divided(rows[p]) for p in parts]
            for a, b in _merged(centres, radii):
                balls[a] = (balls[a], balls[b])
            return balls[0]

        laid(divided(np.arange(len(points))), 0)
        at = np.concatenate(order)
        there, bounds = points[at], np.array(span)
        total = np.concatenate([np.zeros((1, points.shape[1])), np.cumsum(there, axis=0)])
        sums = total[bounds[:, 1]] - total[bounds[:, 0]]
        centres = sums / (bounds[:, 1] - bounds[:, 0])[:, None]
        radius = np.array([np.sqrt(_distances(there[a:b], c[None]).max()) for (a, b), c in zip(span, centres)])
        return cls(there, at, bounds, np.array(below), sums, radius)

    def packed(self) -> bytes:
        file = BytesIO()
        np.savez(file, **vars(self))
        return file.getvalue()

    @classmethod
    def unpacked(cls, data: bytes) -> Tree:
        with np.load(BytesIO(data)) as file:
            return cls(**file)

    def owners(self, entries: np.ndarray) -> Iterator[tuple[int, int, int, np.ndarray]]:
        """``(ball, start, end, entry)``: where points lie and their nearest entries, one for the whole ball or one each.

        Of entries equally near, the first counts.
        """
        todo = [(0, np.arange(len(entries)))]
        while todo:
            ball, may = todo.pop()
            a, b = self.span[ball]
            away = np.sqrt(_distances(self.sums[ball : ball + 1] / (b - a), entries[may])[0])
            may = may[away <= away.min() * (1 + 1e-9) + 2 * self.radius[ball] + 1e-3]
            if len(may) == 1:
                yield ball, a, b, may
            elif self.below[ball, 0] < 0:
                yield -1, a, b, may[_distances(self.points[a:b], entries[may]).argmin(1)]
            else:
                todo += [(child, may) for child in self.below[ball]]


def _blocks(rows: DataFrame, parts: int, scale: int) -> DataFrame:
    """One row per block of vectors: their ids and labels, and a packed tree for each part."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                block = batch.slice(start, BLOCK_ROWS)
                lists = {c: pa.ListArray.from_arrays(pa.array([0, len(block)], pa.int32()), block[c]) for c in ("id", "label")}
                values = _whole(np.asarray(block["vector"].flatten()).reshape(len(block), -1), scale)
                trees = [Tree.of(part).packed() for part in np.split(values, parts, axis=1)]
                yield pa.RecordBatch.from_pydict({**lists, "trees": pa.array([trees], pa.list_(pa.binary()))})
            give_back_memory()

    kinds = {c: rows.schema[c].dataType.simpleString() for c in ("id", "label")}
    return rows.mapInArrow(work, f"id array<{kinds['id']}>, label array<{kinds['label']}>, trees array<binary>")


def _whole(values: np.ndarray, scale: int) -> np.ndarray:
    return np.clip(np.floor(values.astype(np.float64) * scale), -LIMIT, LIMIT)


def _learned(blocks: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks whose entries are the rounded-down means of the parts nearest to them; unused entries stay."""
    count, size, width = books.shape

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, used = np.zeros(books.shape, np.int64), np.zeros((count, size), np.int64)
        for batch in batches:
            for trees in batch["trees"]:
                for k, data in enumerate(trees):
                    tree = Tree.unpacked(data.as_py())
                    for ball, a, b, entry in tree.owners(books[k]):
                        if ball >= 0:
                            sums[k, entry[0]] += tree.sums[ball].astype(np.int64)
                            used[k, entry[0]] += b - a
                        else:
                            np.add.at(sums[k], entry, tree.points[a:b].astype(np.int64))
                            used[k] += np.bincount(entry, minlength=size)
        part, entry = np.nonzero(used)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (part, entry, used[part, entry], *sums[part, entry].T)], names)

    names = ["part", "entry", "n", *(f"sum_{i}" for i in range(width))]
    found = blocks.select("trees").mapInArrow(work, ", ".join(f"{n} long" for n in names))
    new = books.copy()
    for row in found.groupBy("part", "entry").agg(*(F.sum(n).alias(n) for n in names[2:])).collect():
        new[row.part, row.entry] = [s // row.n for s in row[3:]]
    return new


def _coded(blocks: DataFrame, books: np.ndarray) -> DataFrame:
    """``id``, ``label``, ``code`` and ``error`` of every vector."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, labels = (batch[c].slice(row, 1).flatten() for c in ("id", "label"))
                codes, error = np.empty((len(ids), len(books)), np.uint8), np.zeros(len(ids), np.int64)
                for k, data in enumerate(batch["trees"][row]):
                    tree = Tree.unpacked(data.as_py())
                    for _, a, b, entry in tree.owners(books[k]):
                        codes[tree.order[a:b], k] = entry
                        error[tree.order[a:b]] += ((tree.points[a:b] - books[k][entry]) ** 2).sum(1).astype(np.int64)
                texts = pa.array([c.tobytes().hex() for c in codes], pa.string())
                yield pa.RecordBatch.from_arrays([ids, labels, texts, pa.array(error)], ["id", "label", "code", "error"])

    kinds = {c: blocks.schema[c].dataType.elementType.simpleString() for c in ("id", "label")}
    return blocks.mapInArrow(work, f"id {kinds['id']}, label {kinds['label']}, code string, error long")


def vector_codes(
    vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024,
    id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label",
) -> DataFrame:
    """One row per usable vector: ``vec_id``, ``code`` (two hexadecimal digits a part), ``error``, ``label_error``, ``codebooks_sha256``.

    Components count as whole numbers, rounded down after multiplying by ``scale`` and limited to
    +-2^22. A codebook starts with the parts of the ``entries`` (up to 256) smallest ids and is
    learned in ``rounds``. ``error`` is the squared distance between a vector and what its code
    stands for; ``label_error`` adds it up over all vectors of the same label, nulls together.

    Vectors that are null or empty, hold null, infinite or undefined components, or differ in
    length from that of the smallest id are left out. Repeated rows each count and are each
    returned; null ids come last. Other columns are ignored; an empty table gives an empty result.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code holds one byte a part: choose 1 to 256 entries")
    rows = vectors.select(
        F.col(id_column).alias("id"), F.col(vector_column).alias("vector"), F.col(label_column).alias("label")
    ).where("size(vector) > 0 AND forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))")
    first = [r.vector for r in rows.orderBy(F.asc_nulls_last("id"), "vector").select("vector").limit(entries).collect()]
    length = len(first[0]) if first else parts
    if length % parts:
        raise ValueError(f"{length} components can't be divided into {parts} equal parts")
    start = _whole(np.array([v for v in first if len(v) == length], np.float64).reshape(-1, length), scale)
    books = np.stack(np.split(start, parts, axis=1))
    blocks = stored(_blocks(rows.where(F.size("vector") == length), parts, scale), "vector-blocks")
    for _ in range(rounds if first else 0):
        books = _learned(blocks, books)
    coded = stored(_coded(blocks, books), "vector-codes").withColumn("same", F.to_json(F.struct("label")))
    errors = coded.groupBy("same").agg(F.sum("error").alias("label_error"))
    name = sha256(",".join(str(int(x)) for x in books.ravel()).encode()).hexdigest()
    return join_hot_split(coded, errors, ["same"], "left").select(
        F.col("id").alias("vec_id"), "code", "error", "label_error", F.lit(name).alias("codebooks_sha256")
    )


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable embedding as four bytes, with what is lost by it."""
    return vector_codes(read_table(spark, folder, "embeddings"))
