"""Near-duplicate vectors, found by descending a graph of nearest neighbours.

1. **Balls.** Vectors so close to a centre that all of them must be linked are put into one ball,
   which from then on counts as one vector. This is repeated with the balls until hardly any merge,
   so a large group of copies shrinks by a block's size each time and its pairs are never listed.
2. **Neighbours.** Balls are put in the order of random projections, and each finds its nearest
   ones among those around it. Then the lists are refined: neighbours of the same ball are compared
   with each other and enter each other's lists. A list full of links grows instead of dropping any.
3. **Audit.** Some balls are compared with all others. Refining goes on with longer lists until
   the graph holds nearly all links that this shows.
4. **Links.** Two balls are wholly linked, or not at all, where distance and radii say so;
   else their vectors are compared in blocks.

Only step 2 works with rounded vectors; what it finds is measured again in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.components import components
from shoplens.llm.storage import stored
from shoplens.operators.joins import join_hot_split
from shoplens.sources.tables import read_table

#: Vectors or balls compared with each other at once.
BLOCK_ROWS = 1024
#: Neighbours in a list to begin with.
NEIGHBOURS = 6
#: Balls compared with all others to measure how many links the graph holds, and the share it must hold.
AUDITED, RECALL = 1000, 0.99
#: Orders of random projections, and the bits of each.
ORDERS, BITS = 4, 24
#: What rounding may change in an angle (radians), and in the cosine of rounded vectors.
SLACK, ROUGH = 1e-6, 0.02

BALL = "ball long, same string, vector {0}, places array<long>, code binary, radius double, n long, low {1}"


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows of length 1, in double precision."""
    wide = vectors.astype(np.float64)
    wide = wide / np.abs(wide).max(1, keepdims=True)
    return wide / np.sqrt((wide * wide).sum(1, keepdims=True))


def angles(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(a @ b.T, -1, 1))


def covered(apart: np.ndarray, radius: np.ndarray, reach: float) -> np.ndarray:
    """For each ball the one that takes it in, by angles between all: itself, or one whose ``reach`` it doesn't leave."""
    inside = apart + radius <= reach
    np.fill_diagonal(inside, True)
    size, owner = inside.sum(1), np.full(len(radius), -1)
    for i in np.argsort(-size, kind="stable")[: int((size > 1).sum())]:
        if owner[i] < 0:
            owner[inside[i] & (owner < 0)] = i
    return np.where(owner < 0, np.arange(len(owner)), owner)


def _rows(column: pa.Array) -> np.ndarray:
    """Lists or binary values of equal length as a table."""
    if pa.types.is_binary(column.type):
        return np.frombuffer(b"".join(column.to_pylist()), np.int8).reshape(len(column), -1).astype(np.float32)
    return np.asarray(column.flatten()).reshape(len(column), -1)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows in order, cut where ``same`` changes and after ``BLOCK_ROWS``."""
    for batch in batches:
        same = np.asarray(batch["same"].dictionary_encode().indices)
        cuts = [0, *(np.flatnonzero(np.diff(same)) + 1), batch.num_rows] if batch.num_rows else []
        for a, b in zip(cuts, cuts[1:]):
            for start in range(a, b, BLOCK_ROWS):
                yield batch.slice(start, min(BLOCK_ROWS, b - start))


def _described(columns: dict[str, pa.Array], kind: pa.DataType) -> pa.RecordBatch:
    """Balls with their place in each order of projections and their rounded vectors."""
    vectors = columns.pop("vector")
    units = unit(vectors)
    codes = np.rint(units * 127).astype(np.int8)
    width, places = vectors.shape[1], []
    for seed in range(ORDERS):
        signs = units @ np.random.default_rng(seed).normal(size=(width, BITS)) > 0
        places.append(signs @ (1 << np.arange(BITS)[::-1]))
    table = {
        **columns, "vector": pa.ListArray.from_arrays(np.arange(len(vectors) + 1, dtype=np.int32) * width, pa.array(vectors.ravel(), kind)),
        "places": pa.array(list(np.stack(places, axis=1)), pa.list_(pa.int64())), "code": pa.array([c.tobytes() for c in codes], pa.binary()),
    }
    return pa.RecordBatch.from_pydict(table).select([c.split()[0] for c in BALL.split(", ")])


def _ordered(balls: DataFrame, order: int) -> DataFrame:
    """Balls whose neighbours in partitions are likely to be near, each ``same`` by itself; equal places are spread."""
    by = [F.col("same"), F.element_at("places", order % ORDERS + 1), F.xxhash64("ball")]
    return balls.repartitionByRange(*by).sortWithinPartitions(*by)


def _single_balls(rows: DataFrame, columns: str) -> DataFrame:
    """Each usable vector as a ball."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _runs(batches):
            names = ("ball", "same", "low")
            more = {"radius": pa.array(np.zeros(len(batch))), "n": pa.array(np.ones(len(batch), np.int64))}
            yield _described({**{c: batch[c] for c in names}, **more, "vector": _rows(batch["vector"])}, batch["vector"].type.value_type)

    return rows.sortWithinPartitions("same").mapInArrow(work, columns)


def _merged_balls(balls: DataFrame, order: int, reach: float, columns: str) -> DataFrame:
    """Every ball with ``parent``, the one that took it in or itself; parents are described anew, other balls by name only."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _runs(batches):
            vectors, radius = _rows(batch["vector"]), np.asarray(batch["radius"])
            units, n, names = unit(vectors), np.asarray(batch["n"]), np.asarray(batch["ball"])
            owner = covered(angles(units, units), radius, reach)
            new, radii = vectors.copy(), radius.copy()
            for i in np.flatnonzero(np.bincount(owner, minlength=len(owner)) > 1):
                inside = np.flatnonzero(owner == i)
                for centre in ((units[inside] * n[inside, None]).sum(0).astype(vectors.dtype), vectors[i]):
                    new[i], radii[i] = centre, (angles(units[inside], unit(centre[None]))[:, 0] + radius[inside]).max() + SLACK / 100
                    if radii[i] <= reach:
                        break
            sums = pa.table({"at": owner, "n": batch["n"], "low": batch["low"]}).group_by("at").aggregate([("n", "sum"), ("low", "min"), ("at", "count")])
            sums = sums.sort_by("at").combine_chunks()
            left = np.asarray(sums["at"])
            described = _described({
                "ball": pa.array(names[left]), "same": batch["same"].take(pa.array(left)), "radius": pa.array(radii[left]),
                "n": sums["n_sum"].combine_chunks(), "low": sums["low_min"].combine_chunks(), "vector": new[left],
            }, batch["vector"].type.value_type)
            yield described.append_column("parent", described["ball"]).append_column("held", sums["at_count"].combine_chunks())
            gone = np.flatnonzero(owner != np.arange(len(owner)))
            nothing = {f.name: pa.nulls(len(gone), f.type) for f in described.schema}
            yield pa.RecordBatch.from_pydict(nothing | {
                "ball": pa.array(names[gone]), "parent": pa.array(names[owner[gone]]), "held": pa.array(np.zeros(len(gone), np.int64))
            })

    return _ordered(balls, order).mapInArrow(work, f"{columns}, parent long, held long")


def _wanted(cosine: np.ndarray, radius: np.ndarray, other: np.ndarray, reach: float) -> np.ndarray:
    """Whether balls may hold linked vectors, by the rounded cosine of their centres."""
    return cosine >= np.cos(np.minimum(reach + radius[:, None] + other, np.pi)) - ROUGH


def _best(names: np.ndarray, codes: np.ndarray, radius: np.ndarray, reach: float, count: int) -> tuple[np.ndarray, ...]:
    """``a``, ``b``, ``cosine``, ``wanted``: the ``count`` nearest to each of some balls among the others, and all that may be linked."""
    units = codes / np.sqrt((codes * codes).sum(1, keepdims=True))
    cosine = units @ units.T
    wanted = _wanted(cosine, radius, radius, reach)
    np.fill_diagonal(cosine, -2)
    np.fill_diagonal(wanted, False)
    count = min(count, len(names) - 1)
    near = wanted.copy()
    if count:
        np.put_along_axis(near, np.argpartition(-cosine, count - 1, axis=1)[:, :count], True, axis=1)
    np.fill_diagonal(near, False)
    a, b = np.nonzero(near)
    return names[a], names[b], cosine[a, b].astype(np.float64), wanted[a, b]


EDGE = "a long, b long, cosine double, wanted boolean"


def _edges(found: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.empty(0, t) for t in (np.int64, np.int64, np.float64, bool)]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["a", "b", "cosine", "wanted"])


def _first_edges(balls: DataFrame, order: int, reach: float) -> DataFrame:
    """The nearest balls of each among those around it in one order."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _runs(batches):
            yield _edges([_best(np.asarray(batch["ball"]), _rows(batch["code"]), np.asarray(batch["radius"]), reach, NEIGHBOURS)])

    return _ordered(balls.select("ball", "same", "places", "code", "radius"), order).mapInArrow(work, EDGE)


def _lists(edges: DataFrame, size: int) -> DataFrame:
    """Each ball's ``size`` nearest of all known neighbours, in both directions, and all that may be linked."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"), "cosine", "wanted"))
    once = both.groupBy("a", "b").agg(F.max("cosine").alias("cosine"), F.max("wanted").alias("wanted"))
    rank = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("cosine"), "b"))
    return once.withColumn("rank", rank).where((F.col("rank") <= size) | F.col("wanted"))


def _refined(lists: DataFrame, balls: DataFrame, reach: float, size: int) -> DataFrame:
    """New edges between balls that are neighbours of the same ball; lists full of links give up to twice as many."""
    used = lists.where((F.col("rank") <= size) | (F.col("wanted") & (F.col("rank") <= 2 * size)))
    around = used.select("a", "b").join(balls.select(F.col("ball").alias("b"), "code", "radius"), "b")
    around = around.groupBy("a").agg(F.collect_list(F.struct("b", "code", "radius")).alias("near"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends, near = np.asarray(batch["near"].offsets), batch["near"].values
            names, radius, codes = np.asarray(near.field("b")), np.asarray(near.field("radius")), near.field("code")
            found = [_best(names[a:b], _rows(codes.slice(a, b - a)), radius[a:b], reach, 2) for a, b in zip(ends, ends[1:]) if b - a > 1]
            yield _edges(found)

    return around.select("near").mapInArrow(work, EDGE)


def _audit(balls: DataFrame, lists: DataFrame, reach: float) -> float:
    """Share of links that ``lists`` holds, over those found by comparing some balls with all others."""
    some = balls.select("ball", "same", "code", "radius").orderBy(F.xxhash64("ball")).limit(AUDITED).collect()
    sample: dict[str, tuple] = {}
    for same in {r.same for r in some}:
        rows = [r for r in some if r.same == same]
        codes = np.array([np.frombuffer(r.code, np.int8) for r in rows], np.float32)
        sample[same] = (np.array([r.ball for r in rows]), codes / np.sqrt((codes * codes).sum(1, keepdims=True)), np.array([r.radius for r in rows]))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, kinds = [], batch["same"].dictionary_encode()
            for k, same in enumerate(kinds.dictionary.to_pylist()):
                if same in sample:
                    part, (names, units, radius) = batch.filter(pa.compute.equal(kinds.indices, k)), sample[same]
                    codes, others = _rows(part["code"]), np.asarray(part["ball"])
                    cosine = (codes / np.sqrt((codes * codes).sum(1, keepdims=True))) @ units.T
                    b, a = np.nonzero(_wanted(cosine, np.asarray(part["radius"]), radius, reach) & (others[:, None] != names))
                    found.append((names[a], others[b], cosine[b, a].astype(np.float64), np.ones(len(a), bool)))
            yield _edges(found)

    there = stored(balls.select("ball", "same", "code", "radius").mapInArrow(work, EDGE).select("a", "b"), "audited-links")
    known = there.join(lists.select("a", "b", F.lit(1).alias("known")), ["a", "b"], "left").agg(F.count("*"), F.count("known")).first()
    return known[1] / known[0] if known[0] else 1.0


def neighbour_graph(balls: DataFrame, reach: float) -> DataFrame:
    """``a``, ``b``: balls (smaller name first) that may hold linked vectors."""
    size = NEIGHBOURS
    lists = stored(_lists(_first_edges(balls, 0, reach).unionByName(_first_edges(balls, 1, reach)), size), "neighbours")
    while True:
        edges = lists.drop("rank").unionByName(_refined(lists, balls, reach, size))
        lists = stored(_lists(edges, size), "neighbours")
        if _audit(balls, lists, reach) >= RECALL:
            return lists.where("wanted AND a < b").select("a", "b")
        size *= 2


def _measured(pairs: DataFrame, balls: DataFrame) -> DataFrame:
    """Pairs of balls with the exact cosine of their centres."""
    side = lambda c: balls.select(*(F.col(x).alias(f"{y}{c}") for x, y in (("ball", ""), ("vector", "vector_"), ("radius", "radius_"), ("n", "n_"))))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = batch["vector_a"], batch["vector_b"]
            cosine = [float((unit(_rows(left.slice(k, 1))) @ unit(_rows(right.slice(k, 1))).T)[0, 0]) for k in range(len(batch))]
            yield batch.drop_columns(["vector_a", "vector_b"]).append_column("cosine", pa.array(cosine, pa.float64()))

    both = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "radius_a", "radius_b", "n_a", "n_b", "vector_a", "vector_b")
    return both.mapInArrow(work, "a long, b long, radius_a double, radius_b double, n_a long, n_b long, cosine double")


def _compared(pairs: DataFrame, rows: DataFrame, held: list[DataFrame], least: float) -> DataFrame:
    """``a``, ``b``, ``row``, ``links``: how many vectors of the other ball each vector of two balls is linked with."""
    balls = pairs.select(F.explode(F.array("a", "b")).alias("top")).distinct()
    inside = balls.select("top", F.col("top").alias("row"))
    for level in reversed(held):
        inside = inside.join(level.select(F.col("parent").alias("row"), "ball"), "row", "left").select("top", F.coalesce("ball", "row").alias("row"))
    # A ball's vectors are compared in pieces of about BLOCK_ROWS / 2.
    pieces = F.ceil(F.count("*").over(Window.partitionBy("top")) * 2 / BLOCK_ROWS)
    inside = inside.join(rows.select(F.col("ball").alias("row"), "vector"), "row").withColumn("piece", F.pmod(F.xxhash64("row"), pieces))
    inside = inside.groupBy("top", "piece").agg(F.collect_list(F.struct("row", "vector")).alias("held"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                sides = [batch[c].slice(k, 1).flatten() for c in ("held_a", "held_b")]
                linked = unit(_rows(sides[0].field("vector"))) @ unit(_rows(sides[1].field("vector"))).T >= least
                for side, links in zip(sides, (linked.sum(1), linked.sum(0))):
                    some = pa.array(np.flatnonzero(links))
                    names = {c: pa.array(np.full(len(some), batch[c][k].as_py(), np.int64)) for c in ("a", "b")}
                    yield pa.RecordBatch.from_pydict({**names, "row": side.field("row").take(some), "links": pa.array(links.astype(np.int64)).take(some)})

    side = lambda c: inside.select(F.col("top").alias(c), F.col("held").alias(f"held_{c}"))
    return pairs.select("a", "b").join(side("a"), "a").join(side("b"), "b").mapInArrow(work, "a long, b long, row long, links long")


def near_vectors(
    vectors: DataFrame, least: float = 0.93,
    id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label",
) -> DataFrame:
    """One row per input row: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Two vectors are linked if their labels are equal and their cosine is ``least`` or more (above 0).
    ``n_links`` counts the others linked with a vector, ``component_id`` is the smallest id that
    links reach from it, and ``kept`` marks the vectors of that id.

    Vectors without a label, null, empty or zero ones, and those with null, infinite or undefined
    components have no links. Vectors of different length aren't linked. Repeated rows are linked
    like any other vectors and each returned. Other columns are ignored; an empty table gives an
    empty result.
    """
    rows = stored(vectors.select(
        F.monotonically_increasing_id().alias("ball"), F.col(id_column).alias("low"),
        F.when(F.col(label_column).isNotNull(), F.to_json(F.struct(F.col(label_column), F.size(vector_column)))).alias("same"),
        F.col(vector_column).alias("vector"),
    ), "vectors")
    finite = "forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity')) AND exists(vector, x -> x <> 0)"
    kinds = [rows.schema[c].dataType.simpleString() for c in ("vector", "low")]
    usable, columns = rows.where(f"same IS NOT NULL AND {finite}"), BALL.format(*kinds)
    reach = float(np.arccos(least))
    balls, held, before = stored(_single_balls(usable, columns), "balls"), [], None
    while before is None or balls.count() < 0.95 * before:
        before = balls.count()
        level = stored(_merged_balls(balls, len(held) + 2, reach / 2 - SLACK, columns), "balls")
        balls = level.where("ball = parent").drop("parent", "held")
        several = level.where("held > 1").select("parent")
        held.append(stored(level.select("ball", "parent").join(several, "parent", "left_semi"), "held-balls"))

    pairs = stored(_measured(neighbour_graph(balls, reach), balls), "near-balls")
    angle, radii, single = F.acos(F.greatest(F.least("cosine", F.lit(1.0)), F.lit(-1.0))), F.col("radius_a") + F.col("radius_b"), F.expr("n_a + n_b = 2")
    whole = pairs.where(F.when(single, F.col("cosine") >= least).otherwise(angle + radii <= reach - SLACK))
    partly = pairs.where(~single & (angle + radii > reach - SLACK) & (angle - radii <= reach + SLACK))
    compared = stored(_compared(partly, rows, held, least), "compared-vectors")

    roots = components(whole.select("a", "b").unionByName(compared.select("a", "b").distinct()))
    others = whole.select(F.inline(F.array(F.expr("struct(a AS ball, n_b AS links)"), F.expr("struct(b AS ball, n_a AS links)"))))
    known = balls.where("n > 1").select("ball", (F.col("n") - 1).alias("links")).unionByName(others).unionByName(
        roots.select(F.col("node").alias("ball"), F.lit(0).cast("long").alias("links"))
    ).groupBy("ball").agg(F.sum("links").alias("links"))
    known = known.join(roots.withColumnRenamed("node", "ball"), "ball", "left").withColumn("root", F.coalesce("root", "ball"))
    known = known.join(balls.select("ball", "low"), "ball")
    lowest = known.groupBy("root").agg(F.min("low").alias("component_id"))
    known = stored(join_hot_split(known.drop("low"), lowest, ["root"], "left").drop("root"), "linked-balls")
    for level in reversed(held):  # from each ball to what it holds
        below = level.join(known.withColumnRenamed("ball", "parent"), "parent").drop("parent")
        known = below.unionByName(known.join(level.select(F.col("parent").alias("ball")), "ball", "left_anti"))
    more = compared.groupBy(F.col("row").alias("ball")).agg(F.sum("links").alias("more"))
    return rows.select("ball", F.col("low").alias("vec_id")).join(known, "ball", "left").join(more, "ball", "left").select(
        "vec_id", (F.coalesce("links", F.lit(0)) + F.coalesce("more", F.lit(0))).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce("component_id", "vec_id").eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def embedding_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding with its number of near copies under the same label and the group that it belongs to."""
    return near_vectors(read_table(spark, folder, "embeddings"))
