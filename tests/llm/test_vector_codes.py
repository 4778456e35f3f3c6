"""Vector codes against comparing every part with every entry, in whole numbers."""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.llm import vector_codes as V
from shoplens.llm.vector_codes import Tree, anchors, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain_codes(rows, parts, entries, rounds):
    kept = [(i, v, lab) for i, v, lab in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: (r[0], r[1]))
    whole = [[math.floor(1024 * float(np.float32(x))) for x in v] for _, v, _ in kept]
    width = len(whole[0]) // parts
    cut = [[v[k * width : (k + 1) * width] for v in whole] for k in range(parts)]
    books = [[list(p) for p in c[:entries]] for c in cut]
    away = lambda p, e: sum((x - y) ** 2 for x, y in zip(p, e))
    nearest = lambda p, book: min(range(len(book)), key=lambda e: (away(p, book[e]), e))
    for _ in range(rounds):
        for c, book in zip(cut, books):
            members = defaultdict(list)
            for p in c:
                members[nearest(p, book)].append(p)
            for e, points in members.items():
                book[e] = [sum(x) // len(points) for x in zip(*points)]
    codes = [[nearest(c[n], book) for c, book in zip(cut, books)] for n in range(len(kept))]
    errors = [sum(away(c[n], book[e]) for c, book, e in zip(cut, books, code)) for n, code in enumerate(codes)]
    per_label = defaultdict(int)
    for (_, _, lab), e in zip(kept, errors):
        per_label[lab] += e
    name = hashlib.sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
    return [(i, bytes(c).hex(), e, per_label[lab], name) for (i, _, lab), c, e in zip(kept, codes, errors)]


@pytest.mark.parametrize("block, leaf", [(4096, 64), (50, 4)])
def test_codes_are_those_of_comparing_everything(spark, monkeypatch, block, leaf):
    monkeypatch.setattr(V, "BLOCK_ROWS", block)
    monkeypatch.setattr(V, "LEAF", leaf)
    rng = np.random.default_rng(2)
    centres = rng.normal(0, 0.2, (12, 8))
    near = centres[rng.integers(0, 12, 400)] + rng.normal(0, 0.01, (400, 8))
    copies = np.repeat(near[:1], 150, axis=0)  # a third of all vectors is the same
    vectors = np.concatenate([near, copies, [np.zeros(8), np.full(8, -0.0005)]]).astype(np.float32).tolist()
    rows = [(k * 7 % 601, v, [3, 3, 5, None][k % 4]) for k, v in enumerate(vectors)]
    rows += [(900, None, 3), (901, [], 3), (902, [None] * 8, 3), (903, [math.nan] * 8, 3), (904, [math.inf] * 8, None), rows[5], rows[5]]
    table = spark.createDataFrame(rows, SCHEMA).repartition(3).withColumn("id", F.lit("x")).withColumn("error", F.lit(0))
    found = vector_codes(table, parts=2, entries=20, rounds=3).collect()
    assert sorted(map(tuple, found)) == sorted(plain_codes(rows, 2, 20, 3))


def test_small_and_wild_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert vector_codes(empty).count() == 0
    assert vector_codes(spark.createDataFrame([(1, None, 1)], SCHEMA)).count() == 0
    few = vector_codes(spark.createDataFrame([(1, [1e30, 0.0, 0.0, 1.0], 1), (2, [0.0] * 4, 1), (3, [0.0] * 8, 1)], SCHEMA)).collect()
    assert sorted((r.vec_id, r.code, r.error) for r in few) == [(1, "00000000", 0), (2, "01000001", 0)]
    with pytest.raises(ValueError):
        vector_codes(spark.createDataFrame([(1, [1.0, 2.0, 3.0], 1)], SCHEMA))


def test_balls_hold_their_points():
    rng = np.random.default_rng(4)
    points = np.concatenate([rng.integers(-500, 500, (3000, 3)), np.full((700, 3), 9)]).astype(float)
    tree = Tree.unpacked(Tree.of(points).packed())
    assert sorted(tree.order) == list(range(len(points))) and (points[tree.order] == tree.points).all()
    for (a, b), (left, right), total, radius in zip(tree.span, tree.below, tree.sums, tree.radius):
        inside = tree.points[a:b]
        assert (inside.sum(0) == total).all()
        assert np.sqrt(((inside - total / (b - a)) ** 2).sum(1)).max() <= radius + 1e-6
        assert left < 0 or (tree.span[left][0], tree.span[left][1], tree.span[right][1]) == (a, tree.span[right][0], b)
    owner = anchors(points, 30)
    chosen = [points[owner == k] for k in range(owner.max() + 1)]
    assert len(chosen) == 30 and sum(map(len, chosen)) == len(points)
    whole = [b - a for ball, a, b, _ in tree.owners(points[:5]) if ball >= 0]
    assert sum(whole) >= 700  # the repeated points at least are never looked at
