"""Links between near vectors against comparing all of them."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from shoplens.llm import near_vectors as N
from shoplens.llm.near_vectors import near_vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain_links(rows, least):
    usable = lambda v, lab: lab is not None and v and all(x is not None and math.isfinite(x) for x in v) and any(v)
    units = [np.asarray(v, np.float32).astype(float) / np.linalg.norm(np.asarray(v, np.float32).astype(float)) if usable(v, lab) else None for _, v, lab in rows]
    near = [[j for j, w in enumerate(units) if j != i and u is not None and w is not None and rows[i][2] == rows[j][2]
             and len(u) == len(w) and u @ w >= least] for i, u in enumerate(units)]
    root = [r[0] for r in rows]
    changed = True
    while changed:
        changed = False
        for i, js in enumerate(near):
            low = min([root[i], *(root[j] for j in js)])
            changed, root[i] = changed or low < root[i], low
    return sorted((r[0], len(js), c, r[0] == c) for r, js, c in zip(rows, near, root))


def test_links_are_those_of_comparing_everything(spark, monkeypatch):
    monkeypatch.setattr(N, "BLOCK_ROWS", 32)  # groups and clouds are larger than a block
    rng = np.random.default_rng(1)
    away = rng.normal(size=(250, 16))
    hot = away[0] + rng.normal(0, 0.06, (180, 16))  # a third of the vectors is one group of copies
    cloud = away[1] + rng.normal(0, 0.25, (90, 16))  # links to some, not all, of the others
    chain = [np.cos(t) * np.eye(16)[0] + np.sin(t) * np.eye(16)[1] for t in np.arange(0, 3, 0.3)]
    vectors = np.concatenate([away, hot, cloud, chain]).astype(np.float32)
    rows = [(int(i), v.tolist(), 1 if k % 9 else 2) for k, (i, v) in enumerate(zip(rng.permutation(5000), vectors))]
    rows += [(9001, None, 1), (9002, [0.0] * 16, 1), (9003, [None] * 16, 1), (9004, [math.nan] * 16, 1), (9005, [], 1),
             (9006, vectors[0].tolist(), None), (9007, [1.0, 2.0], 1), (9008, [2.0, 4.0], 1), rows[1], rows[300], rows[300]]
    table = spark.createDataFrame(rows, SCHEMA).repartition(3).withColumn("ball", F.lit("x")).withColumn("low", F.lit(0))
    assert sorted(map(tuple, near_vectors(table).collect())) == plain_links(rows, 0.93)


def test_small_tables(spark):
    assert near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    alone = near_vectors(spark.createDataFrame([(7, [1.0, 0.0], 1), (None, [0.0, 1.0], 1)], SCHEMA)).collect()
    assert {tuple(r) for r in alone} == {(7, 0, 7, True), (None, 0, None, True)}


def test_balls_take_in_what_they_reach():
    apart = np.array([[0.0, 0.1, 0.5], [0.1, 0.0, 0.1], [0.5, 0.1, 0.0]])
    assert N.covered(apart, np.zeros(3), 0.2).tolist() == [1, 1, 1]
    assert N.covered(apart, np.array([0.15, 0.0, 0.0]), 0.2).tolist() == [0, 0, 2]
    assert N.covered(apart, np.zeros(3), 0.05).tolist() == [0, 1, 2]
