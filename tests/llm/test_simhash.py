"""SimHash groups against every pair compared, with crowded fingerprints and odd texts."""

from __future__ import annotations

import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from shoplens.llm import simhash
from shoplens.llm.components import components
from shoplens.llm.simhash import allot, group_bits, near_copies, near_links, text_fingerprint, without_near_copies


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))


def plain_groups(prints):
    """Smallest index reachable, by comparing all pairs."""
    group = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 2 and group[i] > group[j]:
                    group[i], changed = group[j], True
    return group


def test_documents_group_as_all_pairs_do(spark, documents, rng=np.random.default_rng(7)):
    base = [" ".join(f"w{x}" for x in rng.integers(0, 500, n)) for n in (400, 300, 900, 2, 1, 3)]
    near = [t.replace("w1 ", "w2 ", 1).replace("w33 ", "w34 ", 1) for t in base[:3] for _ in range(3)]
    texts = [*base, *near, base[0] + " End", "É é ẞ", "é É ẞ", "", None, " \n", "x\x1cy", base[0].upper(), "copy", "copy", "w " * 70000]
    rows = near_copies(documents(*texts).withColumn("fingerprint", F.lit(1)).withColumn("root", F.lit(1))).orderBy("doc_id").collect()
    prints = [plain_fingerprint(t) for t in texts]
    assert [int(r.fingerprint, 16) for r in rows] == prints
    assert [r.component_id for r in rows] == plain_groups(prints)
    left = without_near_copies(documents(*texts).withColumn("copy", F.lit(1)))
    assert sorted(r.doc_id for r in left.collect()) == sorted(set(plain_groups(prints)))
    assert left.columns[-1] == "copy"


@pytest.mark.parametrize("paired", [2, 64])
def test_no_link_is_lost_around_crowded_fingerprints(spark, monkeypatch, paired):
    monkeypatch.setattr(simhash, "PAIRED", paired)
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 2**63, 3).tolist()
    prints = sorted({int(c) ^ sum(1 << int(b) for b in rng.integers(0, 64, k)) for c in centres for k in range(5) for _ in range(30)})
    table = spark.createDataFrame([(simhash._signed(p),) for p in prints], "fingerprint long")
    links = near_links(table, 2)
    assert all(((r.a ^ r.b) & (2**64 - 1)).bit_count() <= 2 for r in links.collect())
    root = {r.node & (2**64 - 1): r.root for r in components(links).collect()}
    ours = [root.get(p, simhash._signed(p)) for p in prints]
    theirs = plain_groups(prints)
    assert len(set(zip(ours, theirs))) == len(set(ours)) == len(set(theirs))


def test_long_chains_have_one_root(spark):
    order = np.random.default_rng(1).permutation(200).tolist()
    links = spark.createDataFrame([*zip(order[:120], order[1:120]), *zip(order[121:], order[122:])], "a long, b long")
    found = {r.node: r.root for r in components(links).collect()}
    assert found == {**{n: min(order[:120]) for n in order[:120]}, **{n: min(order[121:]) for n in order[121:]}}


def test_thresholds_and_parts():
    assert allot([[1, 9, 99], [1, 9, 99], [1, 9, 99]], 0) == (3, [0, 0, 0])
    assert allot([[50, 60, 99], [1, 2, 99], [50, 60, 99]], 0)[1] in ([-1, 2, -1], [-1, 1, 0], [0, 1, -1])
    masks = group_bits(np.eye(64), 3)
    assert sum(masks) == 2**64 - 1 and sorted(m.bit_count() for m in masks) == [21, 21, 22]
    assert text_fingerprint(b"") == 0


def test_empty_table(documents):
    assert near_copies(documents()).count() == without_near_copies(documents()).count() == 0
