"""Mixing a corpus to target weights by iterative proportional fitting.

Tokens are summed by cell (source, language and topic together). The cells' weights are then
scaled to each target in turn, again and again, until all marginal shares fit. A document's
probability of being sampled follows its cell's weight for a token. No cell can give more tokens
than it has, so the sample is fitted once more with that bound.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.storage import stored
from shoplens.operators.joins import broadcast_if_small
from shoplens.sources.tables import read_table


@dataclass
class Target:
    """Wanted token shares along one dimension.

    ``shares`` names wanted weights by value. Other values get the corpus's own share raised to
    ``power``: below 1 brings large and small values closer together.
    """

    column: Column
    shares: dict[str, float] = field(default_factory=dict)
    power: float = 1.0


#: How far a share may be from its target, and in how many jobs of how many rounds the weights get there.
CLOSE, JOBS, ROUNDS = 0.01, 3, 5
#: The most tokens to keep, and how often the range of smaller shares is halved if the sample doesn't fit with that.
KEPT_TOKENS, HALVINGS = 0.7, 5
#: Values with a smaller wanted share are judged together, by what they miss of all tokens.
LEAST_SHARE = 0.01
_BITS = 40


def _scaled(cells: DataFrame, names: list[str], amount: str, most: Column | None = None) -> DataFrame:
    """``cells`` with ``amount`` scaled to the wanted sums of each dimension in turn, for some rounds, but never above ``most``."""
    for _ in range(ROUNDS):
        for name in names:
            scaled = F.col(amount) * F.col(f"{name}_wanted") / F.sum(amount).over(Window.partitionBy(name))
            cells = cells.withColumn(amount, scaled if most is None else F.least(scaled, most))
    return stored(cells, "mixing-cells")


def misfit(cells: DataFrame, names: list[str], amount: str) -> float:
    """By how much the shares of ``amount`` miss their targets: the worst single one, or all small ones of a dimension together."""
    sums = None
    for name in names:
        each = cells.groupBy(name).agg(F.sum(amount).alias("now"), F.first(f"{name}_wanted").alias("wanted"), F.first("corpus").alias("corpus"))
        each = each.select(F.lit(name).alias("name"), "now", "wanted", "corpus")
        sums = each if sums is None else sums.unionByName(each)
    off, small = F.abs(F.col("now") - F.col("wanted")), F.col("wanted") < LEAST_SHARE * F.col("corpus")
    worst = sums.groupBy("name").agg(
        F.max(F.when(~small, off / F.col("wanted"))).alias("single"), F.sum(F.when(small, off / F.col("corpus"))).alias("together")
    ).agg(F.greatest(F.max("single"), F.max("together"))).first()[0]
    return worst or 0.0


def rake(cells: DataFrame, targets: dict[str, Target], close: float = CLOSE) -> DataFrame:
    """``cells`` with ``weight``, their tokens raked until the marginal shares are within ``close`` of their targets.

    It stops after a fixed number of rounds where the targets contradict each other. All values of
    a dimension are met in one plan of window sums; there is a row for each cell, not for each document.
    """
    for name, target in targets.items():
        here = Window.partitionBy(name)
        own = F.pow(F.sum("tokens").over(here) / F.col("corpus"), F.lit(target.power))
        named = F.create_map(*(F.lit(x) for pair in target.shares.items() for x in pair)) if target.shares else None
        cells = cells.withColumns({
            f"{name}_wanted": F.coalesce(named[F.col(name)], own) if target.shares else own, f"{name}_cells": F.count("*").over(here)
        })
    cells = stored(cells.withColumn("weight", F.col("tokens").cast("double")), "mixing-cells")
    totals = cells.agg(*(F.sum(F.col(f"{n}_wanted") / F.col(f"{n}_cells")).alias(n) for n in targets)).first()
    cells = cells.withColumns({f"{n}_wanted": F.col(f"{n}_wanted") * F.col("corpus") / (totals[n] or 1.0) for n in targets})
    for _ in range(JOBS):
        cells = _scaled(cells, list(targets), "weight")
        if misfit(cells, list(targets), "weight") <= close:
            break
    return cells


def sampling_rates(cells: DataFrame, names: list[str], kept: float | None = None) -> DataFrame:
    """``cells`` with ``probability``, at most 1, such that the sample has the marginal shares of ``weight``.

    Where a cell has too few tokens, others with the same values stand in for it. If they can't,
    fewer tokens are kept: the largest share below ``KEPT_TOKENS`` with which the sample fits is
    searched for by halving. A given ``kept`` isn't lowered. A sample that misses its targets is logged.
    """
    for name in names:  # what the weights came to, should the targets contradict each other
        cells = cells.withColumn(f"{name}_wanted", F.sum("weight").over(Window.partitionBy(name)))
    cells = stored(cells, "mixing-cells")

    def drawn(share: float) -> tuple[DataFrame, float]:
        most = F.col("tokens") / share
        found = _scaled(cells.withColumn("drawn", F.least("weight", most)), names, "drawn", most)
        return found.withColumn("probability", F.least(F.lit(1.0), F.col("drawn") * share / F.col("tokens"))), misfit(found, names, "drawn")

    low, high = 0.0, kept or KEPT_TOKENS
    best, off = drawn(high)
    for _ in range(0 if kept or off <= CLOSE else HALVINGS):
        share = (low + high) / 2
        found, now = drawn(share)
        if now <= CLOSE or off > CLOSE:
            best, off = found, now
        low, high = (share, high) if now <= CLOSE else (low, share)
    if off > CLOSE:
        logging.getLogger(__name__).warning("the sample misses its wanted shares by up to %.1f%%", 100 * off)
    return best


def mix(
    docs: DataFrame, targets: dict[str, Target], tokens: Column, kept: float | None = None, seed: int = 1,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """One row per input row: ``row`` (all its columns), the dimensions, ``n_tokens``, ``weight``, ``probability``, ``sampled``.

    ``weight`` is how much a token of the document counts in the wanted mixture. The draw is a
    hash of id and text, so it repeats from run to run, and repeated rows are drawn alike. Null
    is a value like any other in a dimension. ``kept`` is as for ``sampling_rates``. Documents without tokens count as one token.
    An empty table gives an empty result.
    """
    every = F.struct("*").alias("row")
    rows = docs.select(
        every, *(t.column.alias(n) for n, t in targets.items()), F.greatest(F.coalesce(tokens, F.lit(0)), F.lit(1)).cast("long").alias("n_tokens"),
        F.xxhash64(F.lit(seed), F.col(id_column), F.col(text_column)).alias("draw"),
    )
    cells = rows.groupBy(*targets).agg(F.sum("n_tokens").alias("tokens"))
    cells = stored(cells, "mixing-cells")
    corpus = cells.agg(F.sum("tokens")).first()[0] or 1
    rated = sampling_rates(rake(cells.withColumn("corpus", F.lit(corpus)), targets), list(targets), kept)
    rated = rated.select(*(F.col(n).alias(f"cell_{n}") for n in targets), (F.col("weight") / F.col("tokens")).alias("weight"), "probability")
    same = None
    for n in targets:
        each = F.col(n).eqNullSafe(F.col(f"cell_{n}"))
        same = each if same is None else same & each
    drawn = F.shiftrightunsigned("draw", 64 - _BITS) / F.lit(float(1 << _BITS))
    return rows.join(broadcast_if_small(stored(rated, "mixing-rates")), same).select(
        "row", *targets, "n_tokens", "weight", "probability", (drawn < F.col("probability")).alias("sampled")
    )


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))


def form(text: Column) -> Column:
    """What kind of text it is, which stands in for a topic where documents have none."""
    return (
        F.when(text.contains(" | "), "table").when(text.rlike("[0-9]{6}"), "record")
        .when(F.length(text) < 600, "note").when(F.length(text) < 4000, "article").otherwise("book")
    )


def document_targets() -> dict[str, Target]:
    """Large sources are held back, English is half of the corpus, and kinds of text come closer together."""
    return {
        "source": Target(F.col("source"), power=0.5),
        "lang": Target(F.col("lang"), {"en": 0.5, "fr": 0.2, "de": 0.2, "es": 0.1}),
        "topic": Target(form(F.col("text")), power=0.8),
    }


def sampled_documents(docs: DataFrame) -> DataFrame:
    """The documents drawn for the wanted mixture, all columns unchanged."""
    return mix(docs, document_targets(), word_count(F.col("text"))).where("sampled").select("row.*")


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its weight in the wanted mixture, its probability, and whether it is drawn."""
    drawn = mix(read_table(spark, folder, "documents"), document_targets(), word_count(F.col("text")))
    return drawn.select("row.doc_id", "source", "lang", "topic", "n_tokens", "weight", "probability", "sampled")
