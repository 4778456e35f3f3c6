"""Join helpers: broadcast only behind a checked size bound, and hot keys dealt out to several tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Dimension tables up to this many rows are shipped to every task.
BROADCAST_MAX_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows.

    The count of a plain Parquet dimension table comes from file footers, so
    the check costs almost nothing; beyond the bound the planner chooses a
    shuffle join (and AQE may still broadcast at run time).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


# A key is hot when it holds at least 1/HOT_PARTS of a side's rows, so at most
# HOT_PARTS keys can be hot.
HOT_PARTS = 64


def hot_keys(big: DataFrame, keys: list[str], parts: int = HOT_PARTS) -> list[tuple]:
    """Non-null keys holding at least ``1/parts`` of ``big``'s rows (at most ``parts``).

    One job: the ``parts`` most frequent keys and the row total come from the
    same grouped count (its shuffle is reused), so ``big`` is scanned once and
    at most ``parts + 1`` rows reach the driver.
    """
    counts = big.groupBy(*keys).agg(F.count("*").alias("_c"))
    top = (
        counts.where(_all_present(keys))
        .orderBy(F.desc("_c"))
        .limit(parts)
        .select(*keys, "_c", F.lit(None).cast("long").alias("_n"))
    )
    total = counts.agg(F.sum("_c").alias("_n")).select(
        *[F.lit(None).cast(big.schema[k].dataType).alias(k) for k in keys], F.lit(None).cast("long").alias("_c"), "_n"
    )
    rows = top.unionByName(total).collect()
    n = next((r["_n"] for r in rows if r["_n"] is not None), 0) or 0
    return [tuple(r[k] for k in keys) for r in rows if r["_c"] is not None and r["_c"] * parts >= n > 0]


def _all_present(keys: list[str]):
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else (cond & c)
    return cond


def _salt(df: DataFrame, parts: int) -> Column:
    """A number below ``parts`` from everything that tells a row from others."""
    plain = [c for c, kind in df.dtypes if "map<" not in kind and "variant" not in kind]
    return F.pmod(F.xxhash64(*plain), F.lit(parts)).cast("int")


def join_hot_split(
    big: DataFrame, small: DataFrame, keys: list[str], how: str, parts: int = HOT_PARTS, counted: DataFrame | None = None
) -> DataFrame:
    """``big.join(small, keys, how)`` that stays balanced when a few keys dominate ``big``.

    ``small`` must hold at most one row per key (a dimension or a distinct set). Rows of hot keys are
    dealt out to ``parts`` tasks, each of which gets a copy of the key's row in ``small``; there are at
    most ``parts`` such keys. ``how`` is one of inner, left, left_semi, left_anti.

    Hot keys are found by counting ``big``. Where that is the result of other joins, name a table in
    ``counted`` in which the same keys are frequent, so that those joins run once.
    """
    hot = hot_keys(big if counted is None else counted, keys, parts)
    if not hot:
        return big.join(small, keys, how)
    kinds = [big.schema[k].dataType for k in keys]
    wanted = [F.struct(*(F.lit(v).cast(kind).alias(k) for k, v, kind in zip(keys, row, kinds))) for row in hot]
    is_hot = F.coalesce(F.struct(*keys).isin(wanted), F.lit(False))
    salted = big.withColumn("_salt", F.when(is_hot, _salt(big, parts)).otherwise(0))
    copies = F.explode(F.when(is_hot, F.sequence(F.lit(0), F.lit(parts - 1))).otherwise(F.array(F.lit(0))))
    joined = salted.join(small.withColumn("_salt", copies), [*keys, "_salt"], how)
    return joined.drop("_salt")
