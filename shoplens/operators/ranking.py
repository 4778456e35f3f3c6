"""Keep one row per key, chosen by an ordering, as a partial/final aggregate.

``min(struct(order..., payload...))`` compares structs field by field, so the
smallest struct is the row with the lowest ordering columns. Spark plans it as a
partial aggregate before the shuffle and a final one after it: a hot key (one
device sending a tenth of all rows) is collapsed map-side to one row per task
instead of being shipped whole to one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str], largest: bool) -> DataFrame:
    payload = [c for c in df.columns if c not in keys and c not in order]
    if not order and not payload:
        return df.distinct()
    packed = F.struct(*[F.col(c) for c in list(order) + payload]).alias("_row")
    agg = F.max(packed) if largest else F.min(packed)
    picked = df.groupBy(*keys).agg(agg.alias("_row"))
    return picked.select(*keys, *[F.col("_row")[c].alias(c) for c in list(order) + payload]).select(
        *df.columns
    )


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The row with the smallest ``order`` values for each ``keys`` group.

    Put a unique column last in ``order`` to make the choice total; exact copies
    of a row are then harmless.
    """
    return _pick(df, keys, order, largest=False)


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The row with the largest ``order`` values for each ``keys`` group."""
    return _pick(df, keys, order, largest=True)


def top_n_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence, n: int, rank_col: str = "rank"
) -> DataFrame:
    """Rows ranked 1..n within each group, ``row_number`` over ``order``.

    Spark plans ``row_number() <= n`` as a WindowGroupLimit on both sides of the
    shuffle, so each task forwards at most n rows per group.
    """
    from pyspark.sql import Window

    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)
