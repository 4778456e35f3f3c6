"""Exact percentiles of whole numbers per group, without sorting a group in one task.

Equal values are counted first. Their counts are summed per range of values, which shows the
range that a percentile lies in, and only that range is then looked at value by value.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_percentiles(df: DataFrame, group: str, value: str, percents: Mapping[str, int], width: int) -> DataFrame:
    """Per ``group``: ``n`` values, the ``largest``, and one column for each entry of ``percents``.

    A percentile is the smallest value that at least so many percent of the group's values don't
    exceed, so it always occurs in the data. ``width`` is the span of a range of values.
    """
    span = F.floor(F.col(value) / F.lit(width)).alias("span")
    counts = df.where(F.col(value).isNotNull()).groupBy(group, span, value).agg(F.count("*").alias("c"))
    spans = counts.groupBy(group, "span").agg(F.sum("c").alias("in_span"), F.max(value).alias("top"))

    whole = Window.partitionBy(group)
    up_to = whole.orderBy("span").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    spans = spans.select(
        group,
        "span",
        F.sum("in_span").over(whole).alias("n"),
        F.max("top").over(whole).alias("largest"),
        (F.sum("in_span").over(up_to) - F.col("in_span")).alias("below"),
        F.sum("in_span").over(up_to).alias("reached"),
    )
    holds_one = F.lit(False)
    for p in percents.values():
        holds_one = holds_one | ((F.col("below") * 100 < F.col("n") * p) & (F.col("reached") * 100 >= F.col("n") * p))

    in_span = Window.partitionBy(group, "span").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = counts.join(spans.where(holds_one), [group, "span"]).withColumn(
        "not_above", F.col("below") + F.sum("c").over(in_span)
    )
    return found.groupBy(group).agg(
        F.max("n").alias("n"),
        *[F.min(F.when(F.col("not_above") * 100 >= F.col("n") * p, F.col(value))).alias(c) for c, p in percents.items()],
        F.max("largest").alias("largest"),
    )
