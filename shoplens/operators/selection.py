"""Exact order statistics without sorting the whole column on one task.

``kth_smallest`` narrows the value range with histograms: each pass counts the
values per bucket of the current range in one distributed aggregate (at most
``buckets`` rows reach the driver), keeps the bucket holding the k-th value, and
stops once the bucket is a single value. Integer columns need a handful of
passes, each a scan that Parquet can prune to the current range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def kth_smallest(df: DataFrame, column: str, k: int, buckets: int = 4096) -> int:
    """The k-th smallest (1-based) value of an integer column, counting repeats."""
    values = df.select(F.col(column).alias("v")).where(F.col("v").isNotNull())
    bounds = values.agg(F.min("v"), F.max("v"), F.count("*")).first()
    lo, hi, n = bounds[0], bounds[1], bounds[2]
    if n == 0 or k < 1 or k > n:
        raise ValueError(f"k={k} is outside 1..{n}")
    while lo < hi:
        width = (hi - lo) // buckets + 1
        counts = (
            values.where((F.col("v") >= lo) & (F.col("v") <= hi))
            .groupBy(F.floor((F.col("v") - F.lit(lo)) / F.lit(width)).alias("b"))
            .count()
            .orderBy("b")
            .collect()
        )
        for row in counts:
            if k <= row["count"]:
                lo, hi = lo + row["b"] * width, min(hi, lo + row["b"] * width + width - 1)
                break
            k -= row["count"]
        if width == 1:
            return lo
    return lo


def lower_median(df: DataFrame, column: str) -> int:
    """Lower middle value of an integer column (the ceil(n/2)-th smallest)."""
    n = df.where(F.col(column).isNotNull()).count()
    if n == 0:
        raise ValueError("no values")
    return kth_smallest(df, column, (n + 1) // 2)
