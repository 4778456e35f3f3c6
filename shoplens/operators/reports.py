"""Dashboard reports: daily totals, hourly series and day pairs.

Every report filters a day (partition pruning on date-partitioned tables),
aggregates partially before the shuffle, and reshapes at most 24 rows at the
end. Hourly series are zero-filled from a literal list of the 24 hours, so no
join is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOURS = [f"{h:02d}" for h in range(24)]


def day(d: str) -> Column:
    return F.lit(d).cast("date")


def previous_day(d: str) -> Column:
    return F.date_sub(day(d), 1)


def count_on_day(rows: DataFrame, date_col: str, d: str, out: str) -> DataFrame:
    """One row: the number of rows dated ``d`` (0 when none)."""
    return rows.where(F.col(date_col) == day(d)).agg(F.count("*").alias(out))


def sum_on_day(rows: DataFrame, date_col: str, value: str, d: str, out: str) -> DataFrame:
    """One row: the sum of ``value`` over rows dated ``d`` as a double (null when none)."""
    return rows.where(F.col(date_col) == day(d)).agg(F.sum(value).cast("double").alias(out))


def by_hour(rows: DataFrame, date_col: str, hour_col: str, value: Column, d: str, out: str) -> DataFrame:
    """One row per hour of day ``d`` that has rows, aggregating ``value``."""
    return rows.where(F.col(date_col) == day(d)).groupBy(hour_col).agg(value.alias(out))


def hourly_pair(
    rows: DataFrame, date_col: str, hour_col: str, value: Column, d: str
) -> DataFrame:
    """Per-hour values of day ``d`` and the day before from one scan of both days.

    ``value`` is a per-row numeric column (1 for counting). Output: ``hour``,
    ``today``, ``yesterday`` (null where the hour has no rows).
    """
    two_days = rows.where(F.col(date_col).isin(day(d), previous_day(d)))
    return two_days.groupBy(F.col(hour_col).alias("hour")).agg(
        F.sum(F.when(F.col(date_col) == day(d), value)).cast("double").alias("today"),
        F.sum(F.when(F.col(date_col) == previous_day(d), value)).cast("double").alias("yesterday"),
    )


def fill_hours(pair: DataFrame) -> DataFrame:
    """Exactly 24 rows '00'-'23' with 0 where an hour has no value.

    The at most 24 input rows are folded into two maps and looked up per hour
    of a literal array, which keeps the plan join-free.
    """
    folded = pair.agg(
        F.map_from_entries(F.collect_list(F.struct("hour", "today"))).alias("t"),
        F.map_from_entries(F.collect_list(F.struct("hour", "yesterday"))).alias("y"),
    )
    hours = F.array(*[F.lit(h) for h in HOURS])
    return folded.select(F.explode(hours).alias("hour"), "t", "y").select(
        "hour",
        F.coalesce(F.try_element_at("t", F.col("hour")), F.lit(0.0)).alias("today"),
        F.coalesce(F.try_element_at("y", F.col("hour")), F.lit(0.0)).alias("yesterday"),
    )


def hour_maps(pair: DataFrame) -> DataFrame:
    """One row of two sparse maps hour -> value, for today and yesterday.

    Hours without a value are left out of each map.
    """

    def folded(col: str) -> Column:
        entries = F.collect_list(F.when(F.col(col).isNotNull(), F.struct("hour", col)))
        return F.map_from_entries(F.sort_array(entries)).cast("map<string,double>").alias(col)

    return pair.agg(folded("today"), folded("yesterday"))


def cumulative_by_hour(hourly: DataFrame, value: str, out: str) -> DataFrame:
    """Running total through each of the 24 hours (input: ``hour``, ``value``, ≤24 rows)."""
    folded = hourly.agg(F.map_from_entries(F.collect_list(F.struct("hour", value))).alias("m"))
    hours = F.array(*[F.lit(h) for h in HOURS])
    per_hour = F.transform(hours, lambda h: F.coalesce(F.try_element_at("m", h), F.lit(0)).cast("long"))
    running = F.transform(
        F.sequence(F.lit(1), F.lit(24)),
        lambda n: F.aggregate(F.slice(per_hour, 1, n), F.lit(0).cast("long"), lambda a, x: a + x),
    )
    return folded.select(F.posexplode(F.arrays_zip(hours.alias("hour"), running.alias(out)))).select(
        F.col("col.hour").alias("hour"), F.col(f"col.{out}").alias(out)
    )


def single_row(*frames: DataFrame) -> DataFrame:
    """Combines one-row frames with distinct columns into one row without a join.

    Each frame is widened with null columns, the frames are stacked, and one
    global aggregate takes the single non-null value of each column.
    """
    cols: list[tuple[str, str]] = []
    for f in frames:
        cols += [(c, f.schema[c].dataType.simpleString()) for c in f.columns]
    names = [c for c, _ in cols]
    stacked = None
    for f in frames:
        widened = f.select(
            *[F.col(c) if c in f.columns else F.lit(None).cast(t).alias(c) for c, t in cols]
        )
        stacked = widened if stacked is None else stacked.unionByName(widened)
    return stacked.agg(*[F.first(c, ignorenulls=True).alias(c) for c in names])
