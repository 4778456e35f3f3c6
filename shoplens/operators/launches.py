"""App launches: validation, daily first launch and the seen-device sets.

A launch message may be redelivered; copies are exact and share ``msg_offset``.
Aggregates that are insensitive to copies (min, max, distinct) therefore skip
the de-duplication shuffle, and only additive counts de-duplicate on
``msg_offset`` first.

A launch is valid when it names a device (``mid``) and a time (``ts``). Its
``log_date`` and two-digit ``log_hour`` are taken from ``ts`` in a given zone,
UTC by default.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.timecols import MS_PER_DAY, ms_to_date, ms_to_hour
from shoplens.operators.joins import join_hot_split
from shoplens.operators.ranking import first_per_key
from shoplens.schemas import DAU_COLUMNS, LAUNCH_FIELDS

LAUNCH_COLUMNS = ["msg_offset"] + LAUNCH_FIELDS + ["ts"]


def launches_from_messages(messages: DataFrame, value_col: str = "value", offset_col: str = "msg_offset") -> DataFrame:
    """Launch records bound from JSON messages of the launch topic.

    Fields match by exact name; a value that does not fit its type is null.
    The topic offset becomes ``msg_offset``.
    """
    from shoplens.schemas import STARTUP_LOGS

    fields = [f for f in STARTUP_LOGS.fields if f.name != "msg_offset"]
    ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in fields)
    rec = F.from_json(F.col(value_col), ddl)
    return messages.select(F.col(offset_col).alias("msg_offset"), *[rec[f.name].alias(f.name) for f in fields])


def with_log_time(df: DataFrame, tz: str = "UTC") -> DataFrame:
    """Adds ``log_date`` and ``log_hour`` from ``ts``."""
    return df.withColumn("log_date", ms_to_date(F.col("ts"), tz)).withColumn(
        "log_hour", ms_to_hour(F.col("ts"), tz)
    )


def is_valid_launch() -> Column:
    return F.col("mid").isNotNull() & F.col("ts").isNotNull()


def days_filter(days: list[str], tz: str = "UTC") -> Column:
    """A ``ts`` range covering the given days, for Parquet min/max pruning.

    Only a pre-filter: callers still compare ``log_date``. For zones other
    than UTC the range is widened by a day on each side.
    """
    import datetime

    parsed = sorted(datetime.date.fromisoformat(d) for d in days)
    margin = 0 if tz.upper() in ("UTC", "Z", "GMT", "+00:00") else 1
    epoch = datetime.date(1970, 1, 1)
    lo = ((parsed[0] - epoch).days - margin) * MS_PER_DAY
    hi = ((parsed[-1] - epoch).days + 1 + margin) * MS_PER_DAY
    return (F.col("ts") >= F.lit(lo)) & (F.col("ts") < F.lit(hi))


def valid_launches(
    startup_logs: DataFrame, tz: str = "UTC", dedupe: bool = True, days: list[str] | None = None
) -> DataFrame:
    """Launches with a device and a time, with log date and hour.

    ``dedupe`` removes redelivered copies (one shuffle on ``msg_offset``); turn
    it off when the consumer is insensitive to copies. ``days`` restricts the
    scan to launches of those days, with a ``ts`` range pushed to the scan.
    """
    df = startup_logs.select(*LAUNCH_COLUMNS).where(is_valid_launch())
    if days:
        df = df.where(days_filter(days, tz))
    if dedupe:
        df = df.dropDuplicates(["msg_offset"])
    df = with_log_time(df, tz)
    if days:
        df = df.where(F.col("log_date").isin(*[F.lit(d).cast("date") for d in days]))
    return df


def launch_rejects(startup_logs: DataFrame) -> DataFrame:
    """One row per distinct rejected message with its reason.

    ``missing_mid`` comes before ``missing_ts`` when both are absent.
    """
    reason = F.when(F.col("mid").isNull(), F.lit("missing_mid")).otherwise(F.lit("missing_ts"))
    return (
        startup_logs.select(*LAUNCH_COLUMNS)
        .where(~is_valid_launch())
        .dropDuplicates(["msg_offset"])
        .withColumn("reason", reason)
    )


TIME_COLUMNS = {"mid", "log_date", "ts", "log_hour"}


def first_launches(
    launches: DataFrame, keep_offset: bool = False, columns: list[str] | None = None, tz: str = "UTC"
) -> DataFrame:
    """Each device's first launch of each day: lowest ``ts``, then lowest offset.

    Input may hold redelivered copies; they cannot change the choice.
    ``columns`` limits the carried fields to what the caller needs. When only
    time fields are needed, the first launch is ``min(ts)`` per device and day
    (a hash aggregate on one long) and its hour is derived from that time.
    """
    if columns is not None and set(columns) <= TIME_COLUMNS:
        firsts = launches.groupBy("mid", "log_date").agg(F.min("ts").alias("ts"))
        if "log_hour" in columns:
            firsts = firsts.withColumn("log_hour", ms_to_hour(F.col("ts"), tz))
        return firsts.select(*columns)
    payload = [c for c in (columns if columns is not None else DAU_COLUMNS) if c not in ("mid", "log_date", "ts")]
    picked = first_per_key(
        launches.select("mid", "log_date", "ts", "msg_offset", *payload),
        ["mid", "log_date"],
        ["ts", "msg_offset"],
    )
    if columns is not None:
        return picked.select("mid", "log_date", *[c for c in columns if c not in ("mid", "log_date")])
    cols = (["msg_offset"] if keep_offset else []) + DAU_COLUMNS
    return picked.select(*cols)


def dau_rows(
    startup_logs: DataFrame, tz: str = "UTC", columns: list[str] | None = None, days: list[str] | None = None
) -> DataFrame:
    """The daily-active-device rows of a launch table (optionally only some days/fields)."""
    return first_launches(valid_launches(startup_logs, tz, dedupe=False, days=days), columns=columns, tz=tz)


def first_arrivals(launches: DataFrame) -> DataFrame:
    """Each device's first-arrived launch of each day: lowest ``msg_offset``.

    Same rows per day as :func:`first_launches`; ``ts`` and hour may differ.
    This is the rule a stream can apply with state dropped once a day closes.
    """
    picked = first_per_key(
        launches.select(*LAUNCH_COLUMNS, "log_date", "log_hour"),
        ["mid", "log_date"],
        ["msg_offset"],
    )
    return picked.select(*DAU_COLUMNS)


def exclude_seen_as_of(batch: DataFrame, seen: DataFrame, as_of: str) -> DataFrame:
    """Drops batch launches of devices in the seen set of wall-clock day ``as_of``.

    The launch's own date plays no part, which is how a set keyed by the
    processing day behaves just after midnight.
    """
    seen_today = seen.where(F.col("log_date") == F.lit(as_of).cast("date")).select("mid").distinct()
    return join_hot_split(batch, seen_today, ["mid"], "left_anti")


def exclude_seen_by_day(batch: DataFrame, seen: DataFrame) -> DataFrame:
    """Drops batch launches whose device was already seen on the launch's own day."""
    seen_days = seen.select("mid", "log_date").distinct()
    return join_hot_split(batch, seen_days, ["mid", "log_date"], "left_anti")


def seen_devices(launches: DataFrame) -> DataFrame:
    """The per-day seen set: distinct ``(log_date, mid)``."""
    return launches.select("log_date", "mid").distinct()


def device_history(launches: DataFrame) -> DataFrame:
    """Per device: first and last launch time, first date and launch count.

    ``launches`` must be de-duplicated for the count to hold.
    """
    return (
        launches.groupBy("mid")
        .agg(
            F.min("ts").alias("first_ts"),
            F.count("*").alias("launches"),
            F.max("ts").alias("last_ts"),
        )
        .select("mid", "first_ts", ms_to_date(F.col("first_ts")).alias("first_date"), "launches", "last_ts")
    )


def merge_device_history(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Combines two device histories over disjoint launches without losing any."""
    both = stored.unionByName(new)
    return (
        both.groupBy("mid")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.sum("launches").alias("launches"),
            F.max("last_ts").alias("last_ts"),
        )
        .select("mid", "first_ts", ms_to_date(F.col("first_ts")).alias("first_date"), "launches", "last_ts")
    )


def first_days(launches: DataFrame, key: str = "mid") -> DataFrame:
    """Each key's earliest ``log_date`` over all its launches (nulls skipped)."""
    return launches.where(F.col(key).isNotNull()).groupBy(key).agg(F.min("log_date").alias("first_date"))


def new_per_day(launches: DataFrame, key: str = "mid", out: str = "new_devices") -> DataFrame:
    """Number of keys whose first day is each date."""
    return (
        first_days(launches, key)
        .groupBy(F.col("first_date").alias("log_date"))
        .agg(F.count("*").alias(out))
    )
