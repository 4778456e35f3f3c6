"""Behaviour events: clicks, coupons, carts, favourites and comments.

Events come from the event topic (typed columns) or straight from the intake's
JSON bodies. Redelivered copies share ``msg_offset`` and are counted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.jsonlog import is_object, typed_record
from shoplens.functions.timecols import ms_to_date, ms_to_hour

EVENT_TEXT_FIELDS = ["type", "mid", "uid", "os", "appid", "area", "evid"]
EVENT_INT_FIELDS = ["pgid", "npgid", "itemid"]
EVENT_RECORD_DDL = ", ".join([f"{f} string" for f in EVENT_TEXT_FIELDS] + [f"{f} int" for f in EVENT_INT_FIELDS])


def valid_events(
    event_logs: DataFrame, columns: list[str] | None = None, tz: str = "UTC", dedupe: bool = True
) -> DataFrame:
    """Distinct messages with a time, plus ``event_date`` and ``event_hour``.

    ``dedupe=False`` leaves redelivered copies in, for results that they cannot change.

    ``columns`` prunes the scan to what the caller needs (``msg_offset`` and
    ``ts`` are always kept).
    """
    keep = ["msg_offset", "ts"] + [c for c in (columns or []) if c not in ("msg_offset", "ts")]
    df = event_logs.select(*keep).where(F.col("ts").isNotNull())
    if dedupe:
        df = df.dropDuplicates(["msg_offset"])
    return df.withColumn("event_date", ms_to_date(F.col("ts"), tz)).withColumn(
        "event_hour", ms_to_hour(F.col("ts"), tz)
    )


def events_from_log_lines(log_lines: DataFrame) -> DataFrame:
    """Typed events from raw intake bodies: JSON objects whose type is not 'startup'.

    Text fields keep the JSON value as text; page and item ids are integers or
    null. ``ts`` is the intake stamp (``received_ms``) whatever the body says.
    """
    rec = typed_record(F.col("body"), EVENT_RECORD_DDL)
    objects = log_lines.where(is_object(F.col("body"))).select("line_id", "received_ms", rec.alias("r"))
    events = objects.where(F.coalesce(F.col("r.type") != F.lit("startup"), F.lit(True)))
    return events.select(
        "line_id",
        *[F.col(f"r.{f}").alias(f) for f in EVENT_TEXT_FIELDS + EVENT_INT_FIELDS],
        F.col("received_ms").alias("ts"),
        ms_to_date(F.col("received_ms")).alias("event_date"),
    )
