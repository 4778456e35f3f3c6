"""Log intake: stamp each received body with the collector clock and route it.

Accepted bodies are JSON objects. Each becomes one message for exactly one
topic ('startup' or 'event') and one archive line under its UTC receive date.
Everything else goes to rejects with reason ``not_json_object``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.jsonlog import object_fields, route, stamp
from shoplens.functions.timecols import ms_to_date


def stamp_and_route(log_lines: DataFrame) -> DataFrame:
    """``line_id``, ``topic``, ``log_date``, ``value`` for every accepted body."""
    parsed = log_lines.select("line_id", "received_ms", object_fields(F.col("body")).alias("f"))
    return parsed.where(F.col("f").isNotNull()).select(
        "line_id",
        route(F.col("f")).alias("topic"),
        ms_to_date(F.col("received_ms")).alias("log_date"),
        stamp(F.col("f"), F.col("received_ms")).alias("value"),
    )


def intake_rejects(log_lines: DataFrame) -> DataFrame:
    """Bodies that are empty, malformed, or JSON but not an object."""
    return (
        log_lines.where(object_fields(F.col("body")).isNull())
        .select("line_id", "received_ms", "body")
        .withColumn("reason", F.lit("not_json_object"))
    )
