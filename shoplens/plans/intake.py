"""Collector intake over received log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.timecols import ms_to_date
from shoplens.operators import intake as I
from shoplens.operators.log_fields import daily_fields, with_changes
from shoplens.sources.tables import read_table


def log_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Stamped, routed messages: one row per accepted log line."""
    return I.stamp_and_route(read_table(spark, folder, "log_lines"))


def intake_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Log lines that are not JSON objects."""
    return I.intake_rejects(read_table(spark, folder, "log_lines"))


def log_field_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Fields and value types of each day's app logs, marked where they appear for the first time."""
    logs = read_table(spark, folder, "log_lines").select(ms_to_date(F.col("received_ms")).alias("log_date"), "body")
    return with_changes(daily_fields(logs))
