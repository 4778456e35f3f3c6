"""Which fields and value types app logs carry, so that changes in the app are noticed."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TYPES = {str: "string", int: "number", float: "number", bool: "boolean", dict: "object", list: "array"}


def _refuse(name: str) -> None:
    raise ValueError(f"{name} isn't JSON")


def fields_of(body: str | None) -> set[tuple[str, str]] | None:
    """Path and type of every field of a JSON object, nested ones too; null values count nowhere.

    None unless the text is one JSON object. If a name repeats, the last value counts.
    """
    try:
        log = json.loads(body or "", parse_constant=_refuse)
    except (ValueError, RecursionError):
        return None
    if not isinstance(log, dict):
        return None
    found, todo = set(), [("", log | {"ts": 0})]  # intake sets ts to the time of receipt
    while todo:
        path, inside = todo.pop()
        for name, value in inside.items():
            if value is not None:
                found.add((path + name, TYPES[type(value)]))
            if isinstance(value, dict):
                todo.append((f"{path}{name}.", value))
    return found


def daily_fields(bodies: DataFrame) -> DataFrame:
    """``log_date``, ``field``, ``type``, ``logs``: how many of a day's ``body`` texts hold a field with a type."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Counter(
                (day, *f) for day, body in zip(batch["log_date"].to_pylist(), batch["body"].to_pylist()) for f in fields_of(body) or ()
            )
            rows = [(*key, n) for key, n in counts.items()]
            columns = zip(*rows) if rows else [[]] * 4
            kinds = (pa.date32(), pa.string(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["log_date", "field", "type", "logs"])

    found = bodies.select("log_date", "body").mapInArrow(work, "log_date date, field string, type string, logs long")
    return found.groupBy("log_date", "field", "type").agg(F.sum("logs").alias("logs"))


def with_changes(fields: DataFrame) -> DataFrame:
    """``fields`` with ``change``: ``new_field`` or ``new_type`` on the first day that has it, else null."""
    first = F.min("log_date")
    of_field, of_type = (first.over(Window.partitionBy(*by)) for by in (["field"], ["field", "type"]))
    day = F.col("log_date")
    return fields.select("*", F.when(day == of_field, "new_field").when(day == of_type, "new_type").alias("change"))
