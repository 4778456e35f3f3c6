"""Stored tables that micro-batches only add to: the row that counts for a key is picked when reading.

Each batch writes partitions of its own, so a batch that is replayed after a stop replaces what its
first attempt left. Repeated rows change nothing. Files add up until someone compacts them; a table
format with ``MERGE`` can take over both calls, ``append`` and ``read``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from shoplens.operators.ranking import first_per_key, last_per_key
from shoplens.session import path_exists
from shoplens.sources.sinks import write_batch_scoped


@dataclass(frozen=True)
class AppendedTable:
    """A table at ``root`` that keeps, per ``keys``, the row with the largest ``order`` (``keep="first"``: smallest).

    ``day`` names the partition column. If it is one of ``keys``, a report on one day reads that day
    alone; if rows of a key may lie on several days, all days are read to pick one of them.
    """

    root: str
    schema: StructType
    keys: Sequence[str]
    order: Sequence[str]
    keep: str = "last"
    day: str | None = None

    def _pick(self, rows: DataFrame) -> DataFrame:
        return (first_per_key if self.keep == "first" else last_per_key)(rows, self.keys, self.order)

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Store one micro-batch, one row per key."""
        write_batch_scoped(self._pick(rows.select(*self.schema.names)), self.root, batch_id, [self.day] if self.day else [])

    def rows(self, spark: SparkSession, days: Sequence | None = None, before: int | None = None) -> DataFrame:
        """Stored rows, of which several may share a key: only those on ``days`` and of batches earlier than ``before``, if given."""
        if not path_exists(spark, self.root):
            return spark.createDataFrame([], self.schema)
        found = spark.read.schema(StructType([*self.schema.fields]).add("batch_id", LongType())).parquet(self.root)
        if days is not None:
            found = found.where(F.col(self.day).isin([F.lit(str(d)).cast("date") for d in days]))
        if before is not None:
            found = found.where(F.col("batch_id") < before)
        return found.select(*self.schema.names)

    def read(self, spark: SparkSession, columns: Sequence[str] | None = None) -> DataFrame:
        """The table as it stands now; naming the needed ``columns`` spares reading and shuffling the others."""
        rows = self.rows(spark)
        if columns is not None:
            rows = rows.select(*dict.fromkeys([*self.keys, *self.order, *columns]))
        return self._pick(rows).select(*(columns or self.schema.names))
