"""Every version of every shop row, with the time from which and until which it held.

Changes are stored as they come. A version ends when the next change of the same row begins, so it
is closed as soon as that change is stored, in whatever order changes arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType, StructField, StructType

from shoplens.functions.masking import mask_phone
from shoplens.operators import changes as C
from shoplens.schemas import CHANGE_ENTRIES
from shoplens.sources.appended import AppendedTable
from shoplens.streaming.runner import start

CHANGES = StructType(
    [StructField("seq", LongType()), StructField("row_index", IntegerType()), StructField("db_name", StringType()),
     StructField("table_name", StringType()), StructField("row_id", StringType()), StructField("exec_ms", LongType()),
     StructField("deleted", BooleanType()), StructField("after", CHANGE_ENTRIES["rows"].dataType.elementType["after"].dataType)]
)


def change_table(root: str) -> AppendedTable:
    return AppendedTable(f"{root}/changes", CHANGES, ["seq", "row_index"], ["exec_ms"])


def row_changes(entries: DataFrame, pattern: str) -> DataFrame:
    """One row per inserted, updated or deleted row with an id, of tables whose ``db.table`` matches ``pattern``; phone numbers masked."""
    wanted = (F.col("entry_type") == "ROWDATA") & F.col("event_type").isin("INSERT", "UPDATE", "DELETE")
    images = entries.where(wanted & C.table_matches(F.col("db_name"), F.col("table_name"), pattern)).select(
        "seq", "exec_ms", "db_name", "table_name", (F.col("event_type") == "DELETE").alias("deleted"),
        F.posexplode("rows").alias("row_index", "image"),
    )
    masked = lambda x: F.when(x["name"] == "consignee_tel", mask_phone(x["value"])).otherwise(x["value"])
    named = F.filter("image.after", lambda x: x["name"].isNotNull())
    after = F.transform(C.last_wins(named), lambda x: F.struct(x["name"].alias("name"), masked(x).alias("value")))
    rows = images.withColumn("row_id", C.image_value(F.col("image.after"), "id")).withColumn("after", after)
    return rows.where(F.col("row_id").isNotNull()).select(*CHANGES.names)


def start_history(spark: SparkSession, entries: DataFrame, root: str, pattern: str = r"shop\..*", trigger: str = "5 seconds"):
    """Starts storing the changes of a stream of change entries."""
    return start(
        entries, lambda df, bid: change_table(root).append(row_changes(df, pattern), bid), f"{root}/_checkpoint", trigger, "history"
    )


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """One row per version, deleted rows ending their last one."""
    same_row = Window.partitionBy("db_name", "table_name", "row_id").orderBy("seq", "row_index")
    versions = change_table(root).read(spark).withColumn("valid_to", F.lead("exec_ms").over(same_row)).where(~F.col("deleted"))
    return versions.select(
        "seq", "row_index", "db_name", "table_name", "row_id", F.col("exec_ms").alias("valid_from"), "valid_to",
        F.map_from_entries("after").alias("values"),
    )


def read_as_of(spark: SparkSession, root: str, at_ms: int) -> DataFrame:
    """The rows of all tables as they stood at a time."""
    held = (F.col("valid_from") <= at_ms) & (F.col("valid_to").isNull() | (F.col("valid_to") > at_ms))
    return read_history(spark, root).where(held)
