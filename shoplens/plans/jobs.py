"""Jobs that maintain stored tables, each returning the table it leaves behind.

Every job writes under a fresh run folder inside the shared work folder
(``spark.checkpoint.dir``), runs its micro-batches or merges, and returns a
DataFrame over the written table. Streams read the given table as a file
stream and process everything present before returning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from shoplens.operators import device_sets
from shoplens.operators import documents as D
from shoplens.operators import launches as L
from shoplens.operators import messages as M
from shoplens.operators import orders as O
from shoplens.operators.selection import lower_median
from shoplens.plans import sales as sales_plans
from shoplens.schemas import CHANGE_ENTRIES, DAU_COLUMNS, ORDER_DETAIL, ORDER_INFO, STARTUP_LOGS
from shoplens.session import run_dir
from shoplens.sources.appended import AppendedTable
from shoplens.sources.sinks import sink_projection
from shoplens.sources.tables import read_table, stream_table
from shoplens.streaming import dau as dau_stream_job
from shoplens.streaming import closing, coupons, details, devices, events, history, intake, mirror, orders, publish, seen, tap
from shoplens.streaming.runner import AVAILABLE, finish

SEEN_DEVICES = StructType([StructField("log_date", DateType()), StructField("mid", StringType())])
MOVIES = StructType(
    [StructField("doc_id", StringType()), StructField("movie_name", StringType()), StructField("write_seq", LongType())]
)


def dau_stream(spark: SparkSession, folder: str, upper: bool = False) -> DataFrame:
    """The DAU table after streaming every launch through the DAU job.

    ``upper`` names its columns as SQL stores do that fold names to upper case.
    """
    store = dau_stream_job.run_dau_stream(spark, folder, dau_stream_job.DauStore(run_dir(spark, "dau")))
    return sink_projection(dau_stream_job.read_dau(spark, store), DAU_COLUMNS, upper)


def stream_hourly_dau(spark: SparkSession, folder: str) -> DataFrame:
    """Per-hour first-launch counts the DAU job keeps current."""
    store = dau_stream_job.run_dau_stream(spark, folder, dau_stream_job.DauStore(run_dir(spark, "dau")))
    dau_stream_job.write_hourly(spark, store)
    return dau_stream_job.read_hourly(spark, store)


def dau_backfill(spark: SparkSession, folder: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """The DAU table partitions of days in range, rebuilt from all stored launches."""
    store = dau_stream_job.DauStore(run_dir(spark, "dau-backfill"))
    dau_stream_job.backfill_dau(spark, read_table(spark, folder, "startup_logs"), store, start, end)
    return dau_stream_job.read_dau(spark, store)


def upsert_dau(spark: SparkSession, folder: str, cut: int | None = None) -> DataFrame:
    """Stores first launches up to offset ``cut``, then merges the later batch in.

    ``cut`` defaults to the lower median offset of valid launches.
    """
    valid = L.valid_launches(read_table(spark, folder, "startup_logs"), dedupe=False)
    if cut is None:
        cut = lower_median(valid.select("msg_offset").distinct(), "msg_offset")
    store = dau_stream_job.DauStore(run_dir(spark, "dau-upsert"))
    for load, part in enumerate((valid.where(F.col("msg_offset") <= cut), valid.where(F.col("msg_offset") > cut))):
        store.dau.append(part, load)
    return dau_stream_job.read_dau(spark, store)


def _midpoint(df: DataFrame, column: str) -> int:
    """Middle of a column's value range (one aggregate); splits a table into two loads."""
    lo, hi = df.agg(F.min(column), F.max(column)).first()
    return 0 if lo is None else (lo + hi) // 2


def merge_seen_devices(spark: SparkSession, folder: str) -> DataFrame:
    """The per-day seen set written by merging launches in two loads (idempotent)."""
    valid = L.valid_launches(read_table(spark, folder, "startup_logs"), dedupe=False)
    cut = _midpoint(valid, "msg_offset")
    table = AppendedTable(f"{run_dir(spark, 'seen')}/seen_devices", SEEN_DEVICES, ["log_date", "mid"], [], day="log_date")
    for load, part in enumerate((valid.where(F.col("msg_offset") <= cut), valid.where(F.col("msg_offset") > cut))):
        table.append(part, load)
    return table.read(spark)


def device_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Device history built from earlier launches, then merged with the later ones."""
    valid = L.valid_launches(read_table(spark, folder, "startup_logs"))
    cut = _midpoint(valid, "msg_offset")
    path = f"{run_dir(spark, 'first-seen')}/device_history"
    L.device_history(valid.where(F.col("msg_offset") <= cut)).write.parquet(path)
    stored = spark.read.parquet(path)
    merged = L.merge_device_history(stored, L.device_history(valid.where(F.col("msg_offset") > cut)))
    out = f"{path}-merged"
    merged.write.parquet(out)
    return spark.read.parquet(out).select("mid", "first_ts", "first_date", "launches", "last_ts")


def stream_new_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Per-day new-device counts kept by the streaming job."""
    store = devices.run_new_devices(spark, folder, devices.DeviceStore(run_dir(spark, "new-devices")))
    return devices.write_new_devices(spark, store)


def gmv_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The order table after streaming the order topic through the GMV job."""
    store = orders.run_gmv_stream(spark, folder, orders.OrderStore(run_dir(spark, "gmv")))
    return orders.read_orders(spark, store)


def stream_hourly_gmv(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and value per creation hour kept by the GMV job."""
    store = orders.run_gmv_stream(spark, folder, orders.OrderStore(run_dir(spark, "gmv")))
    return orders.read_hourly_gmv(spark, store)


def change_feed_to_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The order table after streaming the change feed through the capture job."""
    store = orders.run_change_feed(spark, folder, orders.OrderStore(run_dir(spark, "capture")))
    return orders.read_orders(spark, store)


def order_capture(spark: SparkSession, folder: str, subscription: str | None = None) -> DataFrame:
    """Order messages the capture job published to the order topic.

    ``subscription`` is a regular expression for the ``db.table`` names to listen to (default: all).
    """
    store = orders.run_capture(spark, folder, orders.OrderStore(run_dir(spark, "capture")), subscription=subscription)
    topic = spark.read.schema("seq long, row_index int, order_id string, value string").parquet(store.topic)
    return topic.select("seq", "row_index", "order_id", "value")


def stream_event_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly event counts per kind kept by the event job."""
    store = events.run_event_counts(spark, folder, events.EventStore(run_dir(spark, "events")))
    return events.read_event_counts(spark, store)


def tap_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw launch message as the tap recorded it."""
    root = run_dir(spark, "tap")
    out = tap.run_file_tap(spark, folder, f"{root}/messages", f"{root}/_checkpoint")
    cols = ["msg_offset", "mid", "uid", "appid", "area", "os", "ch", "type", "vs", "ts"]
    return spark.read.parquet(out).select(*cols)


def log_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Messages the intake job routed to the two topics (archive and rejects written too)."""
    store = intake.run_intake(spark, folder, intake.IntakeStore(run_dir(spark, "intake")))
    return intake.read_topics(spark, store)


def parse_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed orders written with their rejects; returns the parsed table."""
    root = run_dir(spark, "parse-orders")
    messages = read_table(spark, folder, "order_info")
    O.order_rejects(messages).write.parquet(f"{root}/rejects")
    O.parse_orders(messages).write.parquet(f"{root}/orders")
    return spark.read.parquet(f"{root}/orders")


def parse_startup_logs(spark: SparkSession, folder: str, tz: str = "UTC") -> DataFrame:
    """Parsed launches written with their rejects; dates and hours are those of ``tz``. Returns the parsed table."""
    root = run_dir(spark, "parse-launches")
    launches = read_table(spark, folder, "startup_logs")
    L.launch_rejects(launches).write.parquet(f"{root}/rejects")
    cols = L.LAUNCH_COLUMNS + ["log_date", "log_hour"]
    L.valid_launches(launches, tz).select(*cols).write.partitionBy("log_date").parquet(f"{root}/launches")
    return spark.read.parquet(f"{root}/launches").select(*cols)


def sale_detail(spark: SparkSession, folder: str) -> DataFrame:
    """The sale detail table, written partitioned by ``dt``."""
    path = f"{run_dir(spark, 'sale-detail')}/sale_detail"
    detail = sales_plans.sale_detail(spark, folder)
    detail.write.partitionBy("dt").parquet(path)
    return spark.read.parquet(path).select(*detail.columns)


def upsert_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The movie collection keyed by id; later writes are added to it, and readers take the last one per id."""
    movies = AppendedTable(f"{run_dir(spark, 'movies')}/collection", MOVIES, ["doc_id"], ["write_seq"])
    movies.append(D.upserted(read_table(spark, folder, "movie_writes")), 0)
    return movies.read(spark)


def index_movie_writes(spark: SparkSession, folder: str) -> DataFrame:
    """The whole movie collection table after all index requests."""
    path = f"{run_dir(spark, 'movies')}/collection"
    D.collection(read_table(spark, folder, "movie_writes")).write.parquet(path)
    return spark.read.parquet(path).select("doc_id", "movie_name", "write_seq", "source")


def append_documents(spark: SparkSession, folder: str) -> DataFrame:
    """New documents for id-less writes, appended to a collection table."""
    path = f"{run_dir(spark, 'movies')}/appended"
    D.appended(read_table(spark, folder, "movie_writes")).write.mode("append").parquet(path)
    return spark.read.parquet(path).select("write_seq", "doc_id", "movie_name")


def order_mirror(spark: SparkSession, folder: str) -> DataFrame:
    """The shop's order table as it stands after every insert, update and delete of the change feed."""
    root = run_dir(spark, "order-mirror")
    mirror.run_order_mirror(spark, folder, root)
    return mirror.read_mirror(spark, root)


def coupon_alerts(spark: SparkSession, folder: str, min_users: int = 3) -> DataFrame:
    """Devices on which at least ``min_users`` users collected coupons within an hour, found while events stream in."""
    root = run_dir(spark, "coupon-alerts")
    coupons.run_coupon_alerts(spark, folder, root, min_users)
    return coupons.read_alerts(spark, root)


def publish_topics(spark: SparkSession, folder: str, servers: str | None = None) -> DataFrame:
    """Every stamped app log and inserted order sent to its topic, on the brokers ``servers`` if given."""
    root = run_dir(spark, "publish")
    publish.run_publish(spark, folder, root, servers)
    return publish.read_sent(spark, root)


def rejected_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Log lines and inserted orders that intake refuses, stored with the reason and their original text.

    Change entries that can't be read are stored beside them, in ``undecodable``.
    """
    root = run_dir(spark, "rejected")
    entries = read_table(spark, folder, "change_entries")
    orders.undecodable_entries(entries).write.parquet(f"{root}/undecodable")
    refused = M.refused_logs(read_table(spark, folder, "log_lines")).unionByName(M.refused_orders(entries))
    refused.write.parquet(f"{root}/messages")
    return spark.read.parquet(f"{root}/messages")


def late_dau_repair(spark: SparkSession, folder: str, grace_minutes: int = 60) -> DataFrame:
    """Each day's active devices as published ``grace_minutes`` after its end, and corrected by launches that arrived later."""
    store = closing.ClosedDays(run_dir(spark, "closed-days"))
    launches = stream_table(spark, folder, "startup_logs", STARTUP_LOGS)
    arrivals = read_table(spark, folder, "launch_arrivals")
    finish(closing.start_closing(spark, launches, store, grace_minutes, arrivals, AVAILABLE))
    return closing.read_closed_days(spark, store)


def seen_devices_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, devices that the stream's state takes for counted next to those stored; missing ones are listed beside them."""
    root = run_dir(spark, "counted-devices")
    finish(seen.start_counted_devices(spark, stream_table(spark, folder, "startup_logs", STARTUP_LOGS), root, AVAILABLE))
    seen.missing_devices(spark, root).write.partitionBy("log_date").parquet(f"{root}/missing")
    return seen.audit_days(spark, root)


def stream_sale_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Every order line with its order's values, joined while both stream in."""
    root = run_dir(spark, "stream-sale-detail")
    lines = stream_table(spark, folder, "order_detail", ORDER_DETAIL)
    finish(*details.start_details(spark, lines, stream_table(spark, folder, "order_info", ORDER_INFO), root, AVAILABLE))
    return details.read_details(spark, root)


def table_history(spark: SparkSession, folder: str, pattern: str = r"shop\..*") -> DataFrame:
    """Every version of every row of the tables whose ``db.table`` matches ``pattern``, with the time it held."""
    root = run_dir(spark, "table-history")
    finish(history.start_history(spark, stream_table(spark, folder, "change_entries", CHANGE_ENTRIES), root, pattern, AVAILABLE))
    return history.read_history(spark, root)


def rolling_active_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Exact numbers of devices active on each day and in the 7 and 30 days up to it, from stored bitmaps of each day."""
    root = run_dir(spark, "device-bitmaps")
    active = L.valid_launches(read_table(spark, folder, "startup_logs"), dedupe=False)
    device_sets.device_numbers(active).write.parquet(f"{root}/numbers")
    daily = device_sets.daily_bitmaps(active, spark.read.parquet(f"{root}/numbers"))
    daily.write.partitionBy("log_date").parquet(f"{root}/days")
    stored = spark.read.schema("block long, devices binary, log_date date").parquet(f"{root}/days")
    return device_sets.active_in_ranges(stored, {"dau": 1, "active_7d": 7, "active_30d": 30})


def device_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated devices that the week up to each day gained, kept and lost, from a stored sketch of each day."""
    path = f"{run_dir(spark, 'device-sketches')}/days"
    active = L.valid_launches(read_table(spark, folder, "startup_logs"), dedupe=False)
    device_sets.daily_sketches(active).write.parquet(path)
    return device_sets.turnover(spark.read.parquet(path))
