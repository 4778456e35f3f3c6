"""Device and user activity from the launch topic.

Every query takes ``(spark, folder)``, reads the launch table under ``folder``
and returns a lazy DataFrame. Date-like parameters are ``yyyy-MM-dd`` strings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.operators import launches as L
from shoplens.operators.delays import exact_percentiles
from shoplens.operators.joins import broadcast_if_small
from shoplens.operators.ranking import first_per_key
from shoplens.operators.reports import cumulative_by_hour
from shoplens.operators.selection import lower_median
from shoplens.operators.sessions import sessions_per_day
from shoplens.sources.sinks import replace_partitions
from shoplens.sources.tables import read_table

DEFAULT_DAY = "2024-03-08"
# Sketch size of the distinct-device estimates: 2^14 buckets, about 0.8% error.
SKETCH_LG_K = 14


def _launch_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "startup_logs")


def parse_startup_logs(spark: SparkSession, folder: str, tz: str = "UTC") -> DataFrame:
    """Typed launches with date and hour in ``tz``; one row per distinct message."""
    return L.valid_launches(_launch_table(spark, folder), tz).select(*L.LAUNCH_COLUMNS, "log_date", "log_hour")


def startup_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Launch messages set aside, with reason ``missing_mid`` or ``missing_ts``."""
    return L.launch_rejects(_launch_table(spark, folder))


def dau_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The daily-active-device table: each device's first launch of each day."""
    return L.dau_rows(_launch_table(spark, folder))


def launch_count(spark: SparkSession, folder: str) -> DataFrame:
    """Launches per day, redelivered copies once, repeated launches each time."""
    valid = L.valid_launches(_launch_table(spark, folder))
    return valid.groupBy("log_date").agg(F.count("*").alias("launches"))


def new_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Devices whose earliest launch date over the whole history is each day."""
    valid = L.valid_launches(_launch_table(spark, folder), dedupe=False)
    return L.new_per_day(valid, "mid", "new_devices")


def new_users(spark: SparkSession, folder: str) -> DataFrame:
    """Signed-in users whose earliest launch date is each day."""
    valid = L.valid_launches(_launch_table(spark, folder), dedupe=False)
    return L.new_per_day(valid, "uid", "new_users")


def device_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Per device: first launch time and date, number of launches, last launch time."""
    return L.device_history(L.valid_launches(_launch_table(spark, folder)))


def hourly_active(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct devices launching in each hour (a device counts in every hour it launches)."""
    valid = L.valid_launches(_launch_table(spark, folder), dedupe=False)
    return valid.groupBy("log_date", "log_hour").agg(F.countDistinct("mid").alias("devices"))


def cumulative_dau(spark: SparkSession, folder: str, d: str = DEFAULT_DAY) -> DataFrame:
    """Running count of day ``d``'s active devices through each of the 24 hours."""
    dau = L.dau_rows(_launch_table(spark, folder), columns=["log_date", "log_hour"], days=[d])
    hourly = dau.groupBy(F.col("log_hour").alias("hour")).agg(F.count("*").alias("n"))
    return cumulative_by_hour(hourly, "n", "dau_so_far")


def daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: distinct signed-in users, distinct devices and anonymous launches."""
    valid = L.valid_launches(_launch_table(spark, folder))
    return valid.groupBy("log_date").agg(
        F.countDistinct("uid").alias("users"),
        F.countDistinct("mid").alias("devices"),
        F.count_if(F.col("uid").isNull()).alias("anonymous_launches"),
    )


def dau_by_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Daily active devices by area, system, channel and version of the first launch."""
    return (
        L.dau_rows(_launch_table(spark, folder), columns=["log_date", "area", "os", "ch", "vs"])
        .groupBy("log_date", "area", "os", "ch", "vs")
        .agg(F.count("*").alias("dau"))
    )


def dau_by_province(spark: SparkSession, folder: str) -> DataFrame:
    """Daily active devices per province, matching the first launch's area code exactly."""
    provinces = broadcast_if_small(
        read_table(spark, folder, "provinces").select(F.col("area_code").alias("area"), "province_id", "name")
    )
    per_area = (
        L.dau_rows(_launch_table(spark, folder), columns=["log_date", "area"])
        .groupBy("log_date", "area")
        .agg(F.count("*").alias("dau"))
    )
    return (
        per_area.join(provinces, "area", "left")
        .groupBy("log_date", "province_id", "name")
        .agg(F.sum("dau").alias("dau"))
    )


def _hour_sketches(spark: SparkSession, folder: str) -> DataFrame:
    """One HLL sketch of device ids per (day, hour): mergeable, bounded in size."""
    valid = L.valid_launches(_launch_table(spark, folder), dedupe=False)
    return valid.groupBy("log_date", "log_hour").agg(F.hll_sketch_agg("mid", SKETCH_LG_K).alias("sketch"))


def approx_hourly_active(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct devices per hour from per-hour sketches."""
    return _hour_sketches(spark, folder).select(
        "log_date", "log_hour", F.hll_sketch_estimate("sketch").cast("double").alias("devices_estimate")
    )


def approx_dau_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct devices per day, merging the hourly sketches of the day."""
    return (
        _hour_sketches(spark, folder)
        .groupBy("log_date")
        .agg(F.hll_union_agg("sketch").alias("sketch"))
        .select("log_date", F.hll_sketch_estimate("sketch").cast("double").alias("dau_estimate"))
    )


def dau_backfill_rows(launches: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """First launches of days in ``[start, end]`` recomputed from all stored launches."""
    valid = L.valid_launches(launches, dedupe=False)
    if start:
        valid = valid.where(F.col("log_date") >= F.lit(start).cast("date"))
    if end:
        valid = valid.where(F.col("log_date") <= F.lit(end).cast("date"))
    return L.first_launches(valid)


def first_arrival_dau(spark: SparkSession, folder: str) -> DataFrame:
    """Daily active devices where the first-arrived launch (lowest offset) wins."""
    valid = L.valid_launches(_launch_table(spark, folder), dedupe=False)
    return L.first_arrivals(valid)


def dau_first_batch_rule(spark: SparkSession, folder: str) -> DataFrame:
    """Daily active devices as a micro-batch stream without cross-batch correction keeps them.

    ``launch_arrivals`` tells which micro-batch took each message. A device's row for a day is the
    earliest launch within the first batch that holds any launch of that device and day; an
    earlier launch arriving in a later batch does not replace it. The seen set is keyed by the
    launch's own day.
    """
    valid = L.valid_launches(_launch_table(spark, folder), dedupe=False)
    batches = read_table(spark, folder, "launch_arrivals").select("msg_offset", "batch_id")
    picked = first_per_key(
        valid.join(batches, "msg_offset").select("batch_id", *L.LAUNCH_COLUMNS, "log_date", "log_hour"),
        ["mid", "log_date"],
        ["batch_id", "ts", "msg_offset"],
    )
    return picked.select("batch_id", *L.LAUNCH_COLUMNS[1:], "log_date", "log_hour")


def _split(spark: SparkSession, folder: str, cut: int | None):
    valid = L.valid_launches(_launch_table(spark, folder))
    if cut is None:
        cut = lower_median(valid, "msg_offset")
    history = valid.where(F.col("msg_offset") <= F.lit(cut))
    batch = valid.where(F.col("msg_offset") > F.lit(cut))
    return history, batch


def exclude_seen_as_of(
    spark: SparkSession, folder: str, as_of: str = DEFAULT_DAY, cut: int | None = None
) -> DataFrame:
    """Batch launches (offset > cut) of devices not seen on wall-clock day ``as_of``."""
    history, batch = _split(spark, folder, cut)
    return L.exclude_seen_as_of(batch, L.seen_devices(history), as_of).select(
        *L.LAUNCH_COLUMNS, "log_date", "log_hour"
    )


def exclude_seen_by_record_day(spark: SparkSession, folder: str, cut: int | None = None) -> DataFrame:
    """Batch launches (offset > cut) whose device was not seen on the launch's own day."""
    history, batch = _split(spark, folder, cut)
    return L.exclude_seen_by_day(batch, L.seen_devices(history)).select(*L.LAUNCH_COLUMNS, "log_date", "log_hour")


def dedup_stage_counts(spark: SparkSession, folder: str, cut: int | None = None) -> DataFrame:
    """Launch rows of the batch after offset ``cut`` before and after each dedup step."""
    history, batch = _split(spark, folder, cut)
    after_seen = L.exclude_seen_by_day(batch, L.seen_devices(history))
    stages = [
        batch.agg(F.lit("input").alias("stage"), F.count("*").alias("row_count")),
        after_seen.agg(F.lit("after_seen").alias("stage"), F.count("*").alias("row_count")),
        after_seen.select("mid", "log_date")
        .distinct()
        .agg(F.lit("after_first").alias("stage"), F.count("*").alias("row_count")),
    ]
    return stages[0].unionByName(stages[1]).unionByName(stages[2])


def merge_seen_devices(spark: SparkSession, folder: str) -> DataFrame:
    """The per-day set of devices already counted, over all valid launches."""
    valid = L.valid_launches(_launch_table(spark, folder), dedupe=False)
    return L.seen_devices(valid)


def late_launches(spark: SparkSession, folder: str, lateness_ms: int = 3_600_000) -> DataFrame:
    """Launches arriving more than ``lateness_ms`` behind the largest earlier ``ts``.

    The high mark is a running maximum in offset order, computed in two levels
    so no task sees the whole stream: offsets are cut into blocks, each block's
    maximum is prefix-scanned over the (small) block table, and inside a block
    a window ordered by offset finishes the scan.
    """
    valid = (
        _launch_table(spark, folder)
        .select("msg_offset", "mid", "ts")
        .where(L.is_valid_launch())
        .dropDuplicates(["msg_offset"])
    )
    return running_high_mark(valid, lateness_ms)


# Rows per offset block of the running-maximum scan, and the block count limits.
ROWS_PER_BLOCK = 250_000
MIN_BLOCKS = 64
MAX_BLOCKS = 4_000_000


def running_high_mark(valid: DataFrame, lateness_ms: int) -> DataFrame:
    """Rows whose ``ts`` is over ``lateness_ms`` below the max ``ts`` of lower offsets.

    ``valid`` should hold distinct offsets (copies collapsed map-side first).
    Offsets are cut into equal-width blocks, about ``ROWS_PER_BLOCK`` rows each:
    the block maxima are prefix-scanned in one small window (one row per block),
    then a window inside each block, partitioned by block, finishes the scan.
    The join of the two shares the block partitioning, so only the small block
    table moves.
    """
    bounds = valid.agg(F.min("msg_offset"), F.max("msg_offset"), F.count("*")).first()
    lo, hi, n = bounds[0], bounds[1], bounds[2]
    if lo is None:
        return valid.select("msg_offset", "mid", "ts", F.lit(0).cast("long").alias("lateness_ms")).limit(0)
    blocks = min(MAX_BLOCKS, max(MIN_BLOCKS, n // ROWS_PER_BLOCK + 1))
    width = max(1, (hi - lo) // blocks + 1)
    blocked = valid.withColumn("block", F.floor((F.col("msg_offset") - F.lit(lo)) / F.lit(width)))
    block_max = blocked.groupBy("block").agg(F.max("ts").alias("block_max"))
    before = block_max.withColumn(
        "before_block",
        F.max("block_max").over(Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)),
    ).select("block", "before_block")
    in_block = Window.partitionBy("block").orderBy("msg_offset")
    scanned = (
        blocked.withColumn("prev_offset", F.lag("msg_offset").over(in_block))
        .withColumn("inside", F.max("ts").over(in_block.rowsBetween(Window.unboundedPreceding, -1)))
        .where(F.col("prev_offset").isNull() | (F.col("prev_offset") != F.col("msg_offset")))
        .join(before, "block", "left")
    )
    high = F.greatest(F.col("before_block"), F.col("inside"))
    return (
        scanned.withColumn("high_mark", high)
        .where(F.col("high_mark") - F.col("ts") > F.lit(lateness_ms))
        .select("msg_offset", "mid", "ts", (F.col("high_mark") - F.col("ts")).alias("lateness_ms"))
    )


def dau_retention(spark: SparkSession, folder: str, gaps: tuple[int, ...] = (1, 7)) -> DataFrame:
    """Share of each day's active devices that are active again ``k`` days later.

    One row per (log_date, days_later) for each day with active devices and
    each gap in ``gaps``. The active sets are distinct (device, day) pairs; a
    device-day is matched with the same device ``k`` days on by an equi-join on
    (device, target day), so each pair is looked up once. Days whose target lies
    past the last day with launches have no retention yet: null.
    """
    active = L.seen_devices(L.valid_launches(_launch_table(spark, folder), dedupe=False))
    targets = active.select(
        "mid", "log_date", F.explode(F.array(*[F.lit(k) for k in gaps])).alias("days_later")
    ).withColumn("target", F.date_add("log_date", F.col("days_later")))
    later = active.select("mid", F.col("log_date").alias("target"), F.lit(True).alias("back"))
    last = active.agg(F.max("log_date")).first()[0]
    known = F.date_add("log_date", F.col("days_later")) <= F.lit(last)
    joined = targets.join(later, ["mid", "target"], "left")
    return joined.groupBy("log_date", "days_later").agg(F.count("*").alias("active"), F.count("back").alias("back")).select(
        "log_date", "days_later", "active",
        F.when(known, F.col("back")).alias("retained"),
        F.when(known, F.col("back") / F.col("active")).alias("retention"),
    )


def write_hour_sketches(spark: SparkSession, folder: str, path: str, days: list[str] | None = None) -> None:
    """Stores one device sketch per (day, hour) in a day-partitioned table.

    Only the given days (or all) are rewritten, so a daily job adds the new
    day and long histories are never rescanned for estimates.
    """
    valid = L.valid_launches(_launch_table(spark, folder), dedupe=False, days=days)
    sketches = valid.groupBy("log_date", "log_hour").agg(F.hll_sketch_agg("mid", SKETCH_LG_K).alias("sketch"))
    replace_partitions(sketches, path, "log_date")


def approx_active_over_range(spark: SparkSession, path: str, start: str, end: str) -> DataFrame:
    """Estimated distinct devices active on any day in ``[start, end]``, from stored sketches."""
    stored = spark.read.parquet(path).where(
        (F.col("log_date") >= F.lit(start).cast("date")) & (F.col("log_date") <= F.lit(end).cast("date"))
    )
    return stored.agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("devices_estimate"))


def sessions_per_device(spark: SparkSession, folder: str, gap_minutes: int = 30) -> DataFrame:
    """Sessions of each device and day; a silence of more than ``gap_minutes`` ends a session."""
    valid = L.valid_launches(read_table(spark, folder, "startup_logs"))
    return sessions_per_day(valid, gap_minutes * 60_000)


def launch_delay_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Median, 95th percentile and maximum of the time that launches of each day took to reach the topic."""
    valid = L.valid_launches(read_table(spark, folder, "startup_logs")).select("msg_offset", "ts", "log_date")
    arrivals = read_table(spark, folder, "launch_arrivals").select("msg_offset", "arrived_ms")
    delays = valid.join(arrivals, "msg_offset").select("log_date", (F.col("arrived_ms") - F.col("ts")).alias("delay"))
    found = exact_percentiles(delays, "log_date", "delay", {"median_ms": 50, "p95_ms": 95}, width=60_000)
    return found.select(
        "log_date", F.col("n").alias("launches"), "median_ms", "p95_ms", F.col("largest").alias("max_ms")
    )
