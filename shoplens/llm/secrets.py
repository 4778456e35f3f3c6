"""Secret scan: credentials in texts, and how many owners share each of them.

Patterns find candidates. Each candidate value is hashed and counted over the whole corpus by
distinct repositories and owners: a value that many owners have is an example copied from a
manual, one that few have and that looks random is likely a working credential. Those values
get a span of their own, of kind ``live``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.storage import stored
from shoplens.operators.joins import join_hot_split
from shoplens.sources.tables import read_table

#: Kind and pattern; what a match must hold at least is in the pattern, or checked on the value of ``assign``.
PATTERNS = [
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
    ("access", r"AKIA[A-Z0-9]{16,}"),
    ("hex", r"[0-9a-f]{24,}"),
    ("other", r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{20,}={0,2}"),
]
ASSIGNED_CHARS = 6
BASE = ["assign", "access", "hex"]
#: A live-looking value has this many characters, this many different ones, and at most so many owners and repositories.
LIVE_CHARS, LIVE_DIFFERENT = 16, 8
MOST_OWNERS, MOST_REPOSITORIES = 2, 4


def _matches(text: Column, number: int) -> Column:
    """All matches of a pattern, their values, and the characters before each match since the one before it."""
    kind, pattern = PATTERNS[number]
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.transform(F.split(text, pattern, -1), F.length)
    return F.struct(
        F.lit(kind).alias("kind"), F.lit(number).alias("rank"), whole.alias("whole"),
        F.when(F.size(whole) > 0, F.regexp_extract_all(text, F.lit(pattern), F.lit(2 if kind == "assign" else 0))).alias("value"),
        F.when(F.size(whole) > 0, between).alias("between"),
    )


def find_spans(rows: DataFrame) -> DataFrame:
    """One row per match in ``rows(doc_id, row_key, text, owner, repository)``: kind, value, and places in code points."""
    every = F.array(*(_matches(F.col("text"), k) for k in range(len(PATTERNS))))
    hits = rows.select("doc_id", "row_key", "owner", "repository", F.explode(every).alias("m")).where(F.size("m.whole") > 0)
    each = hits.select("doc_id", "row_key", "owner", "repository", "m.*").dropDuplicates(["doc_id", "row_key", "rank"]).select(
        "doc_id", "row_key", "owner", "repository", "kind", "rank",
        F.posexplode(F.arrays_zip("whole", "value", F.slice("between", F.lit(1), F.size("whole")).alias("before"))).alias("n", "at"),
    )
    so_far = Window.partitionBy("doc_id", "row_key", "rank").orderBy("n")
    end = F.sum(F.length("at.whole") + F.col("at.before")).over(so_far)
    return each.select(
        "doc_id", "row_key", "owner", "repository", "kind", "rank", F.col("at.value").alias("value"),
        (end - F.length("at.whole")).alias("start"), end.alias("end"),
    ).where((F.col("kind") != "assign") | (F.length("value") >= ASSIGNED_CHARS))


def ownership(spans: DataFrame) -> DataFrame:
    """For each value's hash, the number of distinct repositories and owners that hold it."""
    each = spans.groupBy(F.sha2("value", 256).alias("hash"), "owner", "repository").count()
    return each.groupBy("hash").agg(
        F.count_distinct("owner").alias("owners"), F.count_distinct("repository").alias("repositories"), F.sum("count").alias("places")
    )


def live_looking(value: Column) -> Column:
    """Long enough, of many different characters, with letters and digits."""
    different = F.size(F.array_distinct(F.split(value, "")))
    return (F.length(value) >= LIVE_CHARS) & (different >= LIVE_DIFFERENT) & value.rlike("[0-9]") & value.rlike("[A-Za-z]")


def scan(docs: DataFrame, owner: Column, repository: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: ``doc_id``, ``spans`` and the base kinds' ``base`` spans, each ``kind:start:end`` by place.

    Places count code points of the whole text, the end exclusive; null counts as empty. Matches
    of a kind don't overlap and are taken from the left. ``live`` spans cover the value of
    live-looking credentials with few owners. Null owners and repositories aren't counted.
    Repeated rows are each returned and counted once. An empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    rows = docs.select(
        F.col(id_column).alias("doc_id"), text.alias("text"), owner.cast("string").alias("owner"), repository.cast("string").alias("repository")
    ).withColumn("row_key", F.xxhash64("doc_id", "text", "owner", "repository"))
    spans = stored(find_spans(rows), "secret-spans")
    looking = spans.where(live_looking(F.col("value")))
    few = ownership(looking).where(
        (F.col("owners") <= MOST_OWNERS) & (F.col("repositories") <= MOST_REPOSITORIES)
    )
    live = join_hot_split(looking.withColumn("hash", F.sha2("value", 256)), few.select("hash"), ["hash"], "left_semi").select(
        "doc_id", "row_key", F.lit("live").alias("kind"), F.lit(len(PATTERNS)).alias("rank"), (F.col("end") - F.length("value")).alias("start"), "end"
    )
    every = spans.where(F.col("kind").isin(BASE)).select(live.columns).unionByName(live.distinct())
    found = every.groupBy(F.col("doc_id").alias("found_id"), F.col("row_key").alias("found_key")).agg(F.sort_array(F.collect_list(F.struct("start", "rank", "end", "kind"))).alias("found"))
    shown = lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    listed = found.select(
        "found_id", "found_key", F.concat_ws(",", F.transform("found", shown)).alias("spans"),
        F.transform(F.filter("found", lambda s: s["kind"] != "live"), shown).alias("base"),
    )
    same = (F.col("row_key") == F.col("found_key")) & F.col("doc_id").eqNullSafe(F.col("found_id"))
    return rows.select("doc_id", "row_key").join(listed, same, "left").select(
        "doc_id", F.coalesce("spans", F.lit("")).alias("spans"), F.coalesce("base", F.array().cast("array<string>")).alias("base")
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document; a source owns its documents, and keeps each language in a repository."""
    found = scan(read_table(spark, folder, "documents"), F.col("source"), F.concat_ws("/", "source", "lang"))
    count = lambda kind: F.size(F.filter("base", lambda s: s.startswith(f"{kind}:"))).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, BASE), F.sha2(F.concat_ws(",", "base"), 256).alias("base_sha256"), "spans")
