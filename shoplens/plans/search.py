"""Student collection search: one class, a hobby-text query, ranked with facets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import search as S
from shoplens.operators.reports import single_row
from shoplens.sources.tables import read_table

DEFAULT_CLASS = "0621"
DEFAULT_QUERY = "球"
DOC_COLUMNS = ["doc_id", "class_id", "name", "favo2", "age", "gender"]


def _docs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "student_docs")


def _matches(spark: SparkSession, folder: str, cls: str, q: str) -> DataFrame:
    return S.matches(_docs(spark, folder), "class_id", cls, "favo2", q)


def search_hit_count(spark: SparkSession, folder: str, cls: str = DEFAULT_CLASS, q: str = DEFAULT_QUERY) -> DataFrame:
    """Number of documents matching the request, regardless of paging."""
    return _matches(spark, folder, cls, q).agg(F.count("*").alias("total"))


def search_min_age(spark: SparkSession, folder: str, cls: str = DEFAULT_CLASS, q: str = DEFAULT_QUERY) -> DataFrame:
    """Smallest age among all matches, as a double."""
    return _matches(spark, folder, cls, q).agg(F.min("age").cast("double").alias("min_age"))


def search_gender_terms(
    spark: SparkSession, folder: str, cls: str = DEFAULT_CLASS, q: str = DEFAULT_QUERY
) -> DataFrame:
    """Top ten gender buckets among matches by document count."""
    buckets = S.term_buckets(_matches(spark, folder, cls, q), "gender")
    return buckets.select(F.col("rank").cast("int").alias("rank"), "gender", "doc_count")


def search_ranked_page(
    spark: SparkSession,
    folder: str,
    cls: str = DEFAULT_CLASS,
    q: str = DEFAULT_QUERY,
    start: int = 0,
    size: int = 10,
) -> DataFrame:
    """One page of matches ranked by BM25 score of the hobby text, then id."""
    docs = _docs(spark, folder)
    stats = S.collection_stats(docs, "favo2", S.query_terms(spark, q))
    scored = S.matches(docs, "class_id", cls, "favo2", q).select(*DOC_COLUMNS, S.bm25("favo2", stats).alias("score"))
    page = S.ranked_page(scored, "doc_id", start, size)
    return page.select("rank", "doc_id", "score", "class_id", "name", "favo2", "age", "gender")


def search_response(
    spark: SparkSession,
    folder: str,
    cls: str = DEFAULT_CLASS,
    q: str = DEFAULT_QUERY,
    start: int = 0,
    size: int = 10,
) -> DataFrame:
    """One row answering a whole request: total, minimum age, ranked hits, gender buckets.

    ``hits`` and ``gender_buckets`` are arrays ordered by rank.
    """
    totals = _matches(spark, folder, cls, q).agg(
        F.count("*").alias("total"), F.min("age").cast("double").alias("min_age")
    )
    page = search_ranked_page(spark, folder, cls, q, start, size)
    hits = page.agg(F.sort_array(F.collect_list(F.struct(*page.columns))).alias("hits"))
    terms = search_gender_terms(spark, folder, cls, q)
    buckets = terms.agg(F.sort_array(F.collect_list(F.struct("rank", "gender", "doc_count"))).alias("gender_buckets"))
    return single_row(totals, hits, buckets)
