"""Keyword search over a document collection: filter, match, score, page, facets.

A request has a non-scoring exact filter (``class_id``) and a scoring text
match on one field. Matching means sharing at least one token with the query.
Scores are BM25 (k1 = 1.2, b = 0.75) with collection statistics (N, document
frequency per query token, mean length) taken over the whole collection before
any filter. The statistics are one aggregate of a few numbers; they are read
back to the driver and inlined as literals, so scoring stays a per-row
expression inside whole-stage codegen.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.text import query_tokens, shares_token, tokens

K1 = 1.2
B = 0.75


@dataclass(frozen=True)
class CollectionStats:
    docs: int
    avg_len: float
    doc_freq: dict[str, int]


def query_terms(spark: SparkSession, q: str) -> list[str]:
    """Distinct tokens of the query text, by the same Spark tokenizer as the documents."""
    row = spark.range(1).select(query_tokens(q).alias("t")).first()
    return list(row["t"]) if row and row["t"] else []


def collection_stats(docs: DataFrame, field: str, terms: list[str]) -> CollectionStats:
    """N, mean token count and per-term document frequency over all documents."""
    toks = tokens(F.col(field))
    aggs = [F.count("*").alias("n"), F.avg(F.size(toks)).alias("avg_len")]
    aggs += [F.count_if(F.array_contains(toks, F.lit(t))).alias(f"df{i}") for i, t in enumerate(terms)]
    row = docs.select(field).agg(*aggs).first()
    return CollectionStats(
        docs=int(row["n"]),
        avg_len=float(row["avg_len"] or 0.0),
        doc_freq={t: int(row[f"df{i}"]) for i, t in enumerate(terms)},
    )


def _equals(term: str):
    return lambda x: x == F.lit(term)


def bm25(field: str, stats: CollectionStats) -> Column:
    """BM25 score of ``field`` against the query terms of ``stats``."""
    toks = tokens(F.col(field))
    length = F.size(toks).cast("double")
    avg = F.lit(stats.avg_len if stats.avg_len > 0 else 1.0)
    norm = F.lit(K1) * (F.lit(1.0 - B) + F.lit(B) * length / avg)
    score = F.lit(0.0)
    for t, df in stats.doc_freq.items():
        idf = math.log(1.0 + (stats.docs - df + 0.5) / (df + 0.5))
        tf = F.size(F.filter(toks, _equals(t))).cast("double")
        score = score + F.lit(idf) * tf * F.lit(K1 + 1.0) / (tf + norm)
    return score


def matches(docs: DataFrame, filter_field: str, filter_value: str, text_field: str, q: str) -> DataFrame:
    """Documents passing the exact filter and sharing a token with ``q``."""
    return docs.where((F.col(filter_field) == F.lit(filter_value)) & shares_token(F.col(text_field), q))


def ranked_page(scored: DataFrame, id_col: str, start: int, size: int) -> DataFrame:
    """Positions ``start+1 .. start+size`` by score descending, then id ascending.

    Planned as a distributed top-k with offset: each task keeps at most
    ``start + size`` rows, and only those are ranked on one task.
    """
    from pyspark.sql import Window

    page = scored.orderBy(F.desc("score"), F.asc(id_col)).offset(start).limit(size)
    w = Window.orderBy(F.desc("score"), F.asc(id_col))
    return page.withColumn("rank", (F.row_number().over(w) + F.lit(start)).cast("long"))


def term_buckets(matched: DataFrame, field: str, top: int = 10) -> DataFrame:
    """Document count per non-null value of ``field``; the ``top`` largest buckets.

    Ordered by count descending, then value ascending; ``rank`` is 1-based.
    """
    from pyspark.sql import Window

    counts = matched.where(F.col(field).isNotNull()).groupBy(field).agg(F.count("*").alias("doc_count"))
    best = counts.orderBy(F.desc("doc_count"), F.asc(field)).limit(top)
    w = Window.orderBy(F.desc("doc_count"), F.asc(field))
    return best.withColumn("rank", F.row_number().over(w))
