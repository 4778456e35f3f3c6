"""Movie collection: apply index requests with and without document ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import documents as D
from shoplens.sources.tables import read_table


def _writes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "movie_writes")


def upsert_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The collection from writes with ids: latest write per id replaces the document."""
    return D.upserted(_writes(spark, folder)).select("doc_id", "movie_name", "write_seq")


def append_documents(spark: SparkSession, folder: str) -> DataFrame:
    """New documents for writes without an id, each under a fresh id."""
    return D.appended(_writes(spark, folder))


def index_movie_writes(spark: SparkSession, folder: str) -> DataFrame:
    """The whole collection after all writes, with how each document got there."""
    return D.collection(_writes(spark, folder))
