"""Document collections built from index requests.

A write with an id replaces the whole stored document (the latest write per id
wins); a write without an id always adds a new document under a fresh id.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.ranking import last_per_key


def upserted(writes: DataFrame, id_col: str = "doc_id", seq_col: str = "write_seq") -> DataFrame:
    """One row per given id: the write with the highest sequence number."""
    with_id = writes.where(F.col(id_col).isNotNull()).select(id_col, "movie_name", seq_col)
    return last_per_key(with_id, [id_col], [seq_col])


def appended(
    writes: DataFrame, id_col: str = "doc_id", seq_col: str = "write_seq", run_token: str | None = None
) -> DataFrame:
    """One new document per write without an id.

    The new id is ``<run token>-<sequence>``: unique within the run, new on each
    run (so a rerun adds copies, as id-less writes do), and never equal to a
    given id because given ids carry no run token.
    """
    token = run_token or f"auto-{uuid.uuid4().hex}"
    return writes.where(F.col(id_col).isNull()).select(
        seq_col,
        F.concat(F.lit(token + "-"), F.col(seq_col).cast("string")).alias(id_col),
        "movie_name",
    )


def collection(writes: DataFrame, run_token: str | None = None) -> DataFrame:
    """The collection after all writes: upserted ids plus appended documents."""
    up = upserted(writes).withColumn("source", F.lit("upsert"))
    app = appended(writes, run_token=run_token).withColumn("source", F.lit("append"))
    cols = ["doc_id", "movie_name", "write_seq", "source"]
    return up.select(*cols).unionByName(app.select(*cols))
