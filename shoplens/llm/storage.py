"""Intermediate tables in the cluster's shared folder, so lost executors cost no more than a retried task."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shoplens.session import run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under the session's checkpoint folder and read back."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
