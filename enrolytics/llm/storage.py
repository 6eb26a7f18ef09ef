"""Intermediate tables of the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..session import scratch_path


def write_once(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the cluster's shared folder and read it back.

    Later steps read the written columns instead of repeating the work, and a
    lost executor costs only its own tasks. The schema is passed on, so an
    empty table reads back as itself.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
