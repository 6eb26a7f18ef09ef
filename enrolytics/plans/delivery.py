"""Write a report together with the tables derived from it."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new folder and return the written copy."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def deliver(report: DataFrame, name: str,
            companions: dict[str, Callable[[DataFrame], DataFrame]], out_dir: str) -> DataFrame:
    """Write ``report`` to ``<out_dir>/<name>`` and each companion beside it.

    Companions are functions of the written report, so the feeds behind it are
    read once. Returns the written report.
    """
    written = write_table(report, f"{out_dir}/{name}")
    with ThreadPoolExecutor(max_workers=4) as pool:
        list(pool.map(lambda c: write_table(c[1](written), f"{out_dir}/{c[0]}"),
                      companions.items()))
    return written
