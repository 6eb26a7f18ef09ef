"""A ledger of reported activity that counts re-delivered lines only once.

Each micro-batch of drops is appended to the ledger's table as it comes, marked
with its batch number and the attempt that wrote it. A batch that is repeated
after a stop appends the same rows in a new attempt, and readers take only the
fullest attempt of each batch. Nothing written is ever changed or removed.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..plans.sql_common import with_dashboard
from ..sources.feeds import (COLUMN_TYPES, FEEDS, LINE_COLUMNS, Feed, activity_lines,
                             dashboard_word, from_drops_named)
from .drops import read_drops

LINE = ["feed", *LINE_COLUMNS]
LEDGER_SCHEMA = T.StructType(
    [T.StructField(c, T.DateType() if c == "date" else COLUMN_TYPES[c]) for c in LINE_COLUMNS]
    + [T.StructField("source_file", T.StringType()), T.StructField("loaded_at", T.TimestampType()),
       T.StructField("batch", T.LongType()), T.StructField("attempt", T.StringType()),
       T.StructField("feed", T.StringType())])


def append_counts(rows: DataFrame, batch: int, feed: Feed, table: str) -> None:
    """Add one batch of cleaned rows, each counting as one report, to the ledger's table."""
    lines = activity_lines({feed.name: rows}, ("source_file", "loaded_at")).drop("feed")
    lines.withColumns({"batch": F.lit(batch).cast("long"), "attempt": F.lit(uuid.uuid4().hex)}
                      ).write.mode("append").parquet(f"{table}/feed={feed.name}")


def update_ledger(spark: SparkSession, feed: Feed, source_dir: str, ledger_dir: str,
                  files_per_batch: int | None = None) -> None:
    """Add all drops of a feed that the ledger has not taken yet."""
    rows = read_drops(spark, feed, source_dir, files_per_batch=files_per_batch)
    query = rows.writeStream.foreachBatch(
        lambda batch, number: append_counts(batch, number, feed, f"{ledger_dir}/counts")).option(
        "checkpointLocation", f"{ledger_dir}/checkpoints/{feed.name}").trigger(
        availableNow=True).start()
    query.awaitTermination()


def read_ledger(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """One row per reported line, NULLs being equal, with its number of reports.

    Equal rows of one drop are separate reports; a line that other drops bring
    too is a re-delivery and adds none. So ``reports`` is the most that any drop
    holds, and ``drops`` the number of drops with the line. The second spelling
    of enrolment drops counts only when the first has no rows.
    """
    written = spark.read.schema(LEDGER_SCHEMA).parquet(f"{ledger_dir}/counts")
    chosen = reduce(lambda a, b: a | b, (
        (F.col("feed") == name) & from_drops_named(
            dashboard_word(written.where(F.col("feed") == name), feed))
        for name, feed in FEEDS.items()))
    # One row per batch. An attempt that was stopped half-way has fewer rows.
    attempts = written.groupBy("feed", "batch", "attempt").agg(F.count("*").alias("n")).groupBy(
        "feed", "batch").agg(F.max_by("attempt", F.struct("n", "attempt")).alias("attempt"))
    rows = written.where(chosen).join(F.broadcast(attempts), ["feed", "batch", "attempt"],
                                      "left_semi")
    # Both groupings are finer than or equal to a line: one shuffle serves them.
    drops = rows.select(*LINE, "source_file", "loaded_at").repartition(*LINE).groupBy(
        *LINE, "source_file").agg(F.count("*").alias("rows"), F.min("loaded_at").alias("first"),
                                  F.max("loaded_at").alias("last"))
    return drops.groupBy(*LINE).agg(
        F.max("rows").alias("reports"), F.count("*").alias("drops"),
        F.min("first").alias("first_loaded_at"), F.max("last").alias("last_loaded_at"))


def _lines_sql(view: str, feed: str) -> str:
    own = FEEDS[feed].columns
    return (f"SELECT '{feed}' AS feed, " + ", ".join(
        c if c in own else f"NULL::BIGINT AS {c}" for c in LINE_COLUMNS)
        + f", source_file, loaded_at FROM {view}")


ACTIVITY_LEDGER_SQL = with_dashboard(f"""
r AS ({' UNION ALL '.join(_lines_sql(v, f) for v, f in (
    ('ie', 'enrolment'), ('ib', 'biometric'), ('id', 'demographic')))}),
p AS (SELECT * EXCLUDE (loaded_at), count(*) AS n, min(loaded_at) AS a, max(loaded_at) AS z
      FROM r GROUP BY ALL)
SELECT * EXCLUDE (source_file, n, a, z), max(n) AS reports, count(*) AS drops,
       min(a) AS first_loaded_at, max(z) AS last_loaded_at FROM p GROUP BY ALL""")
