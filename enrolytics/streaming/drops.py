"""Restartable ingestion of feed drops into the cleaned feed table.

New drop files in a landing folder are picked up by a Structured Streaming
file source, cleaned (file-name word, day-first date, undated rows dropped)
and appended to a Parquet table by the file sink. The checkpoint records
which files each micro-batch took and the sink's log records which output
files were committed, so a run that stops half-way and is started again
neither loses a drop nor loads one twice; readers of the table see only
committed batches.

Both spellings of the enrolment drops are kept in the table; the choice of
spelling is made when the table is read (:func:`read_cleaned`), because it
depends on all drops together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, StructField, StructType

from ..functions.dates import parse_day_first
from ..sources.feeds import Feed, feed_schema, file_name


def cleaned_stream(raw: DataFrame, feed: Feed) -> DataFrame:
    """Dated rows of any of the feed's drop spellings, in the feed's columns."""
    named = None
    for word in feed.file_words:
        c = file_name().contains(word)
        named = c if named is None else named | c
    dated = raw.where(named).withColumn("date", parse_day_first(F.col("date")))
    return dated.where(F.col("date").isNotNull()).select(*feed.columns)


def read_drops(spark: SparkSession, feed: Feed, source_dir: str, source_format: str = "parquet",
               files_per_batch: int | None = None) -> DataFrame:
    """The cleaned rows of all drops in a folder and those nested in it, as a stream.

    ``source_format`` is ``"parquet"`` for landed drops or ``"csv"`` for drops
    with a header in the feed's column order; a CSV drop with another header
    stops the load with an error instead of filling the wrong columns.
    """
    schema = feed_schema(feed)
    if source_format == "csv":
        schema = StructType([f for f in schema if f.name not in ("source_file", "loaded_at")])
    reader = spark.readStream.schema(schema).format(source_format).option(
        "recursiveFileLookup", "true")
    if source_format == "csv":
        reader = reader.option("header", "true").option("enforceSchema", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    raw = reader.load(source_dir)
    if source_format == "csv":  # a drop does not name itself
        raw = raw.withColumns({"source_file": F.col("_metadata.file_path"),
                               "loaded_at": F.col("_metadata.file_modification_time")})
    return cleaned_stream(raw, feed)


def start_ingest(spark: SparkSession, feed: Feed, source_dir: str, target_dir: str,
                 checkpoint_dir: str, source_format: str = "parquet",
                 files_per_batch: int | None = None) -> StreamingQuery:
    """Start (or resume) ingestion of every drop not yet taken; the query
    stops by itself once the files present at start are processed. Drops are
    read by :func:`read_drops`."""
    cleaned = read_drops(spark, feed, source_dir, source_format, files_per_batch)
    return (cleaned.writeStream.format("parquet")
            .option("path", target_dir)
            .option("checkpointLocation", checkpoint_dir)
            .outputMode("append")
            .trigger(availableNow=True)
            .start())


def ingest(spark: SparkSession, feed: Feed, source_dir: str, target_dir: str,
           checkpoint_dir: str, source_format: str = "parquet",
           files_per_batch: int | None = None) -> None:
    """Run :func:`start_ingest` to completion."""
    query = start_ingest(spark, feed, source_dir, target_dir, checkpoint_dir, source_format,
                         files_per_batch)
    query.awaitTermination()


def read_cleaned(spark: SparkSession, target_dir: str, feed: Feed) -> DataFrame:
    """The ingested table with the spelling rule applied: the first spelling's
    drops, or the next spelling's only when the first has no rows."""
    schema = StructType([StructField("date", DateType()) if f.name == "date" else f
                         for f in feed_schema(feed) if f.name in feed.columns])
    table = spark.read.schema(schema).parquet(target_dir)
    chosen = None
    for word in feed.file_words:
        chosen = table.where(file_name().contains(word))
        if not chosen.isEmpty():
            return chosen
    return chosen
