"""Read raw CSV drops of a feed, binding every file's values by its own header.

Drops of one feed may list their columns in different orders, pad header
names with blanks or lack a column. A plain multi-file CSV read binds by
position and would silently swap such columns, so drops are first grouped by
their header line and each group is read with its own column positions.

Text is kept whole, with outer blanks, commas, quotes and line breaks; only an
empty cell is NULL. Numbers may be written as ``3`` or ``3.0``, and the texts in
``NO_NUMBER`` mean none; anything else, such as ``3.5``, stops the read with an
error, since sums would silently lose it. Quoted values may span lines, so one
drop is read by one task; lines may end with either kind of break. ``loaded_at`` is the file's modification time.
Repeated rows stay.
"""

from __future__ import annotations

import csv
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .feeds import COLUMN_TYPES, FEEDS, Feed, feed_path, feed_schema

# Cells of a numeric column that mean "no value".
NO_NUMBER = ("", "NA", "N/A", "NaN", "nan", "NULL", "null", "None", "#N/A", "n/a", "<NA>")
# Drops whose headers are read at the same time.
HEADER_THREADS = 16


def _typed(cell: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return F.nullif(cell, F.lit(""))
    number = cell.try_cast("decimal(38,6)")
    wrong = F.raise_error(F.concat(F.lit("not a whole number: "), cell, F.lit(" in "),
                                   F.col("_metadata.file_path"))).cast(dtype)
    return (F.when(F.trim(cell).isin(*NO_NUMBER), F.lit(None).cast(dtype))
            .when(number == F.floor(number), number.try_cast(dtype)).when(cell.isNotNull(), wrong))


def read_drops(spark: SparkSession, folder: str, feed: Feed, word: str | None = None,
               on_missing: str = "empty") -> DataFrame:
    """Rows of every ``*<word>*.csv`` file under ``folder`` (recursively).

    ``on_missing`` decides what a folder without matching files gives:
    ``"empty"`` (a typed empty table) or ``"error"``. A folder that does not
    exist is always an error.
    """
    word = word or feed.file_words[0]
    found = _files_by_header(spark, folder, f"*{word}*.csv")
    if not found and on_missing == "error":
        raise FileNotFoundError(f"no *{word}*.csv drop under {folder}")
    tables = [_read_files(spark, files, header, feed) for header, files in found.items()]
    return reduce(DataFrame.unionByName, tables,
                  spark.createDataFrame([], feed_schema(feed)))


def land_drops(spark: SparkSession, folder: str, tables_dir: str) -> None:
    """Write the CSV drops of every feed under ``folder`` as the landed tables
    that all jobs read. ``tables_dir`` must not hold them yet."""
    for name, feed in FEEDS.items():
        spellings = [read_drops(spark, folder, feed, word) for word in feed.file_words]
        reduce(DataFrame.unionByName, spellings).write.parquet(feed_path(tables_dir, name))


def _files_by_header(spark: SparkSession, folder: str, pattern: str) -> dict[str, list[str]]:
    """Drops under ``folder`` by their header line. Spark lists them; of each, only
    the first line is read, as reading all lines would double the work of a load."""
    listed = (spark.read.option("pathGlobFilter", pattern)
              .option("recursiveFileLookup", "true").text(folder).inputFiles())
    files = sorted(listed)
    with ThreadPoolExecutor(max_workers=HEADER_THREADS) as pool:
        headers = list(pool.map(lambda file: _first_line(spark, file), files))
    found: dict[str, list[str]] = {}
    for header, file in sorted((h, f) for h, f in zip(headers, files) if h is not None):
        found.setdefault(header, []).append(file)
    return found


def _first_line(spark: SparkSession, file: str) -> str | None:
    """The first line of ``file`` without its ``\\n`` and byte order mark; None if
    the file is empty."""
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file))
    start = jvm.org.apache.hadoop.mapred.FileSplit(path, 0, 1, None)
    lines = jvm.org.apache.hadoop.mapred.LineRecordReader(
        spark._jsc.hadoopConfiguration(), start, b"\n")
    try:
        line = lines.createValue()
        return line.toString() if lines.next(lines.createKey(), line) else None
    finally:
        lines.close()


def _read_files(spark: SparkSession, files: list[str], header: str, feed: Feed) -> DataFrame:
    """Drops that share a header, their columns bound by trimmed header name.

    Cells are read by position, so any number of columns, blank names and
    repeated names are fine; the first column of a name counts.
    """
    names = [name.strip() for name in next(csv.reader([header.lstrip("\ufeff")]))]
    positions = ", ".join(f"c{i} STRING" for i in range(len(names)))
    last = len(names) - 1 if header.endswith("\r") else None  # of lines that end with \r\n
    rows = spark.read.schema(positions).options(
        header=True, multiLine=True, escape='"', lineSep="\n").csv(files)
    out = []
    for field in feed_schema(feed).fields:
        if field.name == "source_file":
            cell = F.col("_metadata.file_path")
        elif field.name == "loaded_at":
            cell = F.col("_metadata.file_modification_time")
        elif field.name in names:
            at = names.index(field.name)
            text = F.col(f"c{at}")
            cell = _typed(F.regexp_replace(text, r"\r\z", "") if at == last else text,
                          COLUMN_TYPES[field.name])
        else:
            cell = F.lit(None).cast(field.dataType)
        out.append(cell.alias(field.name))
    return rows.select(*out)


def read_first_spelling(spark: SparkSession, folder: str, feed: Feed,
                        usable: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``usable`` keeps of the drops with the feed's first file-name
    spelling; the next spelling is read only when nothing is left."""
    for word in feed.file_words:
        kept = usable(read_drops(spark, folder, feed, word))
        if word == feed.file_words[-1] or not kept.isEmpty():
            return kept
