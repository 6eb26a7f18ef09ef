"""The three registry activity feeds: names, measures and how rows are chosen.

A feed is a flat table of count lines keyed by date and place. Rows are landed
unchanged from CSV drops; the ``source_file`` column tells which drop a row
came from. Two readings exist:

* the report reading (:func:`report_rows`): every row of the feed, except that
  enrolment keeps only drops whose file name carries the word ``enrolment``;
  dates are not looked at;
* the dashboard reading (:func:`dashboard_rows`): drops chosen by file-name
  word with a spelling fallback for enrolment, dates parsed day first, and
  rows without a real date dropped.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import parse_day_first


@dataclass(frozen=True)
class Feed:
    name: str
    table: str
    measures: tuple[str, ...]
    # File-name words in order of preference: the second spelling is read only
    # when the first yields no dated rows.
    file_words: tuple[str, ...]
    ids: tuple[str, ...] = field(default=())

    @property
    def columns(self) -> list[str]:
        return ["date", "state", "district", "pincode", *self.measures, *self.ids,
                "source_file", "loaded_at"]


ENROLMENT = Feed("enrolment", "enrolment_feed",
                 ("age_0_5", "age_5_17", "age_18_greater"),
                 ("enrolment", "enrollment"))
BIOMETRIC = Feed("biometric", "biometric_feed",
                 ("bio_age_5_17", "bio_age_17_"),
                 ("biometric",), ids=("operator_id", "station_id"))
DEMOGRAPHIC = Feed("demographic", "demographic_feed",
                   ("demo_age_5_17", "demo_age_17_"),
                   ("demographic",), ids=("operator_id",))

FEEDS: dict[str, Feed] = {f.name: f for f in (ENROLMENT, BIOMETRIC, DEMOGRAPHIC)}

# What a row of any feed reports, in the order of the joint activity table.
LINE_COLUMNS = ("date", "state", "district", "pincode",
                *(m for f in FEEDS.values() for m in f.measures), "operator_id", "station_id")

# Numeric columns that identify a place, an operator or a calendar part and
# must never be summed as volume.
IDENTIFIER_COLUMNS = ("pincode", "state_code", "district_code", "sub_district_code",
                      "year", "month", "day", "date", "age", "operator_id", "station_id")

# Declared Spark types of the landed columns; anything else is carried as is.
COLUMN_TYPES: dict[str, T.DataType] = {
    "date": T.StringType(), "state": T.StringType(), "district": T.StringType(),
    "pincode": T.StringType(), "state_code": T.IntegerType(),
    "district_code": T.IntegerType(), "operator_id": T.LongType(),
    "station_id": T.LongType(), "source_file": T.StringType(),
    "loaded_at": T.TimestampType(),
    **{m: T.LongType() for f in FEEDS.values() for m in f.measures},
}


def feed_schema(feed: Feed) -> T.StructType:
    """Schema of a feed as landed (date still text)."""
    extra = ["state_code", "district_code"]
    names = ["date", "state", "district", "pincode", *feed.measures, *extra,
             *feed.ids, "source_file", "loaded_at"]
    return T.StructType([T.StructField(n, COLUMN_TYPES[n], True) for n in names])


def feed_path(tables_dir: str, feed: str) -> str:
    """Where a feed's landed table lies."""
    return f"{tables_dir.rstrip('/')}/{FEEDS[feed].table}.parquet"


def read_feed_table(spark: SparkSession, tables_dir: str, feed: Feed | str) -> DataFrame:
    """Lazily scan a landed feed stored as ``<tables_dir>/<table>.parquet``."""
    feed = FEEDS[feed] if isinstance(feed, str) else feed
    return spark.read.parquet(feed_path(tables_dir, feed.name))


def file_name(col: str | Column = "source_file") -> Column:
    """The drop's file name: the text after the last ``/``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.substring_index(c, "/", -1)


def from_drops_named(word: str) -> Column:
    """Rows whose drop file name contains ``word`` (case-sensitive)."""
    return file_name().contains(word)


def report_rows(df: DataFrame, feed: Feed) -> DataFrame:
    """Rows the batch reports read: all rows, dates unchecked.

    The enrolment reports look only at drops spelled ``enrolment``.
    """
    if feed.name == ENROLMENT.name:
        return df.where(from_drops_named(feed.file_words[0]))
    return df


def dashboard_rows(df: DataFrame, feed: Feed) -> DataFrame:
    """Rows the dashboard reads: dated rows of the preferred drops.

    ``date`` becomes a ``DATE``; rows without a real day are dropped; nothing
    else is changed, de-duplicated or trimmed. For a feed with two spellings,
    the second is used only when the first gives no dated row at all. That
    decision costs one short probe (``isEmpty`` stops at the first match).
    """
    dated = df.withColumn("date", parse_day_first(F.col("date"))).where(
        F.col("date").isNotNull())
    return dated.where(from_drops_named(dashboard_word(dated, feed)))


def dashboard_word(dated: DataFrame, feed: Feed) -> str:
    """The file-name word whose drops the dashboard reads from ``dated`` (rows
    already known to carry a real day): the first spelling with any row."""
    words = list(feed.file_words)
    for word in words[:-1]:
        if not dated.where(from_drops_named(word)).isEmpty():
            return word
    return words[-1]


def measure_columns(df: DataFrame, exclude: tuple[str, ...] = IDENTIFIER_COLUMNS,
                    match: str = "exact") -> list[str]:
    """Numeric columns of ``df`` that count activity, identifiers excluded.

    Names are compared case-insensitively after trimming; ``match="exact"``
    drops a column named like an entry of ``exclude``, ``match="contains"``
    one whose name contains such an entry. Only the schema is inspected; no
    job runs.
    """
    skip = [e.lower() for e in exclude]

    def excluded(name: str) -> bool:
        n = name.strip().lower()
        return any(s in n for s in skip) if match == "contains" else n in skip

    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.NumericType) and not excluded(f.name)]


def activity_lines(clean: dict[str, DataFrame], extra: tuple[str, ...] = ()) -> DataFrame:
    """The rows of all feeds in one table: ``feed``, then ``LINE_COLUMNS``, NULL
    where a feed lacks a column, then the columns named in ``extra``. Repeated
    rows stay."""
    parts = []
    for name, df in clean.items():
        parts.append(df.select(F.lit(name).alias("feed"), *(
            F.col(c) if c in df.columns else F.lit(None).cast(COLUMN_TYPES[c]).alias(c)
            for c in LINE_COLUMNS), *extra))
    return reduce(DataFrame.unionByName, parts)
