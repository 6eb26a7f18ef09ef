"""Where each pincode lies, by majority, and feeds repaired with it.

Rows vote by the names as they were typed, which leaves a small table however
many rows there are. Names are standardised and homes chosen on that table, and
the feeds are repaired by looking up each row's typed names.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.places import standard_places
from ..session import remove_written, scratch_path
from .delivery import write_table
from .places import PLACE
from .sql_common import with_dashboard

TYPED = [f"typed_{c}" for c in PLACE]


def typed_places(clean: dict[str, DataFrame]) -> DataFrame:
    """Every combination of names as typed in any feed, its number of ``rows``,
    and the same names in their standard spelling."""
    counts = reduce(DataFrame.unionByName, (
        df.groupBy(*PLACE).agg(F.count("*").alias("rows")) for df in clean.values()))
    typed = counts.groupBy(*PLACE).agg(F.sum("rows").alias("rows"))
    return standard_places(typed.withColumns({t: F.col(c) for t, c in zip(TYPED, PLACE)}))


def pincode_directory(places: DataFrame) -> DataFrame:
    """The home of every pincode in :func:`typed_places`: the state and district
    that most of its rows name, ties to the smaller names.

    ``votes`` counts its rows with both names, ``home_votes`` those naming the
    home, and ``completed_rows`` those whose missing names the home fills in.
    """
    pairs = places.where("pincode is not null").groupBy(*PLACE).agg(F.sum("rows").alias("n"))
    named = F.col("state").isNotNull() & F.col("district").isNotNull()
    none = F.lit(0).cast("long")
    return pairs.groupBy("pincode").agg(
        F.min(F.when(named, F.struct((-F.col("n")).alias("fewer"), "state", "district"))).alias("home"),
        F.coalesce(F.sum(F.when(named, F.col("n"))), none).alias("votes"),
        F.coalesce(F.sum(F.when(~named, F.col("n"))), none).alias("incomplete")).select(
        "pincode", "home.state", "home.district", "votes",
        F.coalesce(-F.col("home.fewer"), none).alias("home_votes"),
        F.when(F.col("home").isNotNull(), F.col("incomplete")).otherwise(none).alias("completed_rows"))


def repaired_names(places: DataFrame, directory: DataFrame) -> DataFrame:
    """The names that replace each typed combination: those of the pincode's home,
    or the typed ones in standard spelling where the pincode has none."""
    homes = directory.where("state is not null").select(
        "pincode", F.col("state").alias("home_state"), F.col("district").alias("home_district"))
    has_home = F.col("home_state").isNotNull()
    return places.join(homes, "pincode", "left").select(
        *TYPED, F.when(has_home, F.col("home_state")).otherwise(F.col("state")).alias("state"),
        F.when(has_home, F.col("home_district")).otherwise(F.col("district")).alias("district"),
        "pincode")


def repair_feed(rows: DataFrame, names: DataFrame) -> DataFrame:
    """``rows`` with their place names replaced; every row stays, as do its other columns."""
    typed = rows.withColumnsRenamed(dict(zip(PLACE, TYPED)))
    same = reduce(lambda a, b: a & b, (typed[t].eqNullSafe(names[t]) for t in TYPED))
    return typed.join(names, same, "left").select(
        *(names[c] if c in PLACE else typed[c] for c in rows.columns))


def repair_places(clean: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write the directory to ``<out_dir>/pincode_directory`` and each repaired feed
    to ``<out_dir>/<feed>``. Returns the directory."""
    spark = next(iter(clean.values())).sparkSession
    scratch = [scratch_path(spark, name) for name in ("typed-places", "repaired-names")]
    places = write_table(typed_places(clean), scratch[0])
    directory = write_table(pincode_directory(places), f"{out_dir}/pincode_directory")
    names = write_table(repaired_names(places, directory), scratch[1])
    with ThreadPoolExecutor(max_workers=len(clean)) as pool:
        list(pool.map(lambda feed: write_table(repair_feed(clean[feed], names), f"{out_dir}/{feed}"),
                      clean))
    for path in scratch:
        remove_written(spark, path)
    return directory


def _name(column: str) -> str:
    return f"nullif(nfc_normalize(upper(regexp_replace({column}, '^\\s+|\\s+$', '', 'g'))), '')"


_PLACES = (f"SELECT {_name('state')} AS state, {_name('district')} AS district, "
           f"regexp_replace({_name('pincode')}, '\\.0$', '') AS pincode")
PINCODE_DIRECTORY_SQL = with_dashboard(f"""
r AS ({_PLACES} FROM ie UNION ALL {_PLACES} FROM ib UNION ALL {_PLACES} FROM id),
v AS (SELECT pincode, state, district, count(*) AS n FROM r
      WHERE state IS NOT NULL AND district IS NOT NULL GROUP BY ALL),
h AS (SELECT *, sum(n) OVER (PARTITION BY pincode) AS votes FROM v
      QUALIFY row_number() OVER (PARTITION BY pincode ORDER BY n DESC, state, district) = 1),
p AS (SELECT pincode, count(*) FILTER (state IS NULL OR district IS NULL) AS open
      FROM r WHERE pincode IS NOT NULL GROUP BY pincode)
SELECT pincode, state, district, CAST(coalesce(votes, 0) AS BIGINT) AS votes,
       coalesce(n, 0) AS home_votes, CASE WHEN n IS NULL THEN 0 ELSE open END AS completed_rows
FROM p LEFT JOIN h USING (pincode)""")
