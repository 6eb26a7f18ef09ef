"""Dashboard refresh: load the three feeds once and build every page's table.

The cleaned feeds are written once as Parquet to the cluster's shared folder;
every page then reads the columns it needs from that copy, so the raw drops are
scanned and parsed a single time and a lost executor never sends a page back to
the raw feeds. The copy is deleted once all pages are written.
Tables can be written under an output folder, one new sub-folder per run.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize, remove_written, scratch_path, spread_over_cores
from ..sources.feeds import FEEDS, read_feed_table
from . import (anomalies, daily, distribution, explore, forecasting, ingest, monitoring,
               multivariate, risk, seasonality)
from .delivery import write_table


def load_clean_feeds(spark: SparkSession, tables_dir: str, copy: str) -> dict[str, DataFrame]:
    """The three cleaned feeds, each written once below the folder ``copy``.

    The three loads are independent jobs and are submitted together, so the
    cluster works on all feeds at once. Every page reads the written copy, so
    a feed that arrives in fewer splits than the cluster has cores (a few
    large files) is spread over all cores before it is written; a feed that
    already has that many splits is written as it is, without a shuffle.
    """
    def load(item):
        name, feed = item
        clean = ingest.clean_feed(read_feed_table(spark, tables_dir, name), feed)
        return name, write_table(spread_over_cores(clean), f"{copy}/{name}")

    with ThreadPoolExecutor(max_workers=len(FEEDS)) as pool:
        return dict(pool.map(load, FEEDS.items()))


def dashboard_tables(clean: dict[str, DataFrame]) -> dict[tuple[str, str], DataFrame]:
    """(page, table) -> DataFrame for every page of the dashboard.

    Pages backed by models (anomalies, forecasts) and the data viewer run
    Spark jobs while they are built; independent pages are built from
    several threads at once, so those jobs share the cluster instead of
    queueing one after another.
    """
    e, b, d = clean["enrolment"], clean["biometric"], clean["demographic"]
    bands = multivariate.state_volumes(e, b, d, select_rows=False)
    volumes = bands.select("state", "enrol", "bio", "demo")

    def anomaly_page():
        risk_by_feed = {name: risk.pincode_risk(df, name) for name, df in clean.items()}
        return anomalies.pincode_anomalies(risk_by_feed)

    def forecast_pages():
        # Both tables read the forecasts: fit each series once.
        forecasts = materialize(forecasting.volume_forecast(daily.daily_volume(clean)))
        return {("forecast", "volume_forecast"): forecasts,
                ("forecast", "forecast_trend"): forecasting.forecast_trend(forecasts)}

    with ThreadPoolExecutor(max_workers=3) as pool:
        anomaly = pool.submit(anomaly_page)
        forecast = pool.submit(forecast_pages)
        viewer = pool.submit(explore.browse_page, e, FEEDS["enrolment"])
        tables = {
            ("overview", "record_counts"): monitoring.record_counts(clean),
            ("enrolment", "child_share_top"): monitoring.child_share_top(e),
            ("enrolment", "adult_risk_top"): monitoring.adult_risk_top(e),
            ("biometric", "child_update_laggards"): monitoring.child_update_laggards(b),
            ("biometric", "biometric_workload_top"): monitoring.biometric_workload_top(b),
            ("districts", "child_gap_districts"): monitoring.child_gap_districts(e),
            ("districts", "ghost_districts"): monitoring.ghost_districts(e, b),
            ("growth", "growth_maturity_shares"): monitoring.growth_maturity_shares(e, b, d),
            ("seasonality", "monthly_profile"): seasonality.monthly_profile(
                e, b, select_rows=False),
            ("churn", "churn_index"): monitoring.churn_index(b, d),
            ("multivariate", "state_profile"): multivariate.state_profile(bands),
            ("multivariate", "log_volumes"): multivariate.log_volumes(volumes),
            ("multivariate", "volume_trendlines"): distribution.volume_trendlines(volumes),
            ("multivariate", "volume_histograms"): distribution.volume_histograms(volumes),
            ("multivariate", "volume_distribution"): distribution.volume_distribution(volumes),
        }
        tables[("anomalies", "pincode_anomalies")] = anomaly.result()
        tables.update(forecast.result())
        tables[("viewer", "browse_page")] = viewer.result()
    return tables


def refresh_dashboard(spark: SparkSession, tables_dir: str,
                      out_dir: str) -> DataFrame:
    """Write all page tables; return (page, table, row_count) per table.

    Each table is written to
    ``<out_dir>/<run>/<page>/<table>``, where ``<run>`` is a new folder named
    by the refresh time, and counted from the written copy. Earlier runs are
    left in place.
    """
    copy = scratch_path(spark, "cleaned-feeds")
    tables = dashboard_tables(load_clean_feeds(spark, tables_dir, copy))
    run = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%SZ") + "-" + uuid.uuid4().hex[:8]

    def written(item):
        (page, name), df = item
        path = f"{out_dir.rstrip('/')}/{run}/{page}/{name}"
        df.write.mode("errorifexists").parquet(path)
        return (page, name), spark.read.parquet(path)

    # The page writes are independent jobs; submit a few at a time.
    with ThreadPoolExecutor(max_workers=4) as pool:
        tables = dict(pool.map(written, tables.items()))
    remove_written(spark, copy)
    counts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(page).alias("page"), F.lit(name).alias("table"), "row_count")
        for (page, name), df in tables.items()]
    return reduce(lambda a, b: a.unionByName(b), counts)
