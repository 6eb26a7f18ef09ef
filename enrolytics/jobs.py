"""Ready-to-run jobs: each reads the landed feeds from a folder and returns
one analysis as a lazy DataFrame.

``tables_dir`` holds ``enrolment_feed.parquet``, ``biometric_feed.parquet``
and ``demographic_feed.parquet``. Each job scans only the feeds and columns
it needs; the caller decides the action (``write``, ``collect``, ``count``).

The eight base reports (those with ``out_dir``) are written with the tables
derived from them, and the ``ingest_*`` jobs load the cleaned feed tables; a
later load into the same ``out_dir`` takes only new files. Without ``out_dir``
a job writes to a new folder below the shared checkpoint folder.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from .plans import (anomalies, audit, awareness, compliance, correlations, daily, directory,
                    distribution, districts, explore, forecasting, ingest, maintenance, maturity,
                    monitoring, multivariate, places, quality, refresh, reports, risk, seasonality,
                    segments, stability, staffing, targets, visits)
from .plans.delivery import deliver, write_table
from .session import materialize, remove_written, scratch_path
from .sources.feeds import FEEDS, feed_path, read_feed_table
from .streaming import drops, ledger


def _enrolment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_feed_table(spark, tables_dir, "enrolment")


def _biometric(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_feed_table(spark, tables_dir, "biometric")


def _demographic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_feed_table(spark, tables_dir, "demographic")


# Enrolment awareness ---------------------------------------------------------

def _enrolment_awareness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return awareness.enrolment_awareness(_enrolment(spark, tables_dir))


def enrolment_awareness(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return deliver(_enrolment_awareness(spark, tables_dir), "enrolment_awareness", {
        "awareness_summary": awareness.awareness_summary,
        "awareness_extremes": awareness.awareness_extremes,
        "awareness_long": awareness.awareness_long,
    }, out_dir or scratch_path(spark, "enrolment_awareness"))


def awareness_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return awareness.awareness_summary(_enrolment_awareness(spark, tables_dir))


def awareness_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return awareness.awareness_extremes(_enrolment_awareness(spark, tables_dir))


def awareness_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    return awareness.awareness_long(_enrolment_awareness(spark, tables_dir))


# Biometric compliance --------------------------------------------------------

def _biometric_compliance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compliance.biometric_compliance(_biometric(spark, tables_dir))


def biometric_compliance(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return deliver(_biometric_compliance(spark, tables_dir), "biometric_compliance", {
        "compliance_summary": compliance.compliance_summary,
        "compliance_extremes": compliance.compliance_extremes,
    }, out_dir or scratch_path(spark, "biometric_compliance"))


def compliance_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compliance.compliance_summary(_biometric_compliance(spark, tables_dir))


def compliance_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compliance.compliance_extremes(_biometric_compliance(spark, tables_dir))


# District performance --------------------------------------------------------

def _district_deviation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return districts.district_deviation(_enrolment(spark, tables_dir))


def district_deviation(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return deliver(_district_deviation(spark, tables_dir), "district_deviation", {
        "district_summary": districts.district_summary,
        "district_extremes": districts.district_extremes,
    }, out_dir or scratch_path(spark, "district_deviation"))


def district_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return districts.district_summary(_district_deviation(spark, tables_dir))


def district_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return districts.district_extremes(_district_deviation(spark, tables_dir))


# Maintenance quadrants -------------------------------------------------------

def _maintenance_quadrants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return maintenance.maintenance_quadrants(_enrolment(spark, tables_dir),
                                             _biometric(spark, tables_dir))


def maintenance_quadrants(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return deliver(_maintenance_quadrants(spark, tables_dir), "maintenance_quadrants", {
        "growth_maintenance_correlation": maintenance.growth_maintenance_correlation,
        "quadrant_summary": maintenance.quadrant_summary,
        "maintenance_ratio_extremes": maintenance.maintenance_ratio_extremes,
    }, out_dir or scratch_path(spark, "maintenance_quadrants"))


def growth_maintenance_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return maintenance.growth_maintenance_correlation(_maintenance_quadrants(spark, tables_dir))


def quadrant_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return maintenance.quadrant_summary(_maintenance_quadrants(spark, tables_dir))


def maintenance_ratio_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return maintenance.maintenance_ratio_extremes(_maintenance_quadrants(spark, tables_dir))


# Maturity matrix -------------------------------------------------------------

def _maturity_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return maturity.maturity_matrix(_enrolment(spark, tables_dir), _biometric(spark, tables_dir),
                                    _demographic(spark, tables_dir))


def maturity_matrix(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return deliver(_maturity_matrix(spark, tables_dir), "maturity_matrix", {
        "maturity_summary": maturity.maturity_summary,
        "zone_distribution": maturity.zone_distribution,
        "maturity_leaders": maturity.maturity_leaders,
    }, out_dir or scratch_path(spark, "maturity_matrix"))


def maturity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return maturity.maturity_summary(_maturity_matrix(spark, tables_dir))


def zone_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return maturity.zone_distribution(_maturity_matrix(spark, tables_dir))


def maturity_leaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return maturity.maturity_leaders(_maturity_matrix(spark, tables_dir))


# Seasonality -----------------------------------------------------------------

def _monthly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seasonality.monthly_profile(_enrolment(spark, tables_dir),
                                       _biometric(spark, tables_dir))


def monthly_profile(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return deliver(_monthly_profile(spark, tables_dir), "monthly_profile", {
        "seasonality_summary": seasonality.seasonality_summary,
    }, out_dir or scratch_path(spark, "monthly_profile"))


def seasonality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seasonality.seasonality_summary(_monthly_profile(spark, tables_dir))


# Stability ratio -------------------------------------------------------------

def _stability_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stability.stability_ratio(_biometric(spark, tables_dir),
                                     _demographic(spark, tables_dir))


def stability_ratio(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return deliver(_stability_ratio(spark, tables_dir), "stability_ratio", {
        "stability_summary": stability.stability_summary,
        "high_churn_states": stability.high_churn_states,
        "most_stable_states": stability.most_stable_states,
        "stability_outliers": stability.stability_outliers,
    }, out_dir or scratch_path(spark, "stability_ratio"))


def stability_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stability.stability_summary(_stability_ratio(spark, tables_dir))


def high_churn_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stability.high_churn_states(_stability_ratio(spark, tables_dir))


def most_stable_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stability.most_stable_states(_stability_ratio(spark, tables_dir))


def stability_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stability.stability_outliers(_stability_ratio(spark, tables_dir))


# Multivariate profiles -------------------------------------------------------

def _state_volumes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return multivariate.state_volumes(_enrolment(spark, tables_dir),
                                      _biometric(spark, tables_dir),
                                      _demographic(spark, tables_dir))


def _service_volumes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return multivariate.service_volumes(_enrolment(spark, tables_dir),
                                        _biometric(spark, tables_dir),
                                        _demographic(spark, tables_dir))


def service_volumes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return multivariate.deliver_volumes(
        _enrolment(spark, tables_dir), _biometric(spark, tables_dir),
        _demographic(spark, tables_dir), out_dir or scratch_path(spark, "service_volumes"))


def state_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return multivariate.state_frequency({
        "enrolment": _enrolment(spark, tables_dir),
        "biometric": _biometric(spark, tables_dir),
        "demographic": _demographic(spark, tables_dir),
    })


def normalized_bivariate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return multivariate.normalized_bivariate(_service_volumes(spark, tables_dir))


def log_volumes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return multivariate.log_volumes(_service_volumes(spark, tables_dir))


def state_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return multivariate.state_profile(_state_volumes(spark, tables_dir))


# All reports at once ---------------------------------------------------------

BASE_REPORTS = (enrolment_awareness, biometric_compliance, district_deviation,
                maintenance_quadrants, maturity_matrix, monthly_profile, stability_ratio,
                service_volumes)


def all_reports(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the eight base reports with all tables derived from them, each to its
    own folder, and return every value written. Each feed is read once."""
    out, digests = out_dir or scratch_path(spark, "reports"), scratch_path(spark, "digests")
    for name, feed in FEEDS.items():
        write_table(reports.feed_digest(read_feed_table(spark, tables_dir, name), feed),
                    feed_path(digests, name))
    with ThreadPoolExecutor(max_workers=4) as pool:
        list(pool.map(lambda report: report(spark, digests, out), BASE_REPORTS))
    remove_written(spark, digests)
    return reports.written_values(spark, out)


# Dashboard: cleaned feeds ----------------------------------------------------

def _clean(spark: SparkSession, tables_dir: str, feed: str) -> DataFrame:
    return ingest.clean_feed(read_feed_table(spark, tables_dir, feed), FEEDS[feed])


def _clean_all(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {name: _clean(spark, tables_dir, name) for name in FEEDS}


def _ingest(spark: SparkSession, tables_dir: str, feed: str, out_dir: str | None) -> DataFrame:
    """Load what ``out_dir`` has not taken yet into the cleaned table there."""
    out = (out_dir or scratch_path(spark, f"ingest-{feed}")).rstrip("/")
    table = f"{out}/table"
    drops.ingest(spark, FEEDS[feed], feed_path(tables_dir, feed), table, f"{out}/checkpoint")
    return drops.read_cleaned(spark, table, FEEDS[feed])


def ingest_enrolment_feed(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return _ingest(spark, tables_dir, "enrolment", out_dir)


def ingest_biometric_feed(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return _ingest(spark, tables_dir, "biometric", out_dir)


def ingest_demographic_feed(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return _ingest(spark, tables_dir, "demographic", out_dir)


def activity_ledger(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Add the drops that the ledger in ``out_dir`` has not taken yet, and read it."""
    out = (out_dir or scratch_path(spark, "activity_ledger")).rstrip("/")
    for name, feed in FEEDS.items():
        ledger.update_ledger(spark, feed, feed_path(tables_dir, name), out)
    return ledger.read_ledger(spark, out)


# Load quality -----------------------------------------------------------------

def feed_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.feed_quality({name: read_feed_table(spark, tables_dir, name)
                                 for name in FEEDS})


# Dashboard: monitoring pages -------------------------------------------------

def dashboard_service_volumes(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = _clean_all(spark, tables_dir)
    return multivariate.dashboard_service_volumes(c["enrolment"], c["biometric"],
                                                  c["demographic"])


def record_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.record_counts(_clean_all(spark, tables_dir))


def child_share_top(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.child_share_top(_clean(spark, tables_dir, "enrolment"))


def adult_risk_top(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.adult_risk_top(_clean(spark, tables_dir, "enrolment"))


def child_update_laggards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.child_update_laggards(_clean(spark, tables_dir, "biometric"))


def biometric_workload_top(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.biometric_workload_top(_clean(spark, tables_dir, "biometric"))


def child_gap_districts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.child_gap_districts(_clean(spark, tables_dir, "enrolment"))


def zero_update_districts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.zero_update_districts(_clean(spark, tables_dir, "enrolment"),
                                            _clean(spark, tables_dir, "biometric"))


def ghost_districts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.ghost_districts(_clean(spark, tables_dir, "enrolment"),
                                      _clean(spark, tables_dir, "biometric"))


def growth_maturity_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    feeds = _clean_all(spark, tables_dir)
    return monitoring.growth_maturity_shares(feeds["enrolment"], feeds["biometric"],
                                             feeds["demographic"])


def churn_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.churn_index(_clean(spark, tables_dir, "biometric"),
                                  _clean(spark, tables_dir, "demographic"))


# Dashboard: pincode risk -----------------------------------------------------

def biometric_pincode_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    return risk.biometric_pincode_risk(_clean(spark, tables_dir, "biometric"))


def enrolment_pincode_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    return risk.enrolment_pincode_risk(_clean(spark, tables_dir, "enrolment"))


def demographic_pincode_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    return risk.demographic_pincode_risk(_clean(spark, tables_dir, "demographic"))


# Dashboard: daily series -----------------------------------------------------

def daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily.daily_volume(_clean_all(spark, tables_dir))


def state_daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily.state_daily_volume(_clean_all(spark, tables_dir))


# Distributions of state and district volumes ---------------------------------
# The small per-state or per-district table is written once, as its shape takes
# more than one pass over it.

def volume_trendlines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distribution.volume_trendlines(materialize(_service_volumes(spark, tables_dir)))


def volume_histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distribution.volume_histograms(materialize(_service_volumes(spark, tables_dir)))


def density_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distribution.density_curve(materialize(_service_volumes(spark, tables_dir)))


def volume_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distribution.volume_distribution(materialize(_service_volumes(spark, tables_dir)))


def district_volume_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distribution.district_volume_shape(materialize(_district_deviation(spark, tables_dir)))


# Dashboard: anomalies ----------------------------------------------------------

def _risk_by_feed(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {
        "biometric": biometric_pincode_risk(spark, tables_dir),
        "enrolment": enrolment_pincode_risk(spark, tables_dir),
        "demographic": demographic_pincode_risk(spark, tables_dir),
    }


def pincode_outlier_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return anomalies.pincode_outlier_labels(_risk_by_feed(spark, tables_dir))


def pincode_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return anomalies.pincode_anomalies(_risk_by_feed(spark, tables_dir))


# Dashboard: forecasts ----------------------------------------------------------

def volume_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecasting.volume_forecast(daily_volume(spark, tables_dir))


def state_volume_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecasting.state_volume_forecast(state_daily_volume(spark, tables_dir))


def forecast_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecasting.forecast_trend(volume_forecast(spark, tables_dir))


def forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far both forecast models are off on the last 30 days of each feed."""
    return forecasting.forecast_backtest(daily_volume(spark, tables_dir))


# Dashboard: data viewer and chart builder --------------------------------------

def browse_page(spark: SparkSession, tables_dir: str, page: int = 1) -> DataFrame:
    """One page of the cleaned enrolment rows in viewer order."""
    return explore.browse_page(_clean(spark, tables_dir, "enrolment"), FEEDS["enrolment"], page)


def explore_xy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chart builder's bars over states, for every measure of all feeds."""
    return explore.measure_bars(_clean_all(spark, tables_dir))


def chart_data(spark: SparkSession, tables_dir: str, feed: str, x: str, y: str,
               kind: str) -> DataFrame:
    """The chart builder's table for one feed's column pair and chart kind."""
    return explore.explore_xy(_clean(spark, tables_dir, feed), x, y, kind)


# Places, targets and visits ------------------------------------------------------

def place_month_volumes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return places.place_month_volumes(_clean_all(spark, tables_dir))


def pincode_directory(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the home of every pincode, and the three feeds repaired with it."""
    return directory.repair_places(_clean_all(spark, tables_dir),
                                   out_dir or scratch_path(spark, "pincode_directory"))


def district_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.district_segments(materialize(segments.district_logs(_clean_all(spark, tables_dir))))


def centre_staffing_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staffing.centre_staffing_forecast(
        materialize(staffing.centre_days(_clean(spark, tables_dir, "biometric"))))


def measure_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return correlations.measure_correlations(_clean_all(spark, tables_dir))


def centre_monthly_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    return targets.centre_monthly_target(_clean(spark, tables_dir, "biometric"))


def district_action_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return targets.district_action_list(_clean(spark, tables_dir, "enrolment"),
                                        _clean(spark, tables_dir, "biometric"))


def same_day_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visits.same_day_updates(_clean(spark, tables_dir, "biometric"),
                                   _clean(spark, tables_dir, "demographic"))


def operator_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.operator_audit(_clean(spark, tables_dir, "biometric"))


def adult_enrolment_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return risk.adult_enrolment_spikes(_clean(spark, tables_dir, "enrolment"))


# Dashboard: every page at once -------------------------------------------------

def dashboard_refresh(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every page's table and count its rows there. Without ``out_dir``
    the tables go to a new folder below the shared checkpoint folder."""
    return refresh.refresh_dashboard(spark, tables_dir, out_dir or scratch_path(spark, "dashboard"))


def dashboard_monthly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly means per record on the dashboard's cleaned feeds."""
    return seasonality.dashboard_monthly_profile(_clean(spark, tables_dir, "enrolment"),
                                                 _clean(spark, tables_dir, "biometric"))
