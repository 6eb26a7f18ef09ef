"""Index of the reference SQL statements kept beside each analysis.

Maps a job name in :mod:`enrolytics.jobs` to the SQL text (DuckDB dialect,
over the landed tables) that states what the job returns. Analyses whose
result is a fitted model (isolation forest, forecast) have no entry.
"""

from __future__ import annotations

from .plans import (audit, awareness, compliance, correlations, directory, distribution,
                    districts, explore, ingest, maintenance, maturity, monitoring, multivariate,
                    places, quality, risk, seasonality, stability, targets, visits)
from .streaming import ledger

REFERENCE_SQL: dict[str, str] = {
    "enrolment_awareness": awareness.ENROLMENT_AWARENESS_SQL,
    "awareness_summary": awareness.AWARENESS_SUMMARY_SQL,
    "awareness_extremes": awareness.AWARENESS_EXTREMES_SQL,
    "awareness_long": awareness.AWARENESS_LONG_SQL,
    "biometric_compliance": compliance.BIOMETRIC_COMPLIANCE_SQL,
    "compliance_summary": compliance.COMPLIANCE_SUMMARY_SQL,
    "compliance_extremes": compliance.COMPLIANCE_EXTREMES_SQL,
    "district_deviation": districts.DISTRICT_DEVIATION_SQL,
    "district_summary": districts.DISTRICT_SUMMARY_SQL,
    "district_extremes": districts.DISTRICT_EXTREMES_SQL,
    "maintenance_quadrants": maintenance.MAINTENANCE_QUADRANTS_SQL,
    "growth_maintenance_correlation": maintenance.GROWTH_MAINTENANCE_CORRELATION_SQL,
    "quadrant_summary": maintenance.QUADRANT_SUMMARY_SQL,
    "maintenance_ratio_extremes": maintenance.MAINTENANCE_RATIO_EXTREMES_SQL,
    "maturity_matrix": maturity.MATURITY_MATRIX_SQL,
    "maturity_summary": maturity.MATURITY_SUMMARY_SQL,
    "zone_distribution": maturity.ZONE_DISTRIBUTION_SQL,
    "maturity_leaders": maturity.MATURITY_LEADERS_SQL,
    "monthly_profile": seasonality.MONTHLY_PROFILE_SQL,
    "seasonality_summary": seasonality.SEASONALITY_SUMMARY_SQL,
    "stability_ratio": stability.STABILITY_RATIO_SQL,
    "stability_summary": stability.STABILITY_SUMMARY_SQL,
    "high_churn_states": stability.HIGH_CHURN_STATES_SQL,
    "most_stable_states": stability.MOST_STABLE_STATES_SQL,
    "stability_outliers": stability.STABILITY_OUTLIERS_SQL,
    "service_volumes": multivariate.SERVICE_VOLUMES_SQL,
    "state_frequency": multivariate.STATE_FREQUENCY_SQL,
    "normalized_bivariate": multivariate.NORMALIZED_BIVARIATE_SQL,
    "log_volumes": multivariate.LOG_VOLUMES_SQL,
    "state_profile": multivariate.STATE_PROFILE_SQL,
    "ingest_enrolment_feed": ingest.INGEST_ENROLMENT_FEED_SQL,
    "ingest_biometric_feed": ingest.INGEST_BIOMETRIC_FEED_SQL,
    "ingest_demographic_feed": ingest.INGEST_DEMOGRAPHIC_FEED_SQL,
    "record_counts": monitoring.RECORD_COUNTS_SQL,
    "child_share_top": monitoring.CHILD_SHARE_TOP_SQL,
    "adult_risk_top": monitoring.ADULT_RISK_TOP_SQL,
    "child_update_laggards": monitoring.CHILD_UPDATE_LAGGARDS_SQL,
    "biometric_workload_top": monitoring.BIOMETRIC_WORKLOAD_TOP_SQL,
    "child_gap_districts": monitoring.CHILD_GAP_DISTRICTS_SQL,
    "ghost_districts": monitoring.GHOST_DISTRICTS_SQL,
    "growth_maturity_shares": monitoring.GROWTH_MATURITY_SHARES_SQL,
    "churn_index": monitoring.CHURN_INDEX_SQL,
    "biometric_pincode_risk": risk.BIOMETRIC_PINCODE_RISK_SQL,
    "enrolment_pincode_risk": risk.ENROLMENT_PINCODE_RISK_SQL,
    "demographic_pincode_risk": risk.DEMOGRAPHIC_PINCODE_RISK_SQL,
    "volume_trendlines": distribution.VOLUME_TRENDLINES_SQL,
    "volume_histograms": distribution.VOLUME_HISTOGRAMS_SQL,
    "density_curve": distribution.DENSITY_CURVE_SQL,
    "volume_distribution": distribution.VOLUME_DISTRIBUTION_SQL,
    "district_volume_shape": distribution.DISTRICT_VOLUME_SHAPE_SQL,
    "browse_page": explore.BROWSE_PAGE_SQL,
    "explore_xy": explore.MEASURE_BARS_SQL,
    "place_month_volumes": places.PLACE_MONTH_VOLUMES_SQL,
    "pincode_directory": directory.PINCODE_DIRECTORY_SQL,
    "activity_ledger": ledger.ACTIVITY_LEDGER_SQL,
    "same_day_updates": visits.SAME_DAY_UPDATES_SQL,
    "centre_monthly_target": targets.CENTRE_MONTHLY_TARGET_SQL,
    "district_action_list": targets.DISTRICT_ACTION_LIST_SQL,
    "operator_audit": audit.OPERATOR_AUDIT_SQL,
    "measure_correlations": correlations.MEASURE_CORRELATIONS_SQL,
    "adult_enrolment_spikes": risk.ADULT_ENROLMENT_SPIKES_SQL,
    "dashboard_monthly_profile": seasonality.DASHBOARD_MONTHLY_PROFILE_SQL,
    "feed_quality": quality.FEED_QUALITY_SQL,
    "dashboard_service_volumes": multivariate.DASHBOARD_SERVICE_VOLUMES_SQL,
    "zero_update_districts": monitoring.ZERO_UPDATE_DISTRICTS_SQL,
}
