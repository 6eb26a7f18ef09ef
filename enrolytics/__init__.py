"""Spark analytics for identity-registry activity feeds.

Enrolments, biometric updates and demographic updates arrive as daily count
lines per date and place. This package reads those feeds and computes the
registry's standard reports (age-group shares, peer comparison, quadrant
segmentation, seasonality, churn, distribution shape, isolation-forest
anomalies and workload forecasts) as lazy Spark DataFrames.
"""

__version__ = "0.1.0"
