"""Cross-state distributions of service volumes: trend lines, histograms,
density curves and shape labels, plus the shape of district totals within
each state.

The inputs are small per-state (or per-district) aggregates; the operators
take a ``by`` key so one job handles every metric or state at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.density import density_curve as _density_curve
from ..operators.density import distribution_shape
from ..operators.stats import histogram, ols_lines
from .districts import DEVIATION_CTES
from .multivariate import VOLUME_CTES
from .sql_common import with_report

METRICS = ("enrol", "bio")


def metric_values(volumes: DataFrame, metrics=METRICS) -> DataFrame:
    """Long form (metric, state, value) of the chosen volume columns."""
    return volumes.unpivot(["state"], list(metrics), "metric", "value").select(
        "metric", "state", F.col("value").cast("double").alias("value"))


def volume_trendlines(volumes: DataFrame) -> DataFrame:
    """Bio on enrol and bio on demo, with fitted value and residual per state."""
    lines = volumes.select(F.lit("bio_on_enrol").alias("line"), "state",
                           F.col("enrol").cast("double").alias("x"),
                           F.col("bio").cast("double").alias("y")).unionByName(
        volumes.select(F.lit("bio_on_demo").alias("line"), "state",
                       F.col("demo").cast("double").alias("x"),
                       F.col("bio").cast("double").alias("y")))
    return ols_lines(lines, ["line"], "x", "y").select(
        "line", "state", "x", "y", "slope", "intercept", "r2", "fitted", "residual")


def volume_histograms(volumes: DataFrame, bins: int = 15) -> DataFrame:
    h = histogram(metric_values(volumes), ["metric"], "value", bins, "state_count",
                  max_groups=len(METRICS))
    return h.select("metric", "bin", "bin_lower", "bin_upper", "state_count")


def density_curve(volumes: DataFrame) -> DataFrame:
    return _density_curve(metric_values(volumes), ["metric"], "value",
                          max_groups=len(METRICS))


def volume_distribution(volumes: DataFrame) -> DataFrame:
    s = distribution_shape(metric_values(volumes), ["metric"], "value",
                           max_groups=len(METRICS))
    return s.select("metric", "n", "skew", "peaks", "shape", "skew_direction")


def district_volume_shape(deviation: DataFrame) -> DataFrame:
    """Shape of each state's district enrolment totals."""
    s = distribution_shape(deviation, ["state"], "total_enrolment")
    return s.select("state", "n", "skew", "peak_count", "shape", "skew_direction")


VOLUME_TRENDLINES_SQL = with_report(VOLUME_CTES + """,
l AS (
  SELECT 'bio_on_enrol' AS line, state, CAST(enrol AS DOUBLE) AS x, CAST(bio AS DOUBLE) AS y
  FROM volumes
  UNION ALL
  SELECT 'bio_on_demo', state, CAST(demo AS DOUBLE), CAST(bio AS DOUBLE) FROM volumes),
f AS (
  SELECT line, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept, regr_r2(y, x) AS r2
  FROM l GROUP BY line)
SELECT line, state, x, y, slope, intercept, r2, intercept + slope * x AS fitted,
       y - (intercept + slope * x) AS residual
FROM l JOIN f USING (line)""")

_METRIC_VALUES = """,
mv AS (
  SELECT 'enrol' AS metric, state, CAST(enrol AS DOUBLE) AS value FROM volumes
  UNION ALL
  SELECT 'bio', state, CAST(bio AS DOUBLE) FROM volumes)"""

VOLUME_HISTOGRAMS_SQL = with_report(VOLUME_CTES + _METRIC_VALUES + """,
r AS (SELECT metric, min(value) AS lo, max(value) AS hi, (max(value) - min(value)) / 15.0 AS w
      FROM mv GROUP BY metric),
bn AS (
  SELECT metric, CASE WHEN w = 0 THEN 1
                      ELSE least(CAST(floor((value - lo) / w) AS INT) + 1, 15) END AS bin
  FROM mv JOIN r USING (metric)),
c AS (SELECT metric, bin, count(*) AS n FROM bn GROUP BY metric, bin),
g AS (SELECT metric, lo, w, CAST(i.range AS INT) AS bin FROM r, range(1, 16) i)
SELECT metric, bin, lo + (bin - 1) * w AS bin_lower, lo + bin * w AS bin_upper,
       CAST(coalesce(n, 0) AS BIGINT) AS state_count
FROM g LEFT JOIN c USING (metric, bin)""")


def _density_sql(values_cte: str, key: str, value: str) -> str:
    """Density grid with peak marks, in SQL, over a CTE ``vals(key, value)``."""
    return values_cte + f""",
vals AS (SELECT {key}, CAST({value} AS DOUBLE) AS v FROM src WHERE {value} IS NOT NULL),
st AS (
  SELECT {key}, count(*) AS n, stddev_samp(v) AS s, min(v) AS lo, max(v) AS hi
  FROM vals GROUP BY {key} HAVING count(*) >= 5 AND stddev_samp(v) > 0),
grid AS (
  SELECT {key}, CAST(p.range AS INT) AS point, lo + p.range * (hi - lo) / 199.0 AS x,
         s * pow(n, -0.2) AS h
  FROM st, range(200) p),
dens AS (
  SELECT g.{key}, g.point, g.x,
         avg(exp(-0.5 * pow((g.x - vals.v) / g.h, 2))) / (g.h * sqrt(2 * pi())) AS density
  FROM grid g JOIN vals USING ({key}) GROUP BY g.{key}, g.point, g.x, g.h),
rel AS (
  SELECT *, round(density / max(density) OVER (PARTITION BY {key}), 12) AS r FROM dens),
r1 AS (
  SELECT *, CASE WHEN lag(r) OVER (PARTITION BY {key} ORDER BY point) = r THEN 0 ELSE 1 END AS nw
  FROM rel),
r2 AS (
  SELECT *, sum(nw) OVER (PARTITION BY {key} ORDER BY point ROWS UNBOUNDED PRECEDING) AS run
  FROM r1),
rs AS (SELECT {key}, run, min(point) AS p0, max(point) AS p1, min(r) AS val
       FROM r2 GROUP BY {key}, run),
rn AS (
  SELECT *, lag(val) OVER (PARTITION BY {key} ORDER BY run) AS prev,
         lead(val) OVER (PARTITION BY {key} ORDER BY run) AS nxt
  FROM rs),
pk AS (SELECT {key}, CAST(floor((p0 + p1) / 2) AS INT) AS point FROM rn
       WHERE val > prev AND val > nxt),
curve AS (
  SELECT d.{key}, d.point, d.x, d.density, pk.point IS NOT NULL AS is_peak
  FROM dens d LEFT JOIN pk USING ({key}, point))"""


def _shape_sql(key: str, value: str, tail: str) -> str:
    return f""",
base AS (
  SELECT {key}, count(*) AS n, count({value}) AS nn, stddev_samp({value}) AS s,
         CASE WHEN count({value}) < 3 THEN NULL
              WHEN stddev_samp({value}) = 0 THEN 0.0
              ELSE skewness({value}) END AS skew
  FROM src GROUP BY {key}),
pl AS (SELECT {key}, list(x ORDER BY x) AS peaks FROM curve WHERE is_peak GROUP BY {key}),
sh AS (
  SELECT base.*, coalesce(pl.peaks, []::DOUBLE[]) AS peaks,
         CASE WHEN n < 5 THEN 'Insufficient data for pattern analysis.'
              WHEN nn = 0 THEN 'No data available.'
              WHEN len(coalesce(pl.peaks, [])) = 1 THEN 'Unimodal (Single Peak)'
              WHEN len(coalesce(pl.peaks, [])) = 2 THEN 'Bimodal (Two Peaks)'
              WHEN len(coalesce(pl.peaks, [])) > 2 THEN 'Multimodal (Complex)'
              ELSE 'Uniform/Flat' END AS shape
  FROM base LEFT JOIN pl USING ({key}))
{tail}"""


_SHAPE_DIRECTION = """CASE WHEN shape <> 'Unimodal (Single Peak)' THEN NULL
            WHEN skew > 1 THEN 'Right (Positive)' WHEN skew < -1 THEN 'Left (Negative)'
            ELSE 'Normal' END AS skew_direction"""

DENSITY_CURVE_SQL = with_report(
    VOLUME_CTES + _METRIC_VALUES + _density_sql(
        ",\nsrc AS (SELECT metric, value FROM mv)", "metric", "value") + """
SELECT * FROM curve""")

VOLUME_DISTRIBUTION_SQL = with_report(
    VOLUME_CTES + _METRIC_VALUES
    + _density_sql(",\nsrc AS (SELECT metric, value FROM mv)", "metric", "value")
    + _shape_sql("metric", "value", f"""
SELECT metric, n, skew, peaks, shape, {_SHAPE_DIRECTION} FROM sh"""))

DISTRICT_VOLUME_SHAPE_SQL = with_report(
    DEVIATION_CTES
    + _density_sql(",\nsrc AS (SELECT state, total_enrolment FROM deviation)", "state",
                   "total_enrolment")
    + _shape_sql("state", "total_enrolment", f"""
SELECT state, n, skew, CASE WHEN n >= 5 THEN CAST(len(peaks) AS INT) END AS peak_count,
       shape, {_SHAPE_DIRECTION} FROM sh"""))
