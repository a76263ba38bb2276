"""Hourly series, features, profiles and baseline forecast diagnostics as jobs.

All of these start from the stored readings: deduplicate, resample to one row
per station and hour, fill and interpolate, then compute.  Local calendar
parts use Europe/Warsaw.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolith.functions.timefns import DEFAULT_TZ
from aerolith.operators import evaluation, features, hourly, profiling
from aerolith.plans.series_store import hourly_series
from aerolith.session import stored_once, use_utc
from aerolith.sources.tables import OBSERVATION_COLUMNS, distinct_observations, null_flags, read_table


def readings(spark: SparkSession, tables: str) -> DataFrame:
    use_utc(spark)
    return distinct_observations(read_table(spark, tables, "observations"))


def stored_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Readings as stored, copies included, for aggregates that copies cannot change."""
    use_utc(spark)
    return read_table(spark, tables, "observations")


def filled_series(spark: SparkSession, tables: str) -> DataFrame:
    """The filled and interpolated hourly series of every station.

    Starts from the stored hourly series if the folder has one.  Otherwise resampling keeps the value at the latest
    (time, seq) of each hour, which copies of a row share, so it reads the stored rows without a dedup pass.
    """
    use_utc(spark)
    return hourly.fill_and_interpolate(hourly_series(spark, tables))


def resample_hourly(spark: SparkSession, tables: str) -> DataFrame:
    """One row per station and hour with the last known value of each measure."""
    return hourly.resample_hourly(stored_rows(spark, tables))


def last_reading_per_hour(spark: SparkSession, tables: str) -> DataFrame:
    """The latest stored row of each station and UTC hour."""
    return hourly.last_reading_per_hour(stored_rows(spark, tables))


def fill_and_interpolate(spark: SparkSession, tables: str) -> DataFrame:
    """Defaults and time interpolation over each station's hourly series."""
    return filled_series(spark, tables)


def calendar_features(spark: SparkSession, tables: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Local calendar and cyclic time features of each hourly row."""
    return features.calendar_features(filled_series(spark, tables), tz)


def lag_features(spark: SparkSession, tables: str) -> DataFrame:
    """Lagged values and differences counted in rows of the hourly series."""
    return features.lag_features(filled_series(spark, tables))


def rolling_features(spark: SparkSession, tables: str) -> DataFrame:
    """Rolling means and spreads over 3, 6 and 24 rows."""
    return features.rolling_features(filled_series(spark, tables))


def lead_targets(spark: SparkSession, tables: str) -> DataFrame:
    """Temperature 1, 3, 6 and 24 rows ahead."""
    return features.lead_targets(filled_series(spark, tables))


def build_features(spark: SparkSession, tables: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """The 59-feature table with four targets for every station and hour."""
    return features.feature_frame(filled_series(spark, tables), tz)


def chronological_split(spark: SparkSession, tables: str, train_share: float = 0.8) -> DataFrame:
    """Complete feature rows labelled train (first 80 percent per station) or test."""
    return features.chronological_split(build_features(spark, tables), train_share)


def sparse_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Measures of the filled hourly series that are more than half NULL."""
    return features.sparse_columns(filled_series(spark, tables), hourly.MEASURES)


def null_profile(spark: SparkSession, tables: str) -> DataFrame:
    """NULL count and share for every observations column with missing values."""
    return profiling.null_profile(null_flags(stored_rows(spark, tables)))


def describe_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Summary statistics of ten measures over all stored readings."""
    return profiling.describe_columns(readings(spark, tables))


def histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Density histograms of six measures of the hourly series."""
    return profiling.histogram(stored_once(filled_series(spark, tables).select(*profiling.DISTRIBUTION_VARS), "series"))


def delta_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Hourly temperature and pressure changes in 60 bins."""
    return profiling.delta_histogram(stored_once(lag_features(spark, tables).select(*profiling.DELTAS), "deltas"))


def kernel_density(spark: SparkSession, tables: str) -> DataFrame:
    """Gaussian kernel density curves of six measures on a 1000-point grid."""
    return profiling.kernel_density(stored_once(filled_series(spark, tables).select(*profiling.DISTRIBUTION_VARS), "series"))


def monthly_box_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Box-plot statistics of temperature per station and local month."""
    return profiling.monthly_box_stats(filled_series(spark, tables))


def precipitation_share(spark: SparkSession, tables: str) -> DataFrame:
    """Hours with rain and with snow per station."""
    return profiling.precipitation_share(filled_series(spark, tables))


def daily_precipitation(spark: SparkSession, tables: str) -> DataFrame:
    """Rain and snow totals per station and local day, empty days as zero."""
    return profiling.daily_precipitation(filled_series(spark, tables))


def diurnal_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Mean temperature and spread by local hour per station."""
    return profiling.diurnal_profile(filled_series(spark, tables))


def weekday_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Temperature and wind by local weekday per station."""
    return profiling.weekday_profile(filled_series(spark, tables))


def hour_weekday_pivot(spark: SparkSession, tables: str) -> DataFrame:
    """Mean temperature in a 24 x 7 grid of local hour and weekday."""
    return profiling.hour_weekday_pivot(filled_series(spark, tables))


def correlation_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Pearson correlation of each pair of ten measures per station."""
    return profiling.correlation_matrix(filled_series(spark, tables))


def autocorrelation(spark: SparkSession, tables: str) -> DataFrame:
    """Temperature autocorrelation at lags 1 to 48 rows per station."""
    return profiling.autocorrelation(filled_series(spark, tables))


def strongest_lags(spark: SparkSession, tables: str) -> DataFrame:
    """The five lags of highest temperature autocorrelation per station."""
    return profiling.strongest_lags(autocorrelation(spark, tables))


def delta_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """1st and 99th percentiles of the one-step temperature change per station."""
    return profiling.delta_quantiles(filled_series(spark, tables))


def approx_delta_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate pooled percentiles of the one-step temperature change."""
    return profiling.approx_delta_quantiles(filled_series(spark, tables))


def approx_monthly_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate temperature quartiles per station and local month."""
    return profiling.approx_monthly_quantiles(filled_series(spark, tables))


def persistence_scored(spark: SparkSession, tables: str) -> DataFrame:
    return evaluation.persistence_scored(filled_series(spark, tables))


def persistence_forecast_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """MAE, RMSE and MAPE per horizon of the persistence forecast."""
    return evaluation.error_metrics(persistence_scored(spark, tables)).select(
        "horizon_hours", "rows", "mae", "rmse", "mape")


def residual_distribution(spark: SparkSession, tables: str) -> DataFrame:
    """Error histogram in 50 bins per horizon, persistence forecast."""
    return evaluation.residual_distribution(stored_once(persistence_scored(spark, tables), "scored"))


def bias_by_decile(spark: SparkSession, tables: str) -> DataFrame:
    """Mean actual and error by decile of the actual, persistence forecast."""
    return evaluation.bias_by_decile(stored_once(persistence_scored(spark, tables), "scored"))


def error_by_calendar(spark: SparkSession, tables: str) -> DataFrame:
    """MAE by local hour and month of issue, persistence forecast."""
    return evaluation.error_by_calendar(persistence_scored(spark, tables))


def residual_autocorrelation(spark: SparkSession, tables: str) -> DataFrame:
    """Error autocorrelation per station and horizon, persistence forecast."""
    return evaluation.residual_autocorrelation(persistence_scored(spark, tables))


_OBS = "(SELECT DISTINCT * FROM observations)"

RESAMPLE_HOURLY_SQL = f"""
SELECT * FROM (
  SELECT station_id, date_trunc('hour', measured_at) AS hour_start,
  {", ".join(f"arg_max({c}, (measured_at, seq)) FILTER (WHERE {c} IS NOT NULL) AS {c}" for c in hourly.MEASURES)}
  FROM {_OBS} GROUP BY ALL) WHERE temp_c IS NOT NULL
"""

LAST_READING_PER_HOUR_SQL = f"""
SELECT station_id, date_trunc('hour', measured_at) AS hour_start, seq, measured_at, temp_c FROM {_OBS}
QUALIFY row_number() OVER (PARTITION BY station_id, date_trunc('hour', measured_at)
                           ORDER BY measured_at DESC, seq DESC) = 1
"""

NULL_PROFILE_SQL = """
WITH o AS (SELECT DISTINCT * FROM observations),
u AS (UNPIVOT (SELECT {cols} FROM o) ON COLUMNS(*) INTO NAME column_name VALUE isn)
SELECT column_name, sum(isn)::BIGINT AS null_count,
       CAST(((20000 * sum(isn) + (SELECT count(*) FROM o)) // (2 * (SELECT count(*) FROM o))) / 100
            AS DECIMAL(5,2)) AS null_pct
FROM u GROUP BY column_name HAVING sum(isn) > 0
"""

DESCRIBE_COLUMNS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count({c})::BIGINT AS count, avg({c})::DOUBLE AS mean,
       stddev_samp({c})::DOUBLE AS std, min({c})::DOUBLE AS min,
       quantile_cont({c}::DOUBLE, 0.25) AS p25, quantile_cont({c}::DOUBLE, 0.5) AS p50,
       quantile_cont({c}::DOUBLE, 0.75) AS p75, max({c})::DOUBLE AS max FROM {_OBS}"""
    for c in profiling.DESCRIBED
)


def null_profile_sql(columns=OBSERVATION_COLUMNS) -> str:
    """The NULL profile statement for a table with ``columns``."""
    cols = ", ".join(f"CAST({c} IS NULL AS INT) AS {c}" for c in columns)
    return NULL_PROFILE_SQL.replace("{cols}", cols)


def _filled_sql() -> str:
    measures = hourly.MEASURES
    base = ", ".join(
        f"coalesce({c}, 0)::DOUBLE AS {c}" if c in hourly.ZERO_FILLED
        else "coalesce(wind_gust_ms, wind_speed_ms)::DOUBLE AS wind_gust_ms" if c == "wind_gust_ms"
        else f"{c}::DOUBLE AS {c}" for c in measures)
    sides = ",\n  ".join(
        f"last_value(CASE WHEN {c} IS NOT NULL THEN t END IGNORE NULLS) OVER up AS {c}_bt, "
        f"last_value({c} IGNORE NULLS) OVER up AS {c}_bv, "
        f"first_value(CASE WHEN {c} IS NOT NULL THEN t END IGNORE NULLS) OVER down AS {c}_at, "
        f"first_value({c} IGNORE NULLS) OVER down AS {c}_av" for c in hourly.INTERPOLATED)
    out = ", ".join(
        f"{c}" if c in hourly.ZERO_FILLED else
        f"CASE WHEN {c}_bv IS NULL THEN NULL WHEN {c}_av IS NULL OR {c}_at = {c}_bt THEN {c}_bv "
        f"ELSE {c}_bv + ({c}_av - {c}_bv) * ((t - {c}_bt) / ({c}_at - {c}_bt)) END AS {c}" for c in measures)
    return f"""
WITH h AS ({RESAMPLE_HOURLY_SQL}),
d AS (SELECT station_id, hour_start, epoch_us(hour_start)::DOUBLE AS t, {base} FROM h),
i AS (SELECT *, {sides}
      FROM d
      WINDOW up AS (PARTITION BY station_id ORDER BY hour_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
             down AS (PARTITION BY station_id ORDER BY hour_start ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
SELECT station_id, hour_start, {out} FROM i
"""


# The filled hourly series, then statements over it; local calendar parts in Europe/Warsaw.
FILL_AND_INTERPOLATE_SQL = _filled_sql()
_FILLED = f"({FILL_AND_INTERPOLATE_SQL})"
_LOCAL = "(hour_start AT TIME ZONE 'Europe/Warsaw')"
_SERIES = "(PARTITION BY station_id ORDER BY hour_start)"

LEAD_TARGETS_SQL = f"""
SELECT station_id, hour_start,
       {", ".join(f"lead(temp_c, {h}) OVER {_SERIES} AS target_temp_{h}h" for h in features.HORIZONS)}
FROM {_FILLED}
"""

LAG_FEATURES_SQL = f"""
SELECT station_id, hour_start,
       {", ".join(f"lag({features.SOURCE[c.split('_')[0]]}, {int(c.split('_')[-1][:-1])}) OVER {_SERIES} AS {c}"
                  for c in features.LAG_FEATURES)},
       {", ".join(f"{features.SOURCE[p]} - lag({features.SOURCE[p]}, {n}) OVER {_SERIES} AS {p}_delta_{n}h"
                  for p, n in features.DELTAS)}
FROM {_FILLED}
"""

ROLLING_FEATURES_SQL = f"""
SELECT station_id, hour_start,
       {", ".join(
           f"avg(temp_c) OVER (PARTITION BY station_id ORDER BY hour_start ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW) AS temp_roll_mean_{n}h, "
           f"stddev_samp(temp_c) OVER (PARTITION BY station_id ORDER BY hour_start ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW) AS temp_roll_std_{n}h, "
           f"avg(pressure_hpa) OVER (PARTITION BY station_id ORDER BY hour_start ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW) AS pressure_roll_mean_{n}h"
           for n in features.ROLL_WINDOWS)}
FROM {_FILLED}
"""

PRECIPITATION_SHARE_SQL = f"""
SELECT station_id, count(*)::BIGINT AS hours, count(*) FILTER (WHERE rain_1h_mm > 0)::BIGINT AS rain_hours,
       100.0 * count(*) FILTER (WHERE rain_1h_mm > 0) / count(*) AS rain_pct,
       count(*) FILTER (WHERE snow_1h_mm > 0)::BIGINT AS snow_hours,
       100.0 * count(*) FILTER (WHERE snow_1h_mm > 0) / count(*) AS snow_pct
FROM {_FILLED} GROUP BY station_id
"""

DIURNAL_PROFILE_SQL = f"""
SELECT station_id, hour({_LOCAL})::INT AS hour, avg(temp_c) AS mean_temp_c, stddev_samp(temp_c) AS std_temp_c,
       avg(temp_c) + stddev_samp(temp_c) AS upper, avg(temp_c) - stddev_samp(temp_c) AS lower
FROM {_FILLED} WHERE temp_c IS NOT NULL GROUP BY ALL
"""

WEEKDAY_PROFILE_SQL = f"""
SELECT station_id, (isodow({_LOCAL}) - 1)::INT AS dayofweek, avg(temp_c) AS mean_temp_c,
       stddev_samp(temp_c) AS std_temp_c, avg(wind_speed_ms) AS mean_wind_speed_ms
FROM {_FILLED} GROUP BY ALL
"""

HOUR_WEEKDAY_PIVOT_SQL = f"""
SELECT station_id, hour({_LOCAL})::INT AS hour,
       {", ".join(f"avg(temp_c) FILTER (WHERE isodow({_LOCAL}) - 1 = {k}) AS d{k}" for k in range(7))}
FROM {_FILLED} GROUP BY ALL
"""

DELTA_QUANTILES_SQL = f"""
SELECT station_id, count(delta)::BIGINT AS n, quantile_cont(delta, 0.01) AS p01, quantile_cont(delta, 0.99) AS p99
FROM (SELECT station_id, temp_c - lag(temp_c) OVER {_SERIES} AS delta FROM {_FILLED})
WHERE delta IS NOT NULL GROUP BY station_id
"""

PERSISTENCE_FORECAST_METRICS_SQL = f"""
WITH s AS (
  SELECT h AS horizon_hours, temp_c - lead_t AS error, lead_t AS actual
  FROM (SELECT temp_c, {", ".join(f"lead(temp_c, {h}) OVER {_SERIES} AS a{h}" for h in features.HORIZONS)} FROM {_FILLED})
  CROSS JOIN LATERAL (VALUES {", ".join(f"({h}, a{h})" for h in features.HORIZONS)}) v(h, lead_t)
  WHERE temp_c IS NOT NULL AND lead_t IS NOT NULL)
SELECT horizon_hours::INT AS horizon_hours, count(*)::BIGINT AS rows, avg(abs(error)) AS mae,
       sqrt(avg(error * error)) AS rmse,
       100 * avg(CASE WHEN abs(actual) > 0.5 THEN abs(error / actual) END) AS mape
FROM s GROUP BY horizon_hours
"""

CALENDAR_FEATURES_SQL = f"""
SELECT station_id, hour_start, hour::INT AS hour, dow::INT AS dayofweek, month::INT AS month,
       dayofyear({_LOCAL})::INT AS dayofyear, CASE WHEN dow >= 5 THEN 1 ELSE 0 END AS is_weekend,
       sin(2 * pi() * hour / 24) AS hour_sin, cos(2 * pi() * hour / 24) AS hour_cos,
       sin(2 * pi() * month / 12) AS month_sin, cos(2 * pi() * month / 12) AS month_cos,
       sin(2 * pi() * dow / 7) AS dow_sin, cos(2 * pi() * dow / 7) AS dow_cos
FROM (SELECT *, hour({_LOCAL}) AS hour, isodow({_LOCAL}) - 1 AS dow, month({_LOCAL}) AS month FROM {_FILLED})
"""

AUTOCORRELATION_SQL = f"""
WITH s AS (SELECT station_id, temp_c AS x,
                  {", ".join(f"lag(temp_c, {k}) OVER {_SERIES} AS l{k}" for k in range(1, profiling.MAX_LAG + 1))}
           FROM {_FILLED}),
p AS (SELECT station_id, v.lag, x, v.y FROM s
      CROSS JOIN LATERAL (VALUES {", ".join(f"({k}, l{k})" for k in range(1, profiling.MAX_LAG + 1))}) v(lag, y))
SELECT station_id, lag::INT AS lag, regr_count(x, y)::BIGINT AS pairs,
       regr_sxy(x, y) / nullif(sqrt(regr_sxx(x, y) * regr_syy(x, y)), 0) AS r
FROM p GROUP BY ALL
"""

CORRELATION_MATRIX_SQL = " UNION ALL ".join(
    f"""SELECT station_id, '{a}' AS var_a, '{b}' AS var_b, regr_count({a}, {b})::BIGINT AS n,
       regr_sxy({a}, {b}) / nullif(sqrt(regr_sxx({a}, {b}) * regr_syy({a}, {b})), 0) AS r
FROM {_FILLED} GROUP BY station_id"""
    for i, a in enumerate(profiling.CORRELATED) for b in profiling.CORRELATED[i + 1:])

MONTHLY_BOX_STATS_SQL = f"""
WITH t AS (SELECT station_id, month({_LOCAL})::INT AS month, temp_c AS x FROM {_FILLED} WHERE temp_c IS NOT NULL),
q AS (SELECT station_id, month, count(*)::BIGINT AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM t GROUP BY ALL)
SELECT q.station_id, q.month, n, q1, median, q3, q3 - q1 AS iqr,
       min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
       max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
       count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1))::BIGINT AS outliers
FROM q JOIN t USING (station_id, month) GROUP BY q.station_id, q.month, n, q1, median, q3
"""

STRONGEST_LAGS_SQL = f"""
SELECT station_id, CAST(row_number() OVER (PARTITION BY station_id ORDER BY r DESC, lag DESC) AS INT) AS rank, lag, r
FROM ({AUTOCORRELATION_SQL}) WHERE r IS NOT NULL QUALIFY rank <= 5
"""

DAILY_PRECIPITATION_SQL = f"""
WITH f AS (SELECT station_id, CAST({_LOCAL} AS DATE) AS day, rain_1h_mm, snow_1h_mm FROM {_FILLED}),
s AS (SELECT station_id, day, sum(rain_1h_mm) AS rain_mm, sum(snow_1h_mm) AS snow_mm FROM f GROUP BY ALL),
d AS (SELECT station_id, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day
      FROM s GROUP BY station_id)
SELECT d.station_id, d.day, coalesce(s.rain_mm, 0)::DOUBLE AS rain_mm, coalesce(s.snow_mm, 0)::DOUBLE AS snow_mm
FROM d LEFT JOIN s USING (station_id, day)
"""

SPARSE_COLUMNS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL)::DOUBLE / count(*) AS null_share,
       count(*) FILTER (WHERE {c} IS NULL)::DOUBLE / count(*) > 0.5 AS dropped FROM {_FILLED}"""
    for c in hourly.MEASURES)

_SCORED = f"""(
  SELECT station_id, hour_start, h AS horizon_hours, temp_c AS prediction, lead_t AS actual, temp_c - lead_t AS error
  FROM (SELECT station_id, hour_start, temp_c,
               {", ".join(f"lead(temp_c, {h}) OVER {_SERIES} AS a{h}" for h in features.HORIZONS)} FROM {_FILLED})
  CROSS JOIN LATERAL (VALUES {", ".join(f"({h}, a{h})" for h in features.HORIZONS)}) v(h, lead_t)
  WHERE temp_c IS NOT NULL AND lead_t IS NOT NULL)"""

ERROR_BY_CALENDAR_SQL = f"""
SELECT horizon_hours::INT AS horizon_hours, 'hour' AS by, hour({_LOCAL})::INT AS value, count(*)::BIGINT AS rows,
       avg(abs(error)) AS mae FROM {_SCORED} GROUP BY ALL
UNION ALL
SELECT horizon_hours::INT, 'month', month({_LOCAL})::INT, count(*)::BIGINT, avg(abs(error)) FROM {_SCORED} GROUP BY ALL
"""

BIAS_BY_DECILE_SQL = f"""
WITH s AS {_SCORED},
e AS (SELECT horizon_hours, quantile_cont(actual, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1]) AS edges
      FROM s GROUP BY horizon_hours),
b AS (SELECT s.horizon_hours, actual, error, len(list_filter(edges, lambda q: q <= actual)) AS bin
      FROM s JOIN e USING (horizon_hours))
SELECT horizon_hours::INT AS horizon_hours, bin::INT AS bin, count(*)::BIGINT AS rows, avg(actual) AS mean_actual,
       avg(error) AS mean_error
FROM b WHERE bin BETWEEN 1 AND 10 GROUP BY ALL
"""

RESIDUAL_AUTOCORRELATION_SQL = f"""
WITH s AS (SELECT station_id, horizon_hours, error AS x, count(*) OVER (PARTITION BY station_id, horizon_hours) AS n,
                  {", ".join(f"lag(error, {k}) OVER (PARTITION BY station_id, horizon_hours ORDER BY hour_start) AS l{k}"
                             for k in range(1, profiling.MAX_LAG + 1))}
           FROM {_SCORED}),
p AS (SELECT station_id, horizon_hours, n, v.lag, x, v.y FROM s
      CROSS JOIN LATERAL (VALUES {", ".join(f"({k}, l{k})" for k in range(1, profiling.MAX_LAG + 1))}) v(lag, y))
SELECT station_id, horizon_hours::INT AS horizon_hours, lag::INT AS lag,
       regr_sxy(x, y) / nullif(sqrt(regr_sxx(x, y) * regr_syy(x, y)), 0) AS r, 1.96 / sqrt(n) AS band
FROM p WHERE lag <= least(48, n // 2 - 1) GROUP BY station_id, horizon_hours, lag, n
"""
