"""Dashboard, status and data-overview reports as jobs over the stored tables.

Each job takes the session and the folder holding the tables; report
times default to 2026-01-01 00:00 UTC.  The ``*_SQL`` constants state the
same results in DuckDB over views named after the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolith.operators import reports
from aerolith.session import use_utc
from aerolith.sources.tables import distinct_observations, null_flags, read_table

AS_OF = "2026-01-01 00:00:00"
RANGE_STATION = "st_hub_0001"
RANGE_START, RANGE_END = "2025-06-01 00:00:00", "2025-06-30 23:59:59"
ANNOTATION_START, ANNOTATION_END = "2025-12-01 00:00:00", "2026-01-01 00:00:00"


def _obs(spark: SparkSession, tables: str) -> DataFrame:
    use_utc(spark)
    return distinct_observations(read_table(spark, tables, "observations"))


def _stored(spark: SparkSession, tables: str) -> DataFrame:
    """Rows as stored; for maxima and latest values, which copies cannot change."""
    use_utc(spark)
    return read_table(spark, tables, "observations")


def edge_observations(spark: SparkSession, tables: str) -> DataFrame:
    """The three oldest and three newest readings of each station."""
    return reports.edge_observations(_obs(spark, tables), 3)


def latest_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """The 100 most recently created alerts."""
    use_utc(spark)
    return reports.latest_alerts(read_table(spark, tables, "alerts"), 100)


def series_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Last non-null, minimum, maximum and mean temperature per station."""
    return reports.series_summary(_obs(spark, tables))


def station_status_board(spark: SparkSession, tables: str, as_of=AS_OF) -> DataFrame:
    """Freshness, current temperature and alerts of the last 24 hours per station."""
    obs = _stored(spark, tables)
    return reports.station_status_board(
        read_table(spark, tables, "stations"), obs, read_table(spark, tables, "alerts"), as_of
    )


def last_24h(spark: SparkSession, tables: str, as_of=AS_OF) -> DataFrame:
    """Readings from 24 hours before ``as_of`` on."""
    return reports.last_24h(_obs(spark, tables), as_of)


def series_in_range(spark: SparkSession, tables: str, station_id: str = RANGE_STATION,
                    start=RANGE_START, end=RANGE_END) -> DataFrame:
    """One station's raw series in an inclusive range."""
    return reports.series_in_range(_obs(spark, tables), station_id, start, end)


def alert_annotations(spark: SparkSession, tables: str, start=ANNOTATION_START, end=ANNOTATION_END) -> DataFrame:
    """Alerts created in a range as chart annotations."""
    use_utc(spark)
    return reports.alert_annotations(read_table(spark, tables, "alerts"), start, end)


def daily_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Daily temperature and pressure summary per station and UTC date."""
    return reports.daily_stats(_obs(spark, tables))


def source_breakdown(spark: SparkSession, tables: str) -> DataFrame:
    """Archive versus live rows per station."""
    return reports.source_breakdown(null_flags(_stored(spark, tables)))


def downsample(spark: SparkSession, tables: str) -> DataFrame:
    """Hourly averages of the main measures per station, with the strongest gust."""
    return reports.downsample(_obs(spark, tables), "1 hour")


def bucket_series_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Last, minimum, maximum and mean of each station's hourly averages; every hour weighs the same."""
    return reports.bucket_summary(downsample(spark, tables))


def daily_temperature_band(spark: SparkSession, tables: str) -> DataFrame:
    """Minimum, mean and maximum temperature per station and UTC day."""
    return reports.daily_temperature_band(_obs(spark, tables))


def recent_alert_count(spark: SparkSession, tables: str, as_of=AS_OF) -> DataFrame:
    """Alerts created in the 24 hours before ``as_of`` per station, zeros included."""
    use_utc(spark)
    return reports.recent_alert_count(read_table(spark, tables, "stations"), read_table(spark, tables, "alerts"), as_of)


def alert_firing(spark: SparkSession, tables: str, as_of=AS_OF) -> DataFrame:
    """Whether any alert was created in the 15 minutes before ``as_of``, per station."""
    use_utc(spark)
    return reports.alert_firing(read_table(spark, tables, "stations"), read_table(spark, tables, "alerts"), as_of)


def freshness(spark: SparkSession, tables: str, as_of=AS_OF) -> DataFrame:
    """Minutes since each station's newest reading, with a status."""
    return reports.freshness(_stored(spark, tables), as_of)


def current_temperature(spark: SparkSession, tables: str) -> DataFrame:
    """Temperature of each station's newest reading, with its colour band."""
    return reports.current_temperature(_stored(spark, tables))


def dataset_extent(spark: SparkSession, tables: str) -> DataFrame:
    """Rows, first and last reading time and days spanned per station."""
    return reports.dataset_extent(_obs(spark, tables))


def distinct_horizons(spark: SparkSession, tables: str) -> DataFrame:
    """Forecast horizons present in the predictions table."""
    use_utc(spark)
    return reports.distinct_horizons(read_table(spark, tables, "predictions"))


_AS_OF_SQL = "TIMESTAMPTZ '2026-01-01 00:00:00+00'"
_OBS = "(SELECT DISTINCT * FROM observations)"
_BAND_SQL = """CASE WHEN temp_c IS NULL THEN NULL WHEN temp_c < -10 THEN 'below_-10' WHEN temp_c < 0 THEN '-10_to_0'
  WHEN temp_c < 25 THEN '0_to_25' WHEN temp_c < 30 THEN '25_to_30' ELSE '30_plus' END"""

EDGE_OBSERVATIONS_SQL = f"""
SELECT station_id, 'oldest' AS edge, CAST(row_number() OVER (PARTITION BY station_id ORDER BY measured_at, seq) AS INT) AS rank,
       seq, measured_at, temp_c, pressure_hpa, humidity_pct, wind_speed_ms FROM {_OBS} QUALIFY rank <= 3
UNION ALL
SELECT station_id, 'newest', CAST(row_number() OVER (PARTITION BY station_id ORDER BY measured_at DESC, seq DESC) AS INT) AS rank,
       seq, measured_at, temp_c, pressure_hpa, humidity_pct, wind_speed_ms FROM {_OBS} QUALIFY rank <= 3
"""

LATEST_ALERTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY created_at DESC, alert_id DESC) AS INT) AS rank, alert_id, station_id, created_at,
       alert_type, severity, message, measured_at, trigger_value, threshold_value
FROM alerts ORDER BY created_at DESC, alert_id DESC LIMIT 100
"""

SERIES_SUMMARY_SQL = f"""
SELECT station_id, arg_max(temp_c, (measured_at, seq)) FILTER (WHERE temp_c IS NOT NULL) AS last_temp_c,
       min(temp_c) AS min_temp_c, max(temp_c) AS max_temp_c, avg(temp_c)::DOUBLE AS mean_temp_c
FROM {_OBS} GROUP BY station_id
"""

CURRENT_TEMPERATURE_SQL = f"""
SELECT station_id, measured_at, temp_c FROM {_OBS}
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY measured_at DESC, seq DESC) = 1
"""
CURRENT_TEMPERATURE_SQL = f"SELECT *, {_BAND_SQL} AS band FROM ({CURRENT_TEMPERATURE_SQL})"

FRESHNESS_SQL = f"""
WITH f AS (
  SELECT station_id, max(measured_at) AS last_measured_at,
         CAST(round((epoch_us({_AS_OF_SQL}) - epoch_us(max(measured_at))) / 60000000.0) AS BIGINT) AS minutes_since
  FROM {_OBS} GROUP BY station_id)
SELECT *, CASE WHEN minutes_since >= 60 THEN 'stale' WHEN minutes_since >= 30 THEN 'warning' ELSE 'ok' END AS status FROM f
"""

RECENT_ALERT_COUNT_SQL = f"""
WITH ids AS (SELECT station_id FROM stations UNION SELECT station_id FROM alerts WHERE station_id IS NOT NULL)
SELECT i.station_id, count(a.station_id)::BIGINT AS alerts_24h
FROM ids i LEFT JOIN alerts a ON a.station_id = i.station_id AND a.created_at > {_AS_OF_SQL} - INTERVAL 24 HOUR
GROUP BY i.station_id
"""

ALERT_FIRING_SQL = f"""
WITH ids AS (SELECT station_id FROM stations UNION SELECT station_id FROM alerts WHERE station_id IS NOT NULL),
c AS (SELECT i.station_id, count(a.station_id)::BIGINT AS alert_count
      FROM ids i LEFT JOIN alerts a ON a.station_id = i.station_id AND a.created_at > {_AS_OF_SQL} - INTERVAL 15 MINUTE
      GROUP BY i.station_id)
SELECT *, CASE WHEN alert_count > 0 THEN 'firing' ELSE 'ok' END AS state FROM c
"""

STATION_STATUS_BOARD_SQL = f"""
WITH ids AS (SELECT station_id FROM stations UNION SELECT station_id FROM observations UNION
             SELECT station_id FROM alerts),
f AS ({FRESHNESS_SQL}), c AS ({CURRENT_TEMPERATURE_SQL}), r AS ({RECENT_ALERT_COUNT_SQL})
SELECT i.station_id, s.name, f.last_measured_at, f.minutes_since, f.status, c.temp_c, c.band,
       coalesce(r.alerts_24h, 0)::BIGINT AS alerts_24h
FROM ids i LEFT JOIN stations s USING (station_id) LEFT JOIN f USING (station_id) LEFT JOIN c USING (station_id)
LEFT JOIN r USING (station_id) WHERE i.station_id IS NOT NULL
"""

LAST_24H_SQL = f"""
SELECT station_id, seq, measured_at, temp_c, feels_like_c, pressure_hpa, humidity_pct, wind_speed_ms, wind_deg,
       wind_gust_ms, clouds_pct, rain_1h_mm, snow_1h_mm, weather_main, weather_description, visibility_m
FROM {_OBS} WHERE measured_at >= {_AS_OF_SQL} - INTERVAL 24 HOUR
"""

SERIES_IN_RANGE_SQL = f"""
SELECT seq, measured_at, temp_c, feels_like_c, pressure_hpa, humidity_pct, wind_speed_ms, clouds_pct FROM {_OBS}
WHERE station_id = 'st_hub_0001' AND measured_at BETWEEN TIMESTAMPTZ '2025-06-01 00:00:00+00'
  AND TIMESTAMPTZ '2025-06-30 23:59:59+00'
"""

ALERT_ANNOTATIONS_SQL = """
SELECT alert_id, station_id, created_at AS time,
       alert_type || ' (' || severity || '): ' || coalesce(message, '') AS text, severity AS tags
FROM alerts WHERE created_at BETWEEN TIMESTAMPTZ '2025-12-01 00:00:00+00' AND TIMESTAMPTZ '2026-01-01 00:00:00+00'
"""

DAILY_STATS_SQL = f"""
WITH d AS (
  SELECT station_id, CAST(measured_at AT TIME ZONE 'UTC' AS DATE) AS day,
         sum(CAST(temp_c * 1000 AS HUGEINT)) AS ts, count(temp_c) AS tn,
         sum(CAST(pressure_hpa * 100 AS HUGEINT)) AS ps, count(pressure_hpa) AS pn,
         min(temp_c) AS min_temp_c, max(temp_c) AS max_temp_c, count(*)::BIGINT AS readings
  FROM {_OBS} GROUP BY ALL)
SELECT station_id, day,
       CAST(sign(ts) * ((2 * abs(ts) + 10 * tn) // (20 * tn)) / 100 AS DECIMAL(9,2)) AS avg_temp_c,
       min_temp_c, max_temp_c,
       CAST(sign(ps) * ((2 * abs(ps) + 10 * pn) // (20 * pn)) / 10 AS DECIMAL(8,1)) AS avg_pressure_hpa,
       readings
FROM d
"""

SOURCE_BREAKDOWN_SQL = f"""
SELECT station_id, CASE WHEN raw_payload IS NOT NULL THEN 'live' ELSE 'archive' END AS source, count(*)::BIGINT AS rows,
       min(measured_at) AS first_measured_at, max(measured_at) AS last_measured_at
FROM {_OBS} GROUP BY ALL
"""

DOWNSAMPLE_SQL = f"""
SELECT station_id, time_bucket(INTERVAL 1 HOUR, measured_at) AS bucket_start,
       avg(temp_c)::DOUBLE AS avg_temp_c, avg(pressure_hpa)::DOUBLE AS avg_pressure_hpa,
       avg(humidity_pct)::DOUBLE AS avg_humidity_pct, avg(clouds_pct)::DOUBLE AS avg_clouds_pct,
       avg(wind_speed_ms)::DOUBLE AS avg_wind_speed_ms, max(wind_gust_ms) AS max_wind_gust_ms
FROM {_OBS} GROUP BY ALL
"""

BUCKET_SERIES_SUMMARY_SQL = f"""
SELECT station_id, arg_max(avg_temp_c, bucket_start) AS last_temp_c, min(avg_temp_c) AS min_temp_c,
       max(avg_temp_c) AS max_temp_c, avg(avg_temp_c) AS mean_temp_c
FROM ({DOWNSAMPLE_SQL}) GROUP BY station_id
"""

DAILY_TEMPERATURE_BAND_SQL = f"""
SELECT station_id, time_bucket(INTERVAL 1 DAY, measured_at, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS day_start,
       min(temp_c) AS min_temp_c, avg(temp_c)::DOUBLE AS mean_temp_c, max(temp_c) AS max_temp_c
FROM {_OBS} GROUP BY ALL
"""

DATASET_EXTENT_SQL = f"""
SELECT station_id, count(*)::BIGINT AS rows, min(measured_at) AS first_measured_at, max(measured_at) AS last_measured_at,
       floor((epoch_us(max(measured_at)) - epoch_us(min(measured_at))) / 86400000000.0)::BIGINT AS days_spanned
FROM {_OBS} GROUP BY station_id
"""

DISTINCT_HORIZONS_SQL = "SELECT DISTINCT horizon_hours FROM predictions WHERE horizon_hours IS NOT NULL ORDER BY 1"
