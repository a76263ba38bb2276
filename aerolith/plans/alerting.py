"""Alert jobs over stored readings: which readings were anomalous, and the repeatable scan."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.functions.series import DEFAULT_CHUNK_ROWS
from aerolith.operators.anomalies import (
    ALERT_COLUMNS,
    anomaly_alerts as apply_rules,
    extreme_weather_episodes as find_episodes,
    first_alert_per_reading_time,
    new_alerts,
    resolve_alerts as end_alerts,
    to_alert_rows,
)
from aerolith.schemas import WEATHER_MESSAGES
from aerolith.session import new_run_dir, use_utc, work_dir
from aerolith.sources.tables import add_rows, read_alerts, read_stored, read_table, stream_files, table_path
from aerolith.streaming.alerts import Publisher, start_alert_stream, to_folder

# DuckDB statement of the four rules, for comparison in tests.
ANOMALY_ALERTS_SQL = """
WITH obs AS (SELECT DISTINCT * FROM observations),
t AS (
  SELECT station_id, seq, measured_at, CAST(temp_c * 1000 AS HUGEINT) AS x,
         COUNT(*) OVER w AS n,
         SUM(CAST(temp_c * 1000 AS HUGEINT)) OVER w AS s,
         SUM(CAST(temp_c * 1000 AS HUGEINT) * CAST(temp_c * 1000 AS HUGEINT)) OVER w AS q
  FROM obs WHERE temp_c IS NOT NULL
  WINDOW w AS (PARTITION BY station_id ORDER BY measured_at, seq ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
),
p AS (
  SELECT station_id, seq, measured_at, pressure_hpa,
         LAG(pressure_hpa) OVER (PARTITION BY station_id ORDER BY measured_at, seq) AS prev
  FROM obs WHERE pressure_hpa IS NOT NULL
)
SELECT station_id, seq, measured_at, 'TEMP_ANOMALY' AS alert_type, 'WARNING' AS severity,
       CAST(x / 1000.0 AS DECIMAL(10,3)) AS trigger_value,
       CAST(round(s / n / 1000.0 + 2 * sqrt((n * q - s * s) / (n * (n - 1))) / 1000.0, 3) AS DECIMAL(10,3)) AS threshold_value,
       CASE WHEN n * x > s THEN 'up' ELSE 'down' END AS direction
FROM t WHERE n >= 3 AND n * q > s * s AND (n - 1) * (n * x - s) * (n * x - s) > 4 * n * (n * q - s * s)
UNION ALL
SELECT station_id, seq, measured_at, 'PRESSURE_DROP', 'WARNING',
       CAST(abs(pressure_hpa - prev) AS DECIMAL(10,3)), CAST(5 AS DECIMAL(10,3)),
       CASE WHEN pressure_hpa > prev THEN 'up' ELSE 'down' END
FROM p WHERE abs(pressure_hpa - prev) > 5
UNION ALL
SELECT station_id, seq, measured_at, 'HIGH_WIND', CASE WHEN wind_speed_ms > 25 THEN 'CRITICAL' ELSE 'WARNING' END,
       CAST(wind_speed_ms AS DECIMAL(10,3)), CAST(15 AS DECIMAL(10,3)), NULL
FROM obs WHERE wind_speed_ms > 15
UNION ALL
SELECT station_id, seq, measured_at, 'LOW_VISIBILITY', CASE WHEN visibility_m < 200 THEN 'CRITICAL' ELSE 'WARNING' END,
       CAST(visibility_m AS DECIMAL(10,3)), CAST(1000 AS DECIMAL(10,3)), NULL
FROM obs WHERE visibility_m < 1000
"""

# The scan keeps the lowest seq per (station, type, measured_at) and skips stored alerts.
HISTORICAL_ANOMALY_SCAN_SQL = f"""
WITH cand AS ({ANOMALY_ALERTS_SQL}),
best AS (
  SELECT * FROM cand
  QUALIFY row_number() OVER (PARTITION BY station_id, alert_type, measured_at ORDER BY seq) = 1
)
SELECT * FROM best b
WHERE NOT EXISTS (SELECT 1 FROM alerts a WHERE a.station_id = b.station_id
                  AND a.alert_type = b.alert_type AND a.measured_at = b.measured_at)
"""

# Runs are told apart by how many readings of the measure before them met no rule.
EXTREME_WEATHER_EPISODES_SQL = """
WITH obs AS (SELECT DISTINCT * FROM observations),
m AS (
  SELECT station_id, 'HIGH_WIND' AS alert_type, seq, measured_at, wind_speed_ms AS v, wind_speed_ms > 15 AS hit,
         wind_speed_ms > 25 AS critical FROM obs WHERE wind_speed_ms IS NOT NULL
  UNION ALL
  SELECT station_id, 'LOW_VISIBILITY', seq, measured_at, visibility_m, visibility_m < 1000, visibility_m < 200
  FROM obs WHERE visibility_m IS NOT NULL
),
runs AS (
  SELECT *, count(*) FILTER (WHERE NOT hit) OVER (PARTITION BY station_id, alert_type ORDER BY measured_at, seq) AS run FROM m
)
SELECT station_id, alert_type, arg_min(seq, (measured_at, seq)) AS first_seq, min(measured_at) AS started_at,
       max(measured_at) AS ended_at, count(*) AS readings,
       CAST(CASE WHEN alert_type = 'HIGH_WIND' THEN max(v) ELSE min(v) END AS DECIMAL(10,3)) AS peak_value,
       CASE WHEN bool_or(critical) THEN 'CRITICAL' ELSE 'WARNING' END AS severity
FROM runs WHERE hit GROUP BY station_id, alert_type, run
"""

RESOLVE_ALERTS_SQL = f"""
WITH fired AS ({ANOMALY_ALERTS_SQL}),
m AS (
  SELECT DISTINCT station_id, seq, measured_at, unnest([
    CASE WHEN temp_c IS NOT NULL THEN 'TEMP_ANOMALY' END, CASE WHEN pressure_hpa IS NOT NULL THEN 'PRESSURE_DROP' END,
    CASE WHEN wind_speed_ms IS NOT NULL THEN 'HIGH_WIND' END,
    CASE WHEN visibility_m IS NOT NULL THEN 'LOW_VISIBILITY' END]) AS alert_type
  FROM observations
),
calm AS (SELECT m.* FROM m ANTI JOIN fired f ON m.seq = f.seq AND m.alert_type = f.alert_type),
ended AS (
  SELECT a.station_id, a.alert_type, a.measured_at, min(c.measured_at) AS ended_at
  FROM (SELECT DISTINCT station_id, alert_type, measured_at FROM alerts) a
  JOIN calm c ON c.station_id = a.station_id AND c.alert_type = a.alert_type AND c.measured_at > a.measured_at
  GROUP BY ALL
)
SELECT a.* REPLACE (coalesce(a.resolved_at, e.ended_at) AS resolved_at)
FROM alerts a LEFT JOIN ended e USING (station_id, alert_type, measured_at)
"""


def extreme_weather_episodes(spark: SparkSession, tables: str) -> DataFrame:
    """Each unbroken spell of high wind or low visibility per station."""
    use_utc(spark)
    return find_episodes(read_table(spark, tables, "observations"))


def resolve_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """The alerts table with the time at which each alert's condition ended."""
    use_utc(spark)
    return end_alerts(read_table(spark, tables, "alerts"), read_table(spark, tables, "observations"))


def write_resolved_alerts(spark: SparkSession, tables: str, snapshot_path: str) -> None:
    """Write the alerts with their end times as a new snapshot; the stored table stays as it is."""
    resolve_alerts(spark, tables).write.mode("errorifexists").parquet(snapshot_path)


def anomaly_alerts(spark: SparkSession, tables: str, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Apply the four alert rules to every stored reading."""
    use_utc(spark)
    return apply_rules(read_table(spark, tables, "observations"), chunk_rows=chunk_rows).select(*ALERT_COLUMNS)


def scan_candidates(obs: DataFrame, stored_alerts: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Alerts the rules give on ``obs`` that ``stored_alerts`` lacks, one per reading time."""
    cands = first_alert_per_reading_time(apply_rules(obs, chunk_rows=chunk_rows))
    return new_alerts(cands, stored_alerts).select(*ALERT_COLUMNS)


def historical_anomaly_scan(spark: SparkSession, tables: str, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """The alerts a scan of the whole history would add to the stored ones."""
    use_utc(spark)
    return scan_candidates(
        read_table(spark, tables, "observations"), read_table(spark, tables, "alerts"), chunk_rows
    )


def run_historical_scan(
    spark: SparkSession,
    observations_path: str,
    alerts_path: str,
    created_at,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> dict[str, int]:
    """Append the alerts a full-history scan finds to the alerts table; repeatable, also while the alert stream runs.

    Returns the number of new alerts and of those skipped because they were
    stored already or another reading had the same.  The rules are evaluated once; what is
    stored by then is looked up after them.  Run one scan at a time.
    """
    use_utc(spark)
    work_dir(spark)
    fired = apply_rules(read_stored(spark, observations_path), chunk_rows=chunk_rows).checkpoint()
    fresh = new_alerts(first_alert_per_reading_time(fired), read_alerts(spark, alerts_path)).checkpoint()
    total, added = fired.count(), fresh.count()
    if added:
        top = read_alerts(spark, alerts_path).agg(F.max("alert_id")).first()[0] or 0
        add_rows(to_alert_rows(fresh, F.lit(created_at), int(top)), alerts_path)
    return {"new": added, "skipped": total - added}


def run_alert_stream(spark: SparkSession, messages_path: str, alerts_path: str, checkpoint: str, topic: Publisher,
                     max_files: int | None = None) -> None:
    """Apply the rules to landed messages not yet consumed; new alerts go to the alerts table and to ``topic``."""
    use_utc(spark)
    start_alert_stream(spark, stream_files(spark, messages_path, WEATHER_MESSAGES, max_files), alerts_path, checkpoint,
                       topic).awaitTermination()


def load_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """The alerts table after the alerts of the live stream and then those of a scan of the history are loaded into it.

    The stored tables are not modified: ``run_alert_stream`` and ``run_historical_scan`` load into a table.
    """
    use_utc(spark)
    run = new_run_dir(spark, "load-alerts")
    path = table_path(run, "alerts")
    read_table(spark, tables, "alerts").write.parquet(path)
    run_alert_stream(spark, table_path(tables, "weather_messages"), path, f"{run}/checkpoint", to_folder(f"{run}/topic"))
    run_historical_scan(spark, table_path(tables, "observations"), path, dt.datetime(2026, 1, 1))
    return read_alerts(spark, path)
