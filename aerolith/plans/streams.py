"""Streaming jobs run to completion over the stored tables.

Each job reads its table as a stream from the first file, runs with an
``availableNow`` trigger into a fresh folder under the shared work folder,
and returns what the stream produced.  The same start functions run
continuously in production with a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.session import new_run_dir, use_utc
from aerolith.sources.tables import table_path
from aerolith.streaming import alerts as stream_alerts
from aerolith.streaming import ingest as stream_ingest
from aerolith.streaming import notifications as notices
from aerolith.streaming import rollups
from aerolith.streaming.sinks import written_rows


def _run_alert_stream(spark: SparkSession, tables: str) -> str:
    """Run the detector over the landed messages; the folder with what it wrote."""
    use_utc(spark)
    run = new_run_dir(spark, "alert-stream")
    messages = stream_ingest.read_message_files(spark, table_path(tables, "weather_messages"))
    q = stream_alerts.start_alert_stream(
        spark, messages, table_path(tables, "alerts"), f"{run}/checkpoint", stream_alerts.to_folder(f"{run}/topic"),
        f"{run}/emitted", f"{run}/alerts")
    q.awaitTermination()
    return run


def anomaly_alert_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Alerts the live stream detector emits over the landed messages, past stored alerts."""
    return written_rows(spark, f"{_run_alert_stream(spark, tables)}/emitted", stream_alerts.EMITTED_SCHEMA)


def alert_topic_messages(spark: SparkSession, tables: str) -> DataFrame:
    """The JSON records the detector publishes to the alert topic, with their members as columns."""
    records = written_rows(spark, f"{_run_alert_stream(spark, tables)}/topic", stream_alerts.TOPIC_SCHEMA, fmt="json")
    return records.select(F.from_json("value", stream_alerts.ALERT_RECORD).alias("alert"), "value").select("alert.*", "value")


def stream_downsample(spark: SparkSession, tables: str) -> DataFrame:
    """Hourly averages maintained from the observation files as a stream."""
    use_utc(spark)
    run = new_run_dir(spark, "stream-downsample")
    q = rollups.start_stream_downsample(spark, table_path(tables, "observations"), f"{run}/rollup", f"{run}/checkpoint")
    q.awaitTermination()
    return rollups.current_rollup(spark, f"{run}/rollup", rollups.DOWNSAMPLE_SCHEMA, list(rollups.DOWNSAMPLE_KEYS))


def stream_alert_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Alert counts per station, type and 15-minute window, maintained from the alerts as a stream."""
    use_utc(spark)
    run = new_run_dir(spark, "stream-alert-counts")
    q = rollups.start_stream_alert_counts(spark, table_path(tables, "alerts"), f"{run}/rollup", f"{run}/checkpoint")
    q.awaitTermination()
    return rollups.current_rollup(spark, f"{run}/rollup", rollups.ALERT_COUNT_SCHEMA,
                                  list(rollups.ALERT_COUNT_KEYS))


def alert_notifications(spark: SparkSession, tables: str) -> DataFrame:
    """One notification per period in which a station's alert check fires, maintained from the alerts as a stream."""
    use_utc(spark)
    run = new_run_dir(spark, "alert-notifications")
    notify = stream_alerts.to_folder(f"{run}/notifications")
    notices.start_notifications(spark, table_path(tables, "alerts"), f"{run}/periods", f"{run}/checkpoint", notify).awaitTermination()
    return notices.notifications(notices.current_periods(spark, f"{run}/periods"))


# A period starts with each alert that follows the station's alert before it by over 15 minutes.
ALERT_NOTIFICATIONS_SQL = """
WITH gaps AS (
  SELECT *, coalesce(created_at > lag(created_at) OVER w + INTERVAL 15 MINUTE, TRUE) AS starts
  FROM alerts WINDOW w AS (PARTITION BY station_id ORDER BY created_at)),
periods AS (SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY station_id ORDER BY created_at) AS period FROM gaps)
SELECT station_id, min(created_at) AS started_at, max(created_at) + INTERVAL 15 MINUTE AS ended_at, count(*) AS alerts,
       count(*) FILTER (WHERE severity = 'CRITICAL') AS critical, list_sort(list(DISTINCT alert_type)) AS alert_types
FROM periods GROUP BY station_id, period
"""
