"""Continuously maintained rollups: hourly observation averages and alert counts.

Late rows of any age must update their bucket, so there is no watermark, and a
stream that kept every bucket and row number in its state would grow for ever.
Instead each micro-batch computes the buckets it touches anew from the stored
rows.  Results go into a version log (see ``sinks``); readers take each key's
newest row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from aerolith.operators.reports import downsample
from aerolith.schemas import ALERTS, OBSERVATIONS
from aerolith.sources.tables import distinct_observations, read_alerts, read_stored, stream_table
from aerolith.streaming.sinks import latest_versions, read_batches, write_batch

DOWNSAMPLE_KEYS = ("station_id", "bucket_start")
DOWNSAMPLE_SCHEMA = T.StructType(
    [T.StructField("station_id", T.StringType()), T.StructField("bucket_start", T.TimestampType())]
    + [T.StructField(f"avg_{c}", T.DoubleType())
       for c in ("temp_c", "pressure_hpa", "humidity_pct", "clouds_pct", "wind_speed_ms")]
    + [T.StructField("max_wind_gust_ms", T.DecimalType(6, 3))])
ALERT_COUNT_SCHEMA = T.StructType([
    T.StructField("station_id", T.StringType()), T.StructField("alert_type", T.StringType()),
    T.StructField("window_start", T.TimestampType()), T.StructField("alerts", T.LongType()),
    T.StructField("critical", T.LongType())])
ALERT_COUNT_KEYS = ("station_id", "alert_type", "window_start")


def hourly_averages(obs: DataFrame) -> DataFrame:
    """Averages and maximum gust per station and epoch hour; copies count once."""
    return downsample(distinct_observations(obs), "1 hour")


def alert_counts(alerts: DataFrame) -> DataFrame:
    """Alerts and critical alerts per station, type and 15-minute window; copies (same id) once."""
    d = alerts.dropDuplicates(["alert_id"])
    return d.groupBy("station_id", "alert_type", F.window("created_at", "15 minutes").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("alerts"),
        F.sum(F.when(F.col("severity") == "CRITICAL", 1).otherwise(0)).cast("long").alias("critical"))


def start_rollup(arriving: DataFrame, read: Callable[[SparkSession], DataFrame], time: str, bucket: str,
                 rollup: Callable[[DataFrame], DataFrame], target: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Keep ``rollup`` of a table current: ``arriving`` streams its rows, ``read`` gives all that are stored.

    A batch names the (station, ``bucket`` of ``time``) pairs it touches.  Their
    stored rows, found by a time range that reaches the scan, are rolled up
    whole, so a repeated batch or file changes nothing.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        touched = batch.select("station_id", F.window(time, bucket).alias("_bucket")).distinct().persist()
        try:
            first, last = touched.agg(F.min("_bucket.start"), F.max("_bucket.end")).first()
            if first is None:
                return
            stored = read(batch.sparkSession).where(
                (F.col(time) >= F.lit(first)) & (F.col(time) < F.lit(last)))
            rows = stored.select("*", F.window(time, bucket).alias("_bucket")).join(
                touched, ["station_id", "_bucket"], "left_semi")
            write_batch(rollup(rows.select(*arriving.columns)), target, batch_id)
        finally:
            touched.unpersist()

    writer = arriving.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_stream_downsample(spark: SparkSession, path: str, target: str, checkpoint: str,
                            max_files: int | None = None, available_now: bool = True) -> StreamingQuery:
    return start_rollup(stream_table(spark, path, OBSERVATIONS, max_files), lambda s: read_stored(s, path),
                        "measured_at", "1 hour", hourly_averages, target, checkpoint, available_now)


def start_stream_alert_counts(spark: SparkSession, path: str, target: str, checkpoint: str,
                              max_files: int | None = None, available_now: bool = True) -> StreamingQuery:
    return start_rollup(stream_table(spark, path, ALERTS, max_files), lambda s: read_alerts(s, path),
                        "created_at", "15 minutes", alert_counts, target, checkpoint, available_now)


def current_rollup(spark: SparkSession, target: str, schema, keys) -> DataFrame:
    log = read_batches(spark, target, schema)
    return spark.createDataFrame([], schema) if log is None else latest_versions(log, keys)
