"""One notification per period in which a station has alerts, instead of one per alert.

Alerts of a station at most 15 minutes apart belong to one period.  The periods are a table that follows the alerts: a micro-batch joins its
alerts with the periods they touch and writes what changed, so late alerts of any age extend or join periods and no alert is
read twice.  The table is a log of versions (see ``sinks``); a period that became part of an earlier one is marked as gone.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from aerolith.schemas import ALERTS
from aerolith.sources.tables import stream_table
from aerolith.streaming.sinks import latest_versions, read_batches, write_batch

#: Alerts further apart belong to different periods.
APART = "INTERVAL 15 MINUTES"
KEYS = ("station_id", "started_at")
PERIODS = T.StructType([
    T.StructField("station_id", T.StringType()), T.StructField("started_at", T.TimestampType()),
    T.StructField("ended_at", T.TimestampType()), T.StructField("alerts", T.LongType()), T.StructField("critical", T.LongType()),
    T.StructField("alert_types", T.ArrayType(T.StringType())), T.StructField("gone", T.BooleanType())])
COLUMNS = ("station_id", "started_at", "ended_at", "alerts", "critical", "alert_types", "message")


def quarter_hours(alerts: DataFrame) -> DataFrame:
    """Alerts as short periods: those of a station within the same quarter of an hour always belong together."""
    return alerts.where("created_at IS NOT NULL").groupBy("station_id", F.window("created_at", "15 minutes").alias("_quarter")).agg(
        F.min("created_at").alias("started_at"), (F.max("created_at") + F.expr(APART)).alias("ended_at"), F.count("*").alias("alerts"),
        F.count_if(F.col("severity") == "CRITICAL").alias("critical"), F.collect_set("alert_type").alias("alert_types")).drop("_quarter")


def join_periods(periods: DataFrame) -> DataFrame:
    """Periods of each station that overlap or touch put together."""
    in_order = Window.partitionBy("station_id").orderBy("started_at", "ended_at")
    reached = F.max("ended_at").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = periods.withColumn("_apart", F.when(F.col("started_at") <= reached, 0).otherwise(1))
    numbered = apart.withColumn("_period", F.sum("_apart").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("station_id", "_period").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("alerts").alias("alerts"),
        F.sum("critical").alias("critical"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("alert_types")))).alias("alert_types")).drop("_period")


def current_periods(spark: SparkSession, path: str, before: int | None = None) -> DataFrame:
    """The periods that a table holds now, or held before a micro-batch."""
    log = read_batches(spark, path, PERIODS, before=before)
    whole = spark.createDataFrame([], PERIODS) if log is None else latest_versions(log, KEYS)
    return whole.where("NOT gone").drop("gone")


def notifications(periods: DataFrame) -> DataFrame:
    """Periods with a text for the reader."""
    text = F.format_string("%s: %d alerts, %d of them critical, from %s to %s UTC (%s)", F.coalesce("station_id", F.lit("unknown station")),
                           "alerts", "critical", F.date_format("started_at", "yyyy-MM-dd HH:mm"), F.date_format("ended_at", "yyyy-MM-dd HH:mm"),
                           F.array_join("alert_types", ", "))
    return periods.withColumn("message", text).select(*COLUMNS)


def start_notifications(spark: SparkSession, alerts_path: str, target: str, checkpoint: str, notify: Callable[[DataFrame, int], None] | None = None,
                        max_files: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep the periods of an alerts table in ``target``, and hand each new one to ``notify`` once.

    ``notify`` gets the notifications of a micro-batch and its number.  A period that grows later, or joins another, is not announced again.  After a
    failure the batch is repeated with the same notifications and number.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        new = quarter_hours(batch).persist()
        try:
            first, last = new.agg(F.min("started_at"), F.max("ended_at")).first()
            if first is None:
                return
            stations = new.select("station_id").distinct()
            near = (current_periods(spark, target, before=batch_id).where((F.col("ended_at") >= F.lit(first)) & (F.col("started_at") <= F.lit(last)))
                    .join(stations, "station_id", "left_semi").persist())
            joined = join_periods(near.unionByName(new)).persist()
            gone = near.join(joined, list(KEYS), "left_anti").withColumn("gone", F.lit(True))
            changed = joined.join(near.select(*KEYS, "alerts"), [*KEYS, "alerts"], "left_anti").withColumn("gone", F.lit(False))
            write_batch(changed.unionByName(gone).select(*PERIODS.names), target, batch_id)
            if notify:
                inside = near.select(F.col("station_id").alias("_station"), F.col("started_at").alias("_start"))
                announced = (F.col("station_id") == F.col("_station")) & F.col("_start").between(F.col("started_at"), F.col("ended_at"))
                notify(notifications(joined.join(inside, announced, "left_anti")), batch_id)
            near.unpersist()
            joined.unpersist()
        finally:
            new.unpersist()

    writer = stream_table(spark, alerts_path, ALERTS, max_files).writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
