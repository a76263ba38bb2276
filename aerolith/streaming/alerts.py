"""Alert rules on the live message stream.

Each micro-batch runs the batch rules over its readings in order of arrival.  Before them come the last readings of their
stations, kept in a small table: 20 with a temperature and one with a pressure, which is all that the rules look back on.
A busy station's readings are cut into chunks like in the batch rules, so no task holds them all.

Two small tables stand for the stream's state, each written anew by every batch: those last readings, and which
message offsets were seen, as ranges.  Stored alerts are looked up in every batch.  A repeated batch finds the
same state and replaces its own output, so a restart neither loses nor repeats an alert.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from aerolith.operators.anomalies import BY_ARRIVAL, anomaly_alerts, first_alert_per_reading_time, new_alerts, to_alert_rows
from aerolith.operators.ingest import MAX_PARTITIONS, message_number, parse_messages, split_rejects
from aerolith.schemas import ALERTS
from aerolith.sources.tables import added_path, distinct_messages, read_stored
from aerolith.streaming.sinks import Snapshots, first_batch_number, pinned_value, read_batches, write_batch

#: Readings with a temperature that the temperature rule looks back on.
WINDOW = 20
STREAM_ALERT_COLUMNS = ("station_id", "measured_at", "alert_type", "severity", "trigger_value", "threshold_value",
                        "direction", "message", "msg_offset")
#: Offsets of a partition that are put into ranges together.
OFFSETS_TOGETHER = 1 << 17

#: Takes the alert records (``key``, ``value``) of a micro-batch and its number.
Publisher = Callable[[DataFrame, int], None]

READING_SCHEMA = T.StructType([
    T.StructField("station_id", T.StringType()), T.StructField("seq", T.LongType()),
    T.StructField("measured_at", T.TimestampType()), T.StructField("temp_c", T.DecimalType(7, 3)),
    T.StructField("pressure_hpa", T.DecimalType(7, 2)), T.StructField("wind_speed_ms", T.DecimalType(6, 3)),
    T.StructField("visibility_m", T.IntegerType())])
SEEN_SCHEMA = T.StructType([
    T.StructField("kafka_partition", T.IntegerType()), T.StructField("first", T.LongType()), T.StructField("last", T.LongType())])


def readings_from_messages(messages: DataFrame) -> DataFrame:
    """Accepted messages as readings.

    ``seq`` is the message's number over all partitions, for offsets repeat between them.
    """
    good, _ = split_rejects(parse_messages(messages))
    return good.select(
        F.col("station_key").alias("station_id"),
        message_number(F.col("msg_offset"), F.col("kafka_partition")).cast("long").alias("seq"), "measured_at",
        (F.col("temp_k") - F.lit(Decimal("273.15"))).cast("decimal(7,3)").alias("temp_c"),
        "pressure_hpa", "wind_speed_ms", "visibility_m")


def unseen_messages(messages: DataFrame, seen: DataFrame) -> DataFrame:
    """Messages whose offset lies in none of the ``seen`` ranges, each once."""
    ranges = seen.withColumnRenamed("kafka_partition", "_partition")
    inside = (F.col("kafka_partition") == F.col("_partition")) & F.col("msg_offset").between(F.col("first"), F.col("last"))
    return distinct_messages(messages).join(ranges, inside, "left_anti")


def seen_offsets(seen: DataFrame, messages: DataFrame) -> DataFrame:
    """The ranges of offsets seen once ``messages`` are too.  Ranges that touch become one, so few remain."""
    offsets = messages.select("kafka_partition", F.col("msg_offset").alias("first"),
                              F.floor(F.col("msg_offset") / OFFSETS_TOGETHER).alias("together")).distinct()
    place = F.row_number().over(Window.partitionBy("kafka_partition", "together").orderBy("first"))
    runs = (offsets.withColumn("run", F.col("first") - place).groupBy("kafka_partition", "together", "run")
            .agg(F.min("first").alias("first"), F.max("first").alias("last")).select("kafka_partition", "first", "last"))
    in_order = Window.partitionBy("kafka_partition").orderBy("first", "last")
    reached = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = seen.unionByName(runs).withColumn("starts", F.when(F.col("first") <= reached + 1, 0).otherwise(1))
    joined = starts.withColumn("run", F.sum("starts").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return joined.groupBy("kafka_partition", "run").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("run")


def last_readings(readings: DataFrame) -> DataFrame:
    """Of each station's readings in order of arrival, those that the rules can still look back on."""
    newest = Window.partitionBy("station_id").orderBy(F.desc("seq"))

    def kept(value: str, n: int) -> DataFrame:
        rows = readings.where(F.col(value).isNotNull()).select("station_id", "seq", value)
        return rows.withColumn("_rank", F.row_number().over(newest)).where(F.col("_rank") <= n).drop("_rank")

    both = kept("temp_c", WINDOW).unionByName(kept("pressure_hpa", 1), allowMissingColumns=True)
    # without a time they give context, but no alert
    return both.select(*[(F.col(f.name) if f.name in both.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                         for f in READING_SCHEMA])


def iso_time(t: Column) -> Column:
    """UTC time as ISO-8601 text, with a fraction of a second only where there is one."""
    fraction = F.when(F.unix_micros(t) % 1_000_000 != 0, F.date_format(t, ".SSSSSS")).otherwise("")
    return F.concat(F.date_format(t, "yyyy-MM-dd'T'HH:mm:ss"), fraction, F.lit("+00:00"))


TOPIC_SCHEMA = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.StringType())])
ALERT_RECORD = T.StructType(
    [T.StructField(c, T.StringType()) for c in ("station_id", "alert_type", "measured_at", "severity", "message")]
    + [T.StructField("trigger_value", T.DoubleType()), T.StructField("threshold_value", T.DoubleType()),
       T.StructField("published_at", T.StringType())])


def topic_messages(alerts: DataFrame, published_at) -> DataFrame:
    """Alert topic records: station key and JSON of the alert with measured and published times."""
    body = F.struct(
        "station_id", "alert_type", "severity", "message",
        F.col("trigger_value").cast("double").alias("trigger_value"),
        F.col("threshold_value").cast("double").alias("threshold_value"),
        iso_time(F.col("measured_at")).alias("measured_at"), iso_time(published_at).alias("published_at"))
    return alerts.select(F.col("station_id").alias("key"), F.to_json(body).alias("value"))


def to_folder(path: str) -> Publisher:
    """Publish alert records as JSON files."""
    return lambda records, batch_id: write_batch(records, path, batch_id, fmt="json")


def to_topic(servers: str, topic: str = "weather-alerts") -> Publisher:
    """Publish alert records to a Kafka topic, keyed by station.  A repeated batch publishes its alerts again."""
    def publish(records: DataFrame, batch_id: int) -> None:
        records.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save()

    return publish


EMITTED_SCHEMA = T.StructType([
    T.StructField("station_id", T.StringType()), T.StructField("measured_at", T.TimestampType()),
    T.StructField("alert_type", T.StringType()), T.StructField("severity", T.StringType()),
    T.StructField("trigger_value", T.DecimalType(10, 3)), T.StructField("threshold_value", T.DecimalType(10, 3)),
    T.StructField("direction", T.StringType()), T.StructField("message", T.StringType()),
    T.StructField("msg_offset", T.LongType())])


def stored_keys(spark: SparkSession, alerts_path: str, target: str, batch_id: int, readings: DataFrame) -> DataFrame:
    """Keys of alerts stored by now: before the stream, by scans, and by the stream's earlier batches.

    Alerts outside the readings' times cannot match them; the bounds reach the scan.
    """
    stored = read_stored(spark, alerts_path, streamed=False)
    earlier = read_batches(spark, target, ALERTS, before=batch_id)
    keys = [df.select("station_id", "alert_type", "measured_at") for df in (stored, earlier) if df is not None]
    lo, hi = readings.agg(F.min("measured_at"), F.max("measured_at")).first()
    whole = keys[0] if len(keys) == 1 else keys[0].unionByName(keys[1])
    return whole.where(F.col("measured_at").between(F.lit(lo), F.lit(hi))) if lo else whole.limit(0)


def start_alert_stream(spark: SparkSession, messages: DataFrame, alerts_path: str, checkpoint: str, publish: Publisher,
                       emitted: str | None = None, target: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the alert query over landed messages.

    Each new alert goes to the alerts table ``alerts_path`` (with created_at), where every report sees it, and to ``publish``
    (with published_at).  ``target`` sends the rows elsewhere than into the table, and ``emitted`` keeps
    a log of the alerts with the offsets of their messages.
    """
    target = target or added_path(alerts_path, "live")
    top = pinned_value(spark, checkpoint, "alert_id_base", lambda: read_stored(spark, alerts_path).agg(F.max("alert_id")).first()[0] or 0)
    first = first_batch_number(spark, checkpoint, target, ALERTS)
    seen = Snapshots(f"{checkpoint}/_seen", SEEN_SCHEMA)
    recent = Snapshots(f"{checkpoint}/_recent", READING_SCHEMA)
    # Stored readings also take the rules out of the stream's session, which plans without adaptive execution.
    arrived = Snapshots(f"{checkpoint}/_arrived", READING_SCHEMA)

    def run(batch: DataFrame, batch_id: int) -> None:
        number = first + batch_id
        ranges, known = seen.read(spark, batch_id - 1), recent.read(spark, batch_id - 1)
        arrived.write(readings_from_messages(unseen_messages(batch, ranges)), batch_id)
        readings = arrived.read(spark, batch_id)
        stations = readings.select("station_id").distinct()
        with_context = readings.unionByName(known.join(stations, "station_id", "left_semi"))
        fired = anomaly_alerts(with_context, copies=False, place=BY_ARRIVAL).where("measured_at IS NOT NULL")
        fresh = new_alerts(first_alert_per_reading_time(fired), stored_keys(spark, alerts_path, target, number, readings)).persist()
        try:
            now = F.current_timestamp()
            write_batch(to_alert_rows(fresh, now, top, streamed=True), target, number)
            publish(topic_messages(fresh, now), number)
            if emitted:
                own_offset = F.floor(F.col("seq") / MAX_PARTITIONS).cast("long")
                write_batch(fresh.withColumn("msg_offset", own_offset).select(*STREAM_ALERT_COLUMNS), emitted, number)
        finally:
            fresh.unpersist()
        others = known.join(stations, "station_id", "left_anti")
        recent.write(last_readings(with_context).unionByName(others), batch_id)
        seen.write(seen_offsets(ranges, batch), batch_id)

    writer = messages.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
