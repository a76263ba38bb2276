"""Which date ranges to request from the weather archive, so that the stored history has no missing hours."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def plan_archive_requests(stations: DataFrame, readings: DataFrame, start: str, end: str) -> DataFrame:
    """Longest runs of UTC dates in [start, end] with missing hours, per station.

    The hours that a date has are the bits of one number, so each task sends one row per station and date.  Dates without
    any reading need no row: a run is what lies between two complete dates, with a complete one assumed on either side.
    """
    first, last = F.lit(start).cast("date"), F.lit(end).cast("date")
    within = readings.where((F.col("measured_at") >= first.cast("timestamp")) & (F.col("measured_at") < F.date_add(last, 1).cast("timestamp")))
    bit = F.call_function("shiftleft", F.lit(1), F.hour("measured_at"))
    days = within.groupBy("station_id", F.to_date("measured_at").alias("day")).agg(F.bit_count(F.bit_or(bit)).alias("hours"))
    known = stations.select("station_id").distinct()
    edges = known.select("station_id", F.explode(F.array(F.date_sub(first, 1), F.date_add(last, 1))).alias("day"), F.lit(24).alias("hours"))
    in_order = Window.partitionBy("station_id").orderBy("day")
    partial = F.sum(F.when(F.col("hours") < 24, F.col("hours")).otherwise(0)).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    complete = days.join(known, "station_id", "left_semi").unionByName(edges).withColumn("stored", partial).where("hours = 24")
    runs = complete.select(
        "station_id", F.date_add(F.lag("day").over(in_order), 1).alias("start_date"), F.date_sub("day", 1).alias("end_date"),
        (F.col("stored") - F.lag("stored").over(in_order)).alias("stored")).where("start_date <= end_date")
    missing = 24 * (F.datediff("end_date", "start_date") + 1) - F.col("stored")
    place = stations.groupBy("station_id").agg(F.first("lat").alias("lat"), F.first("lon").alias("lon"))
    return runs.withColumn("missing_hours", missing.cast("long")).join(place, "station_id").select(
        "station_id", "start_date", "end_date", "missing_hours", "lat", "lon")
