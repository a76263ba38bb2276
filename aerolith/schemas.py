"""Explicit schemas of the stored tables and landed feeds."""

from __future__ import annotations

from pyspark.sql import types as T

OBSERVATIONS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("station_id", T.StringType()),
    T.StructField("measured_at", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("temp_k", T.DecimalType(7, 3)),
    T.StructField("temp_c", T.DecimalType(7, 3)),
    T.StructField("feels_like_k", T.DecimalType(7, 3)),
    T.StructField("feels_like_c", T.DecimalType(7, 3)),
    T.StructField("temp_min_k", T.DecimalType(7, 3)),
    T.StructField("temp_max_k", T.DecimalType(7, 3)),
    T.StructField("pressure_hpa", T.DecimalType(7, 2)),
    T.StructField("humidity_pct", T.ShortType()),
    T.StructField("visibility_m", T.IntegerType()),
    T.StructField("wind_speed_ms", T.DecimalType(6, 3)),
    T.StructField("wind_deg", T.ShortType()),
    T.StructField("wind_gust_ms", T.DecimalType(6, 3)),
    T.StructField("clouds_pct", T.ShortType()),
    T.StructField("rain_1h_mm", T.DecimalType(6, 2)),
    T.StructField("snow_1h_mm", T.DecimalType(6, 2)),
    T.StructField("weather_id", T.ShortType()),
    T.StructField("weather_main", T.StringType()),
    T.StructField("weather_description", T.StringType()),
    T.StructField("weather_icon", T.StringType()),
    T.StructField("sunrise_at", T.TimestampType()),
    T.StructField("sunset_at", T.TimestampType()),
    T.StructField("lat", T.DecimalType(9, 6)),
    T.StructField("lon", T.DecimalType(9, 6)),
    T.StructField("raw_payload", T.StringType()),
])

WEATHER_MESSAGES = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("topic", T.StringType()),
    T.StructField("station_key", T.StringType()),
    T.StructField("broker_ts", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

ALERTS = T.StructType([
    T.StructField("alert_id", T.LongType()),
    T.StructField("station_id", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("alert_type", T.StringType()),
    T.StructField("severity", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("measured_at", T.TimestampType()),
    T.StructField("trigger_value", T.DecimalType(10, 3)),
    T.StructField("threshold_value", T.DecimalType(10, 3)),
    T.StructField("resolved_at", T.TimestampType()),
])

HOURLY_ARRAYS = ("temperature_2m", "relative_humidity_2m", "apparent_temperature", "precipitation", "snowfall",
                 "weather_code", "pressure_msl", "cloud_cover", "visibility", "wind_speed_10m",
                 "wind_direction_10m", "wind_gusts_10m")

ARCHIVE_DOCS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("station_id", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("timezone", T.StringType()),
    T.StructField("hourly", T.StructType(
        [T.StructField("time", T.ArrayType(T.StringType()))]
        + [T.StructField(c, T.ArrayType(T.DoubleType())) for c in HOURLY_ARRAYS]
    )),
])
