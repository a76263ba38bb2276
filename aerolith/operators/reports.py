"""Dashboard and status reports over readings and alerts.

Inputs are deduplicated readings; every report keys by station.  Top-k per
station uses ``row_number() <= k``, which Spark limits per partition before
the shuffle; global top-k uses ``orderBy().limit()``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolith.functions.exact import mean_rounded, round_micros_to_minutes
from aerolith.functions.stats import mean_double
from aerolith.functions.timefns import instant, reading_order

EDGE_COLUMNS = ("seq", "measured_at", "temp_c", "pressure_hpa", "humidity_pct", "wind_speed_ms")
DISPLAY_COLUMNS = (
    "measured_at", "temp_c", "feels_like_c", "pressure_hpa", "humidity_pct", "wind_speed_ms", "wind_deg",
    "wind_gust_ms", "clouds_pct", "rain_1h_mm", "snow_1h_mm", "weather_main", "weather_description", "visibility_m",
)
RANGE_COLUMNS = ("seq", "measured_at", "temp_c", "feels_like_c", "pressure_hpa", "humidity_pct", "wind_speed_ms",
                 "clouds_pct")

# Colour bands of the current-temperature panel: upper bounds in Celsius and labels.
TEMPERATURE_BANDS = ((-10, "below_-10"), (0, "-10_to_0"), (25, "0_to_25"), (30, "25_to_30"))
TOP_BAND = "30_plus"


def latest(col: str) -> Column:
    """Value of ``col`` on the newest row by (measured_at, seq), even if NULL."""
    return F.max_by(F.col(col), reading_order())


def latest_non_null(col: str) -> Column:
    """Value of ``col`` on the newest row where it is not NULL."""
    c = F.col(col)
    return F.max_by(c, F.when(c.isNotNull(), reading_order()))


def temperature_band(temp: Column) -> Column:
    out = None
    for bound, label in TEMPERATURE_BANDS:
        cond = temp < F.lit(bound)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return F.when(temp.isNull(), F.lit(None).cast("string")).otherwise(out.otherwise(F.lit(TOP_BAND)))


def edge_observations(obs: DataFrame, n: int = 3) -> DataFrame:
    """The first and last ``n`` readings of each station, rank 1 nearest the edge."""
    base = obs.select("station_id", *EDGE_COLUMNS)
    parts = []
    for edge, order in (("oldest", [F.col("measured_at").asc(), F.col("seq").asc()]),
                        ("newest", [F.col("measured_at").desc(), F.col("seq").desc()])):
        w = Window.partitionBy("station_id").orderBy(*order)
        parts.append(
            base.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= n)
            .select("station_id", F.lit(edge).alias("edge"), F.col("rank").cast("int"), *EDGE_COLUMNS)
        )
    return parts[0].unionByName(parts[1])


def latest_alerts(alerts: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` most recently created alerts, ranked; ties by the higher id."""
    top = alerts.orderBy(F.col("created_at").desc(), F.col("alert_id").desc()).limit(n)
    w = Window.orderBy(F.col("created_at").desc(), F.col("alert_id").desc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "alert_id", "station_id", "created_at", "alert_type", "severity", "message", "measured_at",
        "trigger_value", "threshold_value",
    )


def series_summary(obs: DataFrame) -> DataFrame:
    """Last non-null, minimum, maximum and mean temperature of each station."""
    return obs.groupBy("station_id").agg(
        latest_non_null("temp_c").alias("last_temp_c"),
        F.min("temp_c").alias("min_temp_c"),
        F.max("temp_c").alias("max_temp_c"),
        mean_double("temp_c").alias("mean_temp_c"),
    )


def last_24h(obs: DataFrame, as_of, hours: int = 24) -> DataFrame:
    """Readings from ``as_of - hours`` on, with no upper bound, newest first."""
    since = instant(as_of) - F.expr(f"INTERVAL {int(hours)} HOURS")
    return (
        obs.where(F.col("measured_at") >= since)
        .select("station_id", "seq", *DISPLAY_COLUMNS)
        .orderBy(F.col("measured_at").desc(), F.col("seq").desc())
    )


def series_in_range(obs: DataFrame, station_id: str, start, end, cols=RANGE_COLUMNS) -> DataFrame:
    """One station's raw series between two instants, both inclusive."""
    return (
        obs.where((F.col("station_id") == F.lit(station_id))
                  & F.col("measured_at").between(instant(start), instant(end)))
        .select(*cols)
    )


def alert_annotations(alerts: DataFrame, start, end) -> DataFrame:
    """Chart annotations for alerts created in [start, end]."""
    text = F.concat(F.col("alert_type"), F.lit(" ("), F.col("severity"), F.lit("): "),
                    F.coalesce(F.col("message"), F.lit("")))
    return alerts.where(F.col("created_at").between(instant(start), instant(end))).select(
        "alert_id", "station_id", F.col("created_at").alias("time"), text.alias("text"),
        F.col("severity").alias("tags"),
    )


def daily_stats(obs: DataFrame) -> DataFrame:
    """Per station and UTC date: rounded mean, min and max temperature, mean pressure, row count."""
    return (
        obs.groupBy("station_id", F.to_date("measured_at").alias("day"))
        .agg(
            mean_rounded("temp_c", 3, 2, 9).alias("avg_temp_c"),
            F.min("temp_c").alias("min_temp_c"),
            F.max("temp_c").alias("max_temp_c"),
            mean_rounded("pressure_hpa", 2, 1, 8).alias("avg_pressure_hpa"),
            F.count(F.lit(1)).alias("readings"),
        )
    )


def source_breakdown(obs: DataFrame) -> DataFrame:
    """Archive versus live rows per station, with the span each covers."""
    source = F.when(F.col("raw_payload").isNotNull(), F.lit("live")).otherwise(F.lit("archive"))
    return obs.groupBy("station_id", source.alias("source")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("measured_at").alias("first_measured_at"),
        F.max("measured_at").alias("last_measured_at"),
    )


def downsample(obs: DataFrame, interval: str = "1 hour", start=None, end=None) -> DataFrame:
    """Epoch-aligned buckets: means of the main measures and the strongest gust."""
    df = obs
    if start is not None:
        df = df.where(F.col("measured_at") >= instant(start))
    if end is not None:
        df = df.where(F.col("measured_at") <= instant(end))
    return df.groupBy("station_id", F.window("measured_at", interval).start.alias("bucket_start")).agg(
        mean_double("temp_c").alias("avg_temp_c"),
        mean_double("pressure_hpa").alias("avg_pressure_hpa"),
        mean_double("humidity_pct").alias("avg_humidity_pct"),
        mean_double("clouds_pct").alias("avg_clouds_pct"),
        mean_double("wind_speed_ms").alias("avg_wind_speed_ms"),
        F.max("wind_gust_ms").alias("max_wind_gust_ms"),
    )


def bucket_summary(buckets: DataFrame, value: str = "avg_temp_c", name: str = "temp_c") -> DataFrame:
    """Last non-NULL, minimum, maximum and mean bucket value per station."""
    v = F.col(value)
    return buckets.groupBy("station_id").agg(
        F.max_by(v, F.when(v.isNotNull(), F.col("bucket_start"))).alias(f"last_{name}"), F.min(v).alias(f"min_{name}"),
        F.max(v).alias(f"max_{name}"), F.avg(v).alias(f"mean_{name}"))


def daily_temperature_band(obs: DataFrame, start=None, end=None) -> DataFrame:
    """Minimum, mean and maximum temperature per station and epoch-aligned UTC day."""
    df = obs
    if start is not None:
        df = df.where(F.col("measured_at") >= instant(start))
    if end is not None:
        df = df.where(F.col("measured_at") <= instant(end))
    return df.groupBy("station_id", F.window("measured_at", "1 day").start.alias("day_start")).agg(
        F.min("temp_c").alias("min_temp_c"),
        mean_double("temp_c").alias("mean_temp_c"),
        F.max("temp_c").alias("max_temp_c"),
    )


def station_ids(*frames: DataFrame) -> DataFrame:
    """Distinct station ids over several tables."""
    out = None
    for f in frames:
        ids = f.select("station_id").where(F.col("station_id").isNotNull())
        out = ids if out is None else out.unionByName(ids)
    return out.distinct()


def alert_counts_since(alerts: DataFrame, as_of, window: str, name: str) -> DataFrame:
    """Alerts per station created strictly after ``as_of - window``; no upper bound."""
    since = instant(as_of) - F.expr(f"INTERVAL {window}")
    return alerts.groupBy("station_id").agg(F.count_if(F.col("created_at") > since).alias(name))


def recent_alert_count(stations: DataFrame, alerts: DataFrame, as_of, window: str = "24 HOURS") -> DataFrame:
    """Alerts created in the window before ``as_of`` per station, zeros included."""
    ids = station_ids(stations, alerts)
    counts = alert_counts_since(alerts, as_of, window, "alerts_24h")
    return ids.join(counts, "station_id", "left").select(
        "station_id", F.coalesce(F.col("alerts_24h"), F.lit(0)).cast("long").alias("alerts_24h")
    )


def alert_firing(stations: DataFrame, alerts: DataFrame, as_of, window: str = "15 MINUTES") -> DataFrame:
    """Firing when any alert was created in the window before ``as_of``; no data is ok."""
    ids = station_ids(stations, alerts)
    counts = alert_counts_since(alerts, as_of, window, "alert_count")
    n = F.coalesce(F.col("alert_count"), F.lit(0)).cast("long")
    return ids.join(counts, "station_id", "left").select(
        "station_id", n.alias("alert_count"),
        F.when(n > 0, F.lit("firing")).otherwise(F.lit("ok")).alias("state"),
    )


def freshness(obs: DataFrame, as_of, warn_minutes: int = 30, stale_minutes: int = 60) -> DataFrame:
    """Minutes since each station's newest reading, rounded, with a status."""
    last = obs.groupBy("station_id").agg(F.max("measured_at").alias("last_measured_at"))
    minutes = round_micros_to_minutes(F.unix_micros(instant(as_of)) - F.unix_micros(F.col("last_measured_at")))
    return last.select(
        "station_id", "last_measured_at", minutes.alias("minutes_since")
    ).withColumn(
        "status",
        F.when(F.col("minutes_since") >= stale_minutes, F.lit("stale"))
        .when(F.col("minutes_since") >= warn_minutes, F.lit("warning"))
        .otherwise(F.lit("ok")),
    )


def current_temperature(obs: DataFrame) -> DataFrame:
    """Temperature of each station's newest row (NULL stays NULL), with its band."""
    return obs.groupBy("station_id").agg(
        F.max("measured_at").alias("measured_at"), latest("temp_c").alias("temp_c")
    ).withColumn("band", temperature_band(F.col("temp_c")))


def station_status_board(stations: DataFrame, obs: DataFrame, alerts: DataFrame, as_of) -> DataFrame:
    """Freshness, current temperature and recent alert count in one line per station."""
    ids = station_ids(stations, obs, alerts)
    names = stations.groupBy("station_id").agg(F.first("name").alias("name"))
    per_station = obs.groupBy("station_id").agg(
        F.max("measured_at").alias("last_measured_at"), latest("temp_c").alias("temp_c")
    )
    minutes = round_micros_to_minutes(F.unix_micros(instant(as_of)) - F.unix_micros(F.col("last_measured_at")))
    counts = alert_counts_since(alerts, as_of, "24 HOURS", "alerts_24h")
    return (
        ids.join(names, "station_id", "left")
        .join(per_station, "station_id", "left")
        .join(counts, "station_id", "left")
        .select(
            "station_id", "name", "last_measured_at",
            minutes.alias("minutes_since"),
            F.when(F.col("last_measured_at").isNull(), F.lit(None).cast("string"))
            .when(minutes >= 60, F.lit("stale")).when(minutes >= 30, F.lit("warning"))
            .otherwise(F.lit("ok")).alias("status"),
            "temp_c",
            temperature_band(F.col("temp_c")).alias("band"),
            F.coalesce(F.col("alerts_24h"), F.lit(0)).cast("long").alias("alerts_24h"),
        )
    )


def dataset_extent(obs: DataFrame) -> DataFrame:
    """Rows, first and last reading and whole days spanned per station."""
    return obs.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("measured_at").alias("first_measured_at"),
        F.max("measured_at").alias("last_measured_at"),
    ).withColumn(
        "days_spanned",
        F.floor((F.unix_micros("last_measured_at") - F.unix_micros("first_measured_at")) / F.lit(86_400_000_000))
        .cast("long"),
    )


def distinct_horizons(preds: DataFrame) -> DataFrame:
    """Sorted distinct forecast horizons."""
    return preds.select("horizon_hours").where(F.col("horizon_hours").isNotNull()).distinct().orderBy("horizon_hours")
