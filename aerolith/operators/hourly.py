"""Hourly series from mixed 15-minute and hourly readings, and gap filling.

An hourly series holds at most one row per station and hour, so a station's
series is bounded by its time span, not by how often it reports.  Windows
over it can partition by station alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolith.functions.timefns import hour_start, reading_order

MEASURES = (
    "temp_c", "feels_like_c", "pressure_hpa", "humidity_pct", "wind_speed_ms", "wind_deg", "wind_gust_ms",
    "clouds_pct", "rain_1h_mm", "snow_1h_mm", "visibility_m",
)
ZERO_FILLED = ("rain_1h_mm", "snow_1h_mm")
INTERPOLATED = tuple(c for c in MEASURES if c not in ZERO_FILLED)


def _last_non_null(col: str) -> Column:
    c = F.col(col)
    return F.max_by(c, F.when(c.isNotNull(), reading_order()))


def resample_hourly(obs: DataFrame, measures=MEASURES) -> DataFrame:
    """One row per station and UTC hour: the last non-null value of each measure.

    A partial aggregate per (station, hour); hours without a temperature give
    no row.
    """
    return (
        obs.groupBy("station_id", hour_start("measured_at").alias("hour_start"))
        .agg(*[_last_non_null(c).alias(c) for c in measures])
        .where(F.col("temp_c").isNotNull())
    )


def last_reading_per_hour(obs: DataFrame) -> DataFrame:
    """The latest row of each station and UTC hour, even if its temperature is NULL."""
    return obs.groupBy("station_id", hour_start("measured_at").alias("hour_start")).agg(
        *[F.max_by(c, reading_order()).alias(c) for c in ("seq", "measured_at", "temp_c")])


def fill_defaults(hourly: DataFrame) -> DataFrame:
    """NULL rain and snow become 0; a NULL gust becomes the wind speed."""
    return hourly.withColumns({
        "rain_1h_mm": F.coalesce(F.col("rain_1h_mm"), F.lit(0)),
        "snow_1h_mm": F.coalesce(F.col("snow_1h_mm"), F.lit(0)),
        "wind_gust_ms": F.coalesce(F.col("wind_gust_ms"), F.col("wind_speed_ms")),
    })


def interpolate_time(df: DataFrame, cols, key: str = "station_id", ts: str = "hour_start") -> DataFrame:
    """Linear-in-time interpolation of each column; values after the last stay flat.

    Leading NULLs stay NULL and no rows are added.  The value before is a
    running ``last`` on an ascending frame and the value after the same on a
    descending frame, so each costs one pass.
    """
    t = F.unix_micros(F.col(ts)).cast("double")
    up = Window.partitionBy(key).orderBy(F.col(ts).asc()).rowsBetween(Window.unboundedPreceding, 0)
    down = Window.partitionBy(key).orderBy(F.col(ts).desc()).rowsBetween(Window.unboundedPreceding, 0)
    before, after = {}, {}
    for c in cols:
        point = F.when(F.col(c).isNotNull(), F.struct(t.alias("t"), F.col(c).cast("double").alias("v")))
        before[f"_b_{c}"] = F.last(point, ignorenulls=True).over(up)
        after[f"_a_{c}"] = F.last(point, ignorenulls=True).over(down)
    out = df.withColumns(before).withColumns(after)
    filled = {}
    for c in cols:
        b, a = F.col(f"_b_{c}"), F.col(f"_a_{c}")
        span = a["t"] - b["t"]
        inner = b["v"] + (a["v"] - b["v"]) * F.try_divide(t - b["t"], span)
        filled[c] = (
            F.when(F.col(c).isNotNull(), F.col(c).cast("double"))
            .when(b.isNotNull() & a.isNotNull(), F.coalesce(inner, b["v"]))
            .when(b.isNotNull(), b["v"])
        )
    return out.withColumns(filled).drop(*before, *after)


def fill_and_interpolate(hourly: DataFrame) -> DataFrame:
    """Defaults first, then time interpolation of every other measure; all values double."""
    df = interpolate_time(fill_defaults(hourly), INTERPOLATED)
    return df.select(
        "station_id", "hour_start",
        *[F.col(c).cast("double").alias(c) for c in MEASURES],
    )
