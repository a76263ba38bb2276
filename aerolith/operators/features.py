"""Forecasting features: calendar, lags, deltas, rolling statistics and lead targets.

Offsets named in hours count rows of the hourly series.  All row windows
share one partitioning and ordering, ``(station_id) / hour_start``, so Spark
sorts each station's series once for all of them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolith.functions.timefns import DEFAULT_TZ, local_time
from aerolith.operators.hourly import fill_and_interpolate, resample_hourly

RAW_FEATURES = ("temp_c", "feels_like_c", "pressure_hpa", "humidity_pct", "wind_speed_ms", "wind_deg",
                "wind_gust_ms", "clouds_pct", "rain_1h_mm", "snow_1h_mm")
CALENDAR_FEATURES = ("hour", "dayofweek", "month", "dayofyear", "is_weekend")
CYCLIC_FEATURES = ("hour_sin", "hour_cos", "month_sin", "month_cos", "dow_sin", "dow_cos")
TEMP_PRESSURE_LAGS = (1, 2, 3, 6, 12, 24, 48)
HUMIDITY_WIND_LAGS = (1, 3, 6, 24)
LAG_FEATURES = tuple(
    [f"{p}_lag_{n}h" for n in TEMP_PRESSURE_LAGS for p in ("temp", "pressure")]
    + [f"{p}_lag_{n}h" for n in HUMIDITY_WIND_LAGS for p in ("humidity", "wind")]
)
DELTA_FEATURES = ("temp_delta_1h", "temp_delta_3h", "temp_delta_6h", "pressure_delta_1h", "pressure_delta_3h",
                  "humidity_delta_1h", "wind_delta_1h")
ROLL_WINDOWS = (3, 6, 24)
ROLLING_FEATURES = tuple(
    f for n in ROLL_WINDOWS for f in (f"temp_roll_mean_{n}h", f"temp_roll_std_{n}h", f"pressure_roll_mean_{n}h")
)
FEATURES = RAW_FEATURES + CALENDAR_FEATURES + CYCLIC_FEATURES + LAG_FEATURES + DELTA_FEATURES + ROLLING_FEATURES
HORIZONS = (1, 3, 6, 24)
TARGETS = tuple(f"target_temp_{h}h" for h in HORIZONS)

SOURCE = {"temp": "temp_c", "pressure": "pressure_hpa", "humidity": "humidity_pct", "wind": "wind_speed_ms"}
#: Rows that one task gets of a table that models are fitted on.
ROWS_PER_TASK = 50_000
DELTAS = (("temp", 1), ("temp", 3), ("temp", 6), ("pressure", 1), ("pressure", 3), ("humidity", 1), ("wind", 1))


def series_window(key: str = "station_id", ts: str = "hour_start") -> Window:
    return Window.partitionBy(key).orderBy(ts)


def calendar_columns(ts: str = "hour_start", tz: str = DEFAULT_TZ) -> dict[str, Column]:
    """Local hour, weekday (Monday 0), month, day of year, weekend flag and their cycles."""
    local = local_time(ts, tz)
    hour = F.hour(local)
    dow = F.weekday(local)
    month = F.month(local)
    two_pi = 2 * math.pi
    return {
        "hour": hour,
        "dayofweek": dow,
        "month": month,
        "dayofyear": F.dayofyear(local),
        "is_weekend": F.when(dow >= 5, F.lit(1)).otherwise(F.lit(0)),
        "hour_sin": F.sin(F.lit(two_pi) * hour / F.lit(24)),
        "hour_cos": F.cos(F.lit(two_pi) * hour / F.lit(24)),
        "month_sin": F.sin(F.lit(two_pi) * month / F.lit(12)),
        "month_cos": F.cos(F.lit(two_pi) * month / F.lit(12)),
        "dow_sin": F.sin(F.lit(two_pi) * dow / F.lit(7)),
        "dow_cos": F.cos(F.lit(two_pi) * dow / F.lit(7)),
    }


def lag_columns(w: Window) -> dict[str, Column]:
    out = {}
    for n in TEMP_PRESSURE_LAGS:
        for p in ("temp", "pressure"):
            out[f"{p}_lag_{n}h"] = F.lag(SOURCE[p], n).over(w).cast("double")
    for n in HUMIDITY_WIND_LAGS:
        for p in ("humidity", "wind"):
            out[f"{p}_lag_{n}h"] = F.lag(SOURCE[p], n).over(w).cast("double")
    return out


def delta_columns(w: Window) -> dict[str, Column]:
    return {
        f"{p}_delta_{n}h": (F.col(SOURCE[p]) - F.lag(SOURCE[p], n).over(w)).cast("double") for p, n in DELTAS
    }


def rolling_columns(w: Window) -> dict[str, Column]:
    out = {}
    for n in ROLL_WINDOWS:
        frame = w.rowsBetween(1 - n, 0)
        out[f"temp_roll_mean_{n}h"] = F.avg("temp_c").over(frame).cast("double")
        out[f"temp_roll_std_{n}h"] = F.stddev_samp("temp_c").over(frame).cast("double")
        out[f"pressure_roll_mean_{n}h"] = F.avg("pressure_hpa").over(frame).cast("double")
    return out


def target_columns(w: Window, horizons=HORIZONS) -> dict[str, Column]:
    return {f"target_temp_{h}h": F.lead("temp_c", h).over(w).cast("double") for h in horizons}


def calendar_features(filled: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    cols = calendar_columns("hour_start", tz)
    return filled.select("station_id", "hour_start", *[c.alias(k) for k, c in cols.items()])


def lag_features(filled: DataFrame) -> DataFrame:
    w = series_window()
    cols = {**lag_columns(w), **delta_columns(w)}
    return filled.select("station_id", "hour_start", *[c.alias(k) for k, c in cols.items()])


def rolling_features(filled: DataFrame) -> DataFrame:
    w = series_window()
    return filled.select("station_id", "hour_start", *[c.alias(k) for k, c in rolling_columns(w).items()])


def lead_targets(filled: DataFrame, horizons=HORIZONS) -> DataFrame:
    w = series_window()
    return filled.select("station_id", "hour_start", *[c.alias(k) for k, c in target_columns(w, horizons).items()])


def feature_frame(filled: DataFrame, tz: str = DEFAULT_TZ, with_targets: bool = True) -> DataFrame:
    """The 59 features (and targets) of every hourly row, in one select over one window."""
    w = series_window()
    cols = {
        **{c: F.col(c).cast("double") for c in RAW_FEATURES},
        **{k: v.cast("double") for k, v in calendar_columns("hour_start", tz).items()},
        **lag_columns(w),
        **delta_columns(w),
        **rolling_columns(w),
    }
    if with_targets:
        cols.update(target_columns(w))
    return filled.select("station_id", "hour_start", *[cols[k].alias(k) for k in FEATURES],
                         *[cols[k].alias(k) for k in (TARGETS if with_targets else ())])


def build_features(obs: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Readings to the feature table: resample, fill, then features and targets."""
    return feature_frame(fill_and_interpolate(resample_hourly(obs)), tz)


def complete_cases(feat: DataFrame, cols=FEATURES + TARGETS) -> DataFrame:
    """Rows with every feature and target present.

    One count of non-null values instead of a NULL test per column keeps the
    optimizer from deriving a constraint per column through the wide plan.
    """
    present = F.size(F.array_compact(F.array(*[F.col(c).cast("double") for c in cols])))
    return feat.where(present == F.lit(len(cols)))


def chronological_split(feat: DataFrame, train_share: float = 0.8, cols=FEATURES + TARGETS) -> DataFrame:
    """Label each station's rows that have all of ``cols``: the first floor(share * n) in time order train."""
    rows = complete_cases(feat, cols)
    w = series_window()
    n = F.count(F.lit(1)).over(Window.partitionBy("station_id"))
    rn = F.row_number().over(w)
    return rows.withColumn("_rn", rn).withColumn("_n", n).withColumn(
        "split", F.when(F.col("_rn") <= F.floor(F.col("_n") * F.lit(train_share)), F.lit("train")).otherwise(F.lit("test"))
    ).drop("_rn", "_n")


def evenly_dealt(rows: DataFrame) -> DataFrame:
    """Feature rows dealt out to as many tasks as they need, so that none reads more when the table grows."""
    return rows.repartition(rows.count() // ROWS_PER_TASK + 1, "station_id", "hour_start")


def sparse_columns(filled: DataFrame, cols, max_null: float = 0.5) -> DataFrame:
    """Share of NULLs per column; columns over ``max_null`` are dropped from the feature table."""
    total = F.count(F.lit(1))
    shares = filled.agg(*[(F.count_if(F.col(c).isNull()) / total).alias(c) for c in cols])
    stacked = shares.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("null_share")) for c in cols
    ])))
    return stacked.withColumn("dropped", F.col("null_share") > F.lit(max_null))


def drop_sparse_columns(df: DataFrame, cols, max_null: float = 0.5) -> DataFrame:
    """``df`` without the columns of ``cols`` that are more than ``max_null`` NULL.

    The shares come from one aggregate row; only the column names return to
    the driver.
    """
    shares = sparse_columns(df, cols, max_null).where("dropped").select("column_name").collect()
    return df.drop(*[r.column_name for r in shares])
