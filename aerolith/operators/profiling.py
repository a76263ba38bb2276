"""Distribution, seasonality and correlation profiles of readings and hourly series.

Pooled statistics are one aggregate (partial per task, merged once).  Exact
quantiles use ``percentile``, whose buffer counts distinct values; the
``approx_*`` variants use ``percentile_approx`` for unbounded histories.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolith.functions.exact import round_ratio
from aerolith.functions.stats import linear_quantiles, mean_double
from aerolith.functions.timefns import DEFAULT_TZ, local_time

DESCRIBED = ("temp_c", "feels_like_c", "pressure_hpa", "humidity_pct", "wind_speed_ms", "wind_gust_ms",
             "clouds_pct", "rain_1h_mm", "snow_1h_mm", "visibility_m")
DISTRIBUTION_VARS = ("temp_c", "pressure_hpa", "humidity_pct", "wind_speed_ms", "clouds_pct", "visibility_m")
CORRELATED = DESCRIBED
DELTAS = ("temp_delta_1h", "pressure_delta_1h")
MAX_LAG = 48
# Beyond this many bandwidths a Gaussian kernel term underflows to 0.0 in double precision.
KERNEL_REACH = 38.7


def _stack(df: DataFrame, keys, items) -> DataFrame:
    """Turn one row of per-item columns into rows: ``items`` is [(struct fields)]."""
    return df.select(*keys, F.inline(F.array(*items)))


def describe_columns(obs: DataFrame, cols=DESCRIBED) -> DataFrame:
    """Count, mean, sample sd, min, linear quartiles and max of each column, pooled."""
    aggs = []
    for c in cols:
        x = F.col(c)
        aggs += [
            F.count(x).alias(f"{c}__count"),
            mean_double(x).alias(f"{c}__mean"),
            F.stddev_samp(x.cast("double")).alias(f"{c}__std"),
            F.min(x).cast("double").alias(f"{c}__min"),
            linear_quantiles(c, [0.25, 0.5, 0.75]).alias(f"{c}__q"),
            F.max(x).cast("double").alias(f"{c}__max"),
        ]
    one = obs.agg(*aggs)
    items = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"{c}__count").alias("count"),
            F.col(f"{c}__mean").alias("mean"),
            F.col(f"{c}__std").alias("std"),
            F.col(f"{c}__min").alias("min"),
            F.col(f"{c}__q")[0].alias("p25"),
            F.col(f"{c}__q")[1].alias("p50"),
            F.col(f"{c}__q")[2].alias("p75"),
            F.col(f"{c}__max").alias("max"),
        )
        for c in cols
    ]
    return _stack(one, [], items)


def null_profile(df: DataFrame) -> DataFrame:
    """NULL count and percent (2 dp, half away from zero) of each column that has NULLs."""
    cols = df.columns
    one = df.agg(F.count(F.lit(1)).alias("__n"), *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    items = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count")) for c in cols]
    long = one.select("__n", F.inline(F.array(*items)))
    return long.where(F.col("null_count") > 0).select(
        "column_name", "null_count",
        round_ratio(F.col("null_count") * F.lit(100), F.col("__n"), 2, 5).alias("null_pct"),
    )


def _long_values(df: DataFrame, cols, keys=()) -> DataFrame:
    items = [F.struct(F.lit(c).alias("variable"), F.col(c).cast("double").alias("x")) for c in cols]
    return df.select(*keys, F.inline(F.array(*items))).where(F.col("x").isNotNull())


def equal_width_bins(values: DataFrame, keys, x: str = "x", bins: int = 50) -> DataFrame:
    """Equal-width histogram per group, empty bins included, last bin closed.

    Bin edges follow ``lo + k (hi - lo) / bins``; a value is moved to the
    neighbouring bin when rounding put it on the wrong side of an edge.  A
    constant group spans lo - 0.5 to lo + 0.5.
    """
    stats = values.groupBy(*keys).agg(
        F.count(x).alias("n"), F.min(x).alias("_mn"), F.max(x).alias("_mx"), F.avg(x).alias("mean")
    ).select(
        *keys, "n", "mean",
        F.when(F.col("_mn") == F.col("_mx"), F.col("_mn") - 0.5).otherwise(F.col("_mn")).alias("lo"),
        F.when(F.col("_mn") == F.col("_mx"), F.col("_mx") + 0.5).otherwise(F.col("_mx")).alias("hi"),
    )
    step = (F.col("hi") - F.col("lo")) / F.lit(bins)

    def edge(k: Column) -> Column:
        return F.col("lo") + k * step

    # One row per group: its size is the number of groups, fixed by the caller's keys.
    joined = values.join(F.broadcast(stats), list(keys))
    guess = F.floor((F.col(x) - F.col("lo")) * (F.lit(bins) / (F.col("hi") - F.col("lo")))).cast("int")
    guess = F.least(F.greatest(guess, F.lit(0)), F.lit(bins - 1))
    idx = (
        F.when(F.col(x) < edge(guess), guess - 1)
        .when((F.col(x) >= edge(guess + 1)) & (guess < bins - 1), guess + 1)
        .otherwise(guess)
    )
    counts = joined.select(*keys, (F.least(F.greatest(idx, F.lit(0)), F.lit(bins - 1)) + 1).alias("bin")) \
        .groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = stats.select(*keys, "n", "mean", "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return grid.join(counts, [*keys, "bin"], "left").select(
        *keys,
        F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + (F.col("bin") - 1) * (F.col("hi") - F.col("lo")) / F.lit(bins)).alias("bin_low"),
        (F.col("lo") + F.col("bin") * (F.col("hi") - F.col("lo")) / F.lit(bins)).alias("bin_high"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        "n", "mean", "lo", "hi",
    )


def histogram(filled: DataFrame, cols=DISTRIBUTION_VARS, bins: int = 50) -> DataFrame:
    """Density histograms of the pooled hourly series, with each variable's mean."""
    h = equal_width_bins(_long_values(filled, cols), ["variable"], "x", bins)
    width = (F.col("hi") - F.col("lo")) / F.lit(bins)
    return h.select(
        "variable", "bin", "bin_low", "bin_high", "count",
        (F.col("count") / (F.col("n") * width)).alias("density"),
        F.col("mean").cast("double").alias("mean"),
    )


def delta_histogram(lags: DataFrame, cols=DELTAS, bins: int = 60) -> DataFrame:
    """Counts of hourly changes in equal-width bins, all stations pooled."""
    h = equal_width_bins(_long_values(lags, cols), ["variable"], "x", bins)
    return h.select("variable", "bin", "bin_low", "bin_high", "count")


def kernel_density(filled: DataFrame, cols=DISTRIBUTION_VARS, points: int = 1000) -> DataFrame:
    """Gaussian KDE on an even grid reaching half the range past each end.

    Bandwidth is sd * n^(-1/5).  Values are first counted per distinct value;
    each value then adds to the grid points within ``KERNEL_REACH``
    bandwidths, the only ones its term does not underflow at.  Tasks sum their
    values' terms in one grid per variable, and only those grids are shuffled.
    """
    vals = _long_values(filled, cols)
    stats = vals.groupBy("variable").agg(
        F.count("x").alias("n"), F.stddev_samp("x").alias("s"), F.min("x").alias("lo"), F.max("x").alias("hi")
    ).where((F.col("n") >= 2) & (F.col("s") > 0)).select(
        "variable", "n", "lo", "hi",
        (F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2))).alias("h"),
        (F.col("lo") - (F.col("hi") - F.col("lo")) / 2).alias("g0"),
        (2 * (F.col("hi") - F.col("lo")) / F.lit(points - 1)).alias("step"),
    )
    distinct = vals.groupBy("variable", "x").agg(F.count(F.lit(1)).alias("cnt"))
    # One row per variable.
    j = distinct.join(F.broadcast(stats), "variable")

    def densities(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """One grid per variable, summed over all of a task's values."""
        grids: dict[str, np.ndarray] = {}
        for batch in batches:
            for variable, rows in batch.groupby("variable"):
                grid = grids.setdefault(variable, np.zeros(points))
                h, g0, step = (rows[c].iloc[0] for c in ("h", "g0", "step"))
                x, cnt = rows["x"].to_numpy(), rows["cnt"].to_numpy()
                first = np.maximum(np.ceil((x - KERNEL_REACH * h - g0) / step), 0).astype(int)
                last = np.minimum(np.floor((x + KERNEL_REACH * h - g0) / step), points - 1).astype(int)
                for value, count, i, j in zip(x, cnt, first, last + 1):
                    grid[i:j] += count * np.exp(-0.5 * ((g0 + np.arange(i, j) * step - value) / h) ** 2)
        for variable, grid in grids.items():
            yield pd.DataFrame({"variable": variable, "point": np.arange(points), "k": grid})

    sums = j.select("variable", "x", "cnt", "h", "g0", "step").mapInPandas(densities, "variable string, point int, k double").groupBy(
        "variable", "point").agg(F.sum("k").alias("ksum"))
    grid = stats.select("variable", "n", "h", "g0", "step",
                        F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    norm = F.lit(1.0 / math.sqrt(2 * math.pi)) / (F.col("n") * F.col("h"))
    return grid.join(sums, ["variable", "point"], "left").select(
        "variable", F.col("point").cast("int"),
        (F.col("g0") + F.col("point") * F.col("step")).alias("x"),
        (F.coalesce(F.col("ksum"), F.lit(0.0)) * norm).alias("density"),
    )


def _local_parts(df: DataFrame, tz: str) -> DataFrame:
    local = local_time("hour_start", tz)
    return df.withColumns({
        "_hour": F.hour(local), "_dow": F.weekday(local), "_month": F.month(local), "_day": F.to_date(local),
    })


def monthly_box_stats(filled: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and outlier count of temperature per station and local month."""
    t = _local_parts(filled, tz).where(F.col("temp_c").isNotNull()).select(
        "station_id", F.col("_month").alias("month"), F.col("temp_c").alias("x"))
    q = t.groupBy("station_id", "month").agg(
        F.count("x").alias("n"), linear_quantiles("x", [0.25, 0.5, 0.75]).alias("_q")
    ).select("station_id", "month", "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
             F.col("_q")[2].alias("q3")).withColumn("iqr", F.col("q3") - F.col("q1"))
    lo = F.col("q1") - 1.5 * F.col("iqr")
    hi = F.col("q3") + 1.5 * F.col("iqr")
    whiskers = t.join(q, ["station_id", "month"]).groupBy("station_id", "month").agg(
        F.min(F.when(F.col("x") >= lo, F.col("x"))).alias("whisker_low"),
        F.max(F.when(F.col("x") <= hi, F.col("x"))).alias("whisker_high"),
        F.count_if((F.col("x") < lo) | (F.col("x") > hi)).alias("outliers"),
    )
    return q.join(whiskers, ["station_id", "month"]).select(
        "station_id", F.col("month").cast("int"), "n", "q1", "median", "q3", "iqr",
        "whisker_low", "whisker_high", F.col("outliers").cast("long"),
    )


def precipitation_share(filled: DataFrame) -> DataFrame:
    """Hours with rain and with snow per station, as counts and percentages."""
    n = F.count(F.lit(1))
    return filled.groupBy("station_id").agg(
        n.alias("hours"),
        F.count_if(F.col("rain_1h_mm") > 0).alias("rain_hours"),
        F.count_if(F.col("snow_1h_mm") > 0).alias("snow_hours"),
    ).select(
        "station_id", "hours", "rain_hours", (F.col("rain_hours") * 100.0 / F.col("hours")).alias("rain_pct"),
        "snow_hours", (F.col("snow_hours") * 100.0 / F.col("hours")).alias("snow_pct"),
    )


def daily_precipitation(filled: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Rain and snow totals per station and local day; days without rows are 0.

    The calendar per station is a sequence from its first to its last local
    day, so its length is the station's span in days.
    """
    d = _local_parts(filled, tz)
    sums = d.groupBy("station_id", F.col("_day").alias("day")).agg(
        F.sum("rain_1h_mm").alias("rain_mm"), F.sum("snow_1h_mm").alias("snow_mm"))
    days = sums.groupBy("station_id").agg(F.min("day").alias("_f"), F.max("day").alias("_l")).select(
        "station_id", F.explode(F.sequence("_f", "_l", F.expr("INTERVAL 1 DAY"))).alias("day"))
    return days.join(sums, ["station_id", "day"], "left").select(
        "station_id", "day",
        F.coalesce(F.col("rain_mm"), F.lit(0.0)).cast("double").alias("rain_mm"),
        F.coalesce(F.col("snow_mm"), F.lit(0.0)).cast("double").alias("snow_mm"),
    )


def diurnal_profile(filled: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Temperature mean and sample sd by local hour, with mean +/- sd."""
    d = _local_parts(filled, tz).where(F.col("temp_c").isNotNull())
    return d.groupBy("station_id", F.col("_hour").alias("hour")).agg(
        F.avg("temp_c").alias("mean_temp_c"), F.stddev_samp("temp_c").alias("std_temp_c")
    ).select(
        "station_id", F.col("hour").cast("int"), "mean_temp_c", "std_temp_c",
        (F.col("mean_temp_c") + F.col("std_temp_c")).alias("upper"),
        (F.col("mean_temp_c") - F.col("std_temp_c")).alias("lower"),
    )


def weekday_profile(filled: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Temperature mean and sd and mean wind speed by local weekday (Monday 0)."""
    d = _local_parts(filled, tz)
    return d.groupBy("station_id", F.col("_dow").alias("dayofweek")).agg(
        F.avg("temp_c").alias("mean_temp_c"),
        F.stddev_samp("temp_c").alias("std_temp_c"),
        F.avg("wind_speed_ms").alias("mean_wind_speed_ms"),
    ).withColumn("dayofweek", F.col("dayofweek").cast("int"))


def hour_weekday_pivot(filled: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Mean temperature per local hour (rows) and weekday d0 (Monday) to d6."""
    d = _local_parts(filled, tz)
    return d.groupBy("station_id", F.col("_hour").alias("hour")).agg(
        *[F.avg(F.when(F.col("_dow") == k, F.col("temp_c"))).alias(f"d{k}") for k in range(7)]
    ).withColumn("hour", F.col("hour").cast("int"))


def _correlation(x: np.ndarray, y: np.ndarray) -> tuple[int, float | None]:
    """Number of pairs without NaN and their Pearson r; None if a side is constant or there are fewer than two."""
    both = ~(np.isnan(x) | np.isnan(y))
    x, y = x[both], y[both]
    if len(x) < 2 or x.min() == x.max() or y.min() == y.max():
        return len(x), None
    x, y = x - x.mean(), y - y.mean()
    return len(x), float(np.clip((x @ y) / np.sqrt((x @ x) * (y @ y)), -1.0, 1.0))


def correlation_matrix(filled: DataFrame, cols=CORRELATED) -> DataFrame:
    """Pearson r and pair count for each pair of columns, lower triangle, per station.

    Each station's hourly series, bounded by its time span, is one array per column.  The series comes partitioned by station, so
    nothing is shuffled and no row is repeated per pair.
    """
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]

    def correlate(rows: pd.DataFrame) -> pd.DataFrame:
        of = {c: rows[c].to_numpy(dtype=float) for c in cols}
        return pd.DataFrame([(rows["station_id"].iloc[0], a, b, *_correlation(of[a], of[b])) for a, b in pairs],
                            columns=["station_id", "var_a", "var_b", "n", "r"])

    series = filled.select("station_id", *[F.col(c).cast("double").alias(c) for c in cols])
    return series.groupBy("station_id").applyInPandas(correlate, "station_id string, var_a string, var_b string, n long, r double")


def lagged_correlations(df: DataFrame, keys, order: str, col: str, max_lag: int = MAX_LAG) -> DataFrame:
    """Pearson r between a series and itself k rows earlier, k = 1..max_lag, per group.

    ``_n`` is the number of non-null values of the series.  A group's series is one array that is compared with itself, moved
    by each lag, so no row is repeated per lag.
    """
    keys = list(keys)

    def correlate(rows: pd.DataFrame) -> pd.DataFrame:
        x = rows.sort_values("_order")["_x"].to_numpy(dtype=float)
        n = int((~np.isnan(x)).sum())
        out = pd.DataFrame([(k, n, *_correlation(x[k:], x[:-k])) for k in range(1, max_lag + 1)], columns=["lag", "_n", "pairs", "r"])
        return out.assign(**{k: rows[k].iloc[0] for k in keys})

    types = dict(df.dtypes)
    schema = ", ".join([*(f"{k} {types[k]}" for k in keys), "lag int, _n long, pairs long, r double"])
    series = df.select(*keys, F.unix_micros(order).alias("_order"), F.col(col).cast("double").alias("_x"))
    return series.groupBy(*keys).applyInPandas(correlate, schema)


def autocorrelation(filled: DataFrame, col: str = "temp_c", max_lag: int = MAX_LAG) -> DataFrame:
    """Autocorrelation of each station's hourly series at lags 1..max_lag rows."""
    return lagged_correlations(filled, ["station_id"], "hour_start", col, max_lag).select(
        "station_id", F.col("lag").cast("int"), "pairs", "r")


def strongest_lags(acf: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` lags with the largest signed r per station; ties to the larger lag."""
    w = Window.partitionBy("station_id").orderBy(F.col("r").desc(), F.col("lag").desc())
    return acf.where(F.col("r").isNotNull()).withColumn("rank", F.row_number().over(w)).where(
        F.col("rank") <= k).select("station_id", F.col("rank").cast("int"), "lag", "r")


def temperature_deltas(filled: DataFrame) -> DataFrame:
    """One-step change of temperature along each station's series; first rows and NULLs drop out."""
    w = Window.partitionBy("station_id").orderBy("hour_start")
    return filled.select("station_id", "hour_start",
                         (F.col("temp_c") - F.lag("temp_c", 1).over(w)).alias("delta")).where(
        F.col("delta").isNotNull())


def delta_quantiles(filled: DataFrame, probs=(0.01, 0.99)) -> DataFrame:
    """Linear quantiles of the one-step temperature change per station."""
    q = temperature_deltas(filled).groupBy("station_id").agg(
        F.count("delta").alias("n"), linear_quantiles("delta", list(probs)).alias("_q"))
    return q.select("station_id", "n", F.col("_q")[0].alias("p01"), F.col("_q")[1].alias("p99"))


def approx_delta_quantiles(filled: DataFrame, probs=(0.01, 0.5, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate pooled quantiles of the one-step change, one pass (rank error 1 / accuracy)."""
    q = temperature_deltas(filled).agg(
        F.count("delta").alias("n"), F.percentile_approx("delta", list(probs), accuracy).alias("_q"))
    items = [F.struct(F.lit(float(p)).alias("p"), F.col("n").alias("n"), F.col("_q")[i].cast("double").alias("value"))
             for i, p in enumerate(probs)]
    return q.select(F.inline(F.array(*items)))


def approx_monthly_quantiles(filled: DataFrame, tz: str = DEFAULT_TZ, probs=(0.25, 0.5, 0.75),
                             accuracy: int = 10_000) -> DataFrame:
    """Approximate temperature quartiles per station and local month."""
    d = _local_parts(filled, tz).where(F.col("temp_c").isNotNull())
    q = d.groupBy("station_id", F.col("_month").alias("month")).agg(
        F.count("temp_c").alias("n"), F.percentile_approx("temp_c", list(probs), accuracy).alias("_q"))
    items = [F.struct(F.lit(float(p)).alias("p"), F.col("n").alias("n"), F.col("_q")[i].cast("double").alias("value"))
             for i, p in enumerate(probs)]
    return q.select("station_id", F.col("month").cast("int"), F.inline(F.array(*items)))
