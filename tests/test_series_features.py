"""Hourly series and features against pandas computations of the same definitions."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from aerolith.operators import features as feat_ops
from aerolith.operators import hourly
from aerolith.plans import profiling
from helpers import assert_same_rows


@pytest.fixture(scope="module")
def resampled(spark, tables):
    return profiling.resample_hourly(spark, tables).toPandas()


@pytest.fixture(scope="module")
def filled(spark, tables):
    return profiling.fill_and_interpolate(spark, tables).toPandas()


def pandas_fill(hourly_pdf: pd.DataFrame) -> pd.DataFrame:
    out = []
    for _, g in hourly_pdf.sort_values(["station_id", "hour_start"]).groupby("station_id"):
        g = g.copy()
        for c in hourly.MEASURES:
            g[c] = g[c].astype("float64")
        g["rain_1h_mm"] = g["rain_1h_mm"].fillna(0.0)
        g["snow_1h_mm"] = g["snow_1h_mm"].fillna(0.0)
        g["wind_gust_ms"] = g["wind_gust_ms"].fillna(g["wind_speed_ms"])
        t = g.set_index(pd.DatetimeIndex(g["hour_start"]))
        for c in hourly.INTERPOLATED:
            s = t[c].interpolate(method="time", limit_area="inside")
            s = s.ffill()
            g[c] = s.to_numpy()
        out.append(g)
    return pd.concat(out, ignore_index=True)


def test_fill_matches_pandas(resampled, filled):
    want = pandas_fill(resampled)
    assert_same_rows(filled, want, ["station_id", "hour_start", *hourly.MEASURES], rel=1e-9, abs_tol=1e-9)


def test_interpolation_boundaries(spark):
    t0 = dt.datetime(2025, 1, 1)
    rows = [("s", t0 + dt.timedelta(hours=h), None if v is None else Decimal(str(v))) for h, v in
            [(0, None), (1, 1), (2, None), (4, 4), (5, None)]]
    df = spark.createDataFrame(rows, "station_id string, hour_start timestamp, temp_c decimal(7,3)")
    got = [r.temp_c for r in hourly.interpolate_time(df, ["temp_c"]).orderBy("hour_start").collect()]
    assert got == [None, 1.0, 2.0, 4.0, 4.0]


def test_resample_keeps_last_non_null(spark):
    t = dt.datetime(2025, 1, 1, 10)
    obs = spark.createDataFrame(
        [("s", 1, t + dt.timedelta(minutes=15), Decimal("5.0")), ("s", 2, t + dt.timedelta(minutes=45), None)],
        "station_id string, seq bigint, measured_at timestamp, temp_c decimal(7,3)")
    assert hourly.resample_hourly(obs, ["temp_c"]).first().temp_c == Decimal("5.000")
    assert hourly.last_reading_per_hour(obs).first().temp_c is None


def test_lags_and_rolling_match_pandas(spark, tables, filled):
    lags = profiling.lag_features(spark, tables).toPandas()
    rolls = profiling.rolling_features(spark, tables).toPandas()
    leads = profiling.lead_targets(spark, tables).toPandas()
    parts = []
    for _, g in filled.sort_values(["station_id", "hour_start"]).groupby("station_id"):
        g = g.copy()
        src = {"temp": "temp_c", "pressure": "pressure_hpa", "humidity": "humidity_pct", "wind": "wind_speed_ms"}
        for n in feat_ops.TEMP_PRESSURE_LAGS:
            for p in ("temp", "pressure"):
                g[f"{p}_lag_{n}h"] = g[src[p]].shift(n)
        for n in feat_ops.HUMIDITY_WIND_LAGS:
            for p in ("humidity", "wind"):
                g[f"{p}_lag_{n}h"] = g[src[p]].shift(n)
        for p, n in feat_ops.DELTAS:
            g[f"{p}_delta_{n}h"] = g[src[p]] - g[src[p]].shift(n)
        for n in feat_ops.ROLL_WINDOWS:
            g[f"temp_roll_mean_{n}h"] = g["temp_c"].rolling(n, min_periods=1).mean()
            g[f"temp_roll_std_{n}h"] = g["temp_c"].rolling(n, min_periods=2).std()
            g[f"pressure_roll_mean_{n}h"] = g["pressure_hpa"].rolling(n, min_periods=1).mean()
        for h in feat_ops.HORIZONS:
            g[f"target_temp_{h}h"] = g["temp_c"].shift(-h)
        parts.append(g)
    want = pd.concat(parts, ignore_index=True)
    keys = ["station_id", "hour_start"]
    assert_same_rows(lags, want, keys + list(feat_ops.LAG_FEATURES + feat_ops.DELTA_FEATURES), rel=1e-9, abs_tol=1e-9)
    assert_same_rows(rolls, want, keys + list(feat_ops.ROLLING_FEATURES), rel=1e-7, abs_tol=1e-7)
    assert_same_rows(leads, want, keys + list(feat_ops.TARGETS))


def test_calendar_features(spark):
    rows = [("s", dt.datetime(2025, 10, 26, 0, 30)), ("s", dt.datetime(2025, 10, 26, 1, 30)),
            ("s", dt.datetime(2024, 12, 31, 23, 0))]
    df = spark.createDataFrame(rows, "station_id string, hour_start timestamp")
    got = feat_ops.calendar_features(df).orderBy("hour_start").collect()
    # 2024-12-31 23:00 UTC is midnight of a Wednesday, 1 January, in Warsaw.
    assert (got[0].hour, got[0].dayofweek, got[0].month, got[0].dayofyear, got[0].is_weekend) == (0, 2, 1, 1, 0)
    assert got[1].hour == 2 and got[2].hour == 2  # the autumn clock change repeats 02:00
    assert got[1].dayofweek == 6 and got[1].is_weekend == 1
    assert got[0].hour_cos == pytest.approx(1.0) and got[0].month_sin == pytest.approx(np.sin(2 * np.pi / 12))


def test_feature_table_columns(spark, tables):
    df = profiling.build_features(spark, tables)
    assert df.columns == ["station_id", "hour_start", *feat_ops.FEATURES, *feat_ops.TARGETS]
    assert len(feat_ops.FEATURES) == 59


def test_chronological_split_counts(spark):
    t0 = dt.datetime(2025, 1, 1)
    rows = [("s", t0 + dt.timedelta(hours=i)) + tuple(float(i % 7) for _ in range(len(feat_ops.FEATURES) + 4))
            for i in range(100)]
    cols = ["station_id", "hour_start", *feat_ops.FEATURES, *feat_ops.TARGETS]
    df = spark.createDataFrame(rows, cols)
    s = feat_ops.chronological_split(df).groupBy("split").count().collect()
    assert {r["split"]: r["count"] for r in s} == {"train": 80, "test": 20}


def test_sparse_columns(spark, tables, filled):
    got = profiling.sparse_columns(spark, tables).toPandas().set_index("column_name")
    for c in hourly.MEASURES:
        share = filled[c].isna().mean()
        assert got.loc[c, "null_share"] == pytest.approx(share)
        assert bool(got.loc[c, "dropped"]) == (share > 0.5)


def test_drop_sparse_columns(spark):
    rows = [(1, None, 1.0), (2, None, None), (3, 3.0, None), (4, None, 4.0)]
    df = spark.createDataFrame(rows, "k int, mostly_null double, half_null double")
    kept = feat_ops.drop_sparse_columns(df, ["mostly_null", "half_null"])
    assert kept.columns == ["k", "half_null"]
