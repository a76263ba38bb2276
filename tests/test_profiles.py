"""Profiles and baseline diagnostics against numpy and pandas versions of their definitions."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest

from aerolith.operators import profiling as prof
from aerolith.plans import profiling
from helpers import assert_same_rows

TZ = "Europe/Warsaw"


@pytest.fixture(scope="module")
def filled(spark, tables):
    df = profiling.fill_and_interpolate(spark, tables).toPandas()
    local = pd.to_datetime(df["hour_start"]).dt.tz_localize("UTC").dt.tz_convert(TZ)
    return df.assign(_hour=local.dt.hour, _dow=local.dt.weekday, _month=local.dt.month, _day=local.dt.date)


def _cols(*names):
    return list(names)


def _corr(a, b):
    a, b = np.asarray(a, float), np.asarray(b, float)
    ok = ~(np.isnan(a) | np.isnan(b))
    a, b = a[ok], b[ok]
    if len(a) < 2:
        return len(a), None
    da, db = a - a.mean(), b - b.mean()
    den = math.sqrt((da * da).sum() * (db * db).sum())
    return len(a), (None if den == 0 else float((da * db).sum() / den))


def test_histogram(spark, tables, filled):
    got = profiling.histogram(spark, tables).toPandas()
    rows = []
    for v in prof.DISTRIBUTION_VARS:
        x = filled[v].dropna().to_numpy(float)
        lo, hi = x.min(), x.max()
        if lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
        counts, edges = np.histogram(x, bins=50, range=(lo, hi))
        w = (hi - lo) / 50
        for b in range(50):
            rows.append((v, b + 1, edges[b], edges[b + 1], int(counts[b]), counts[b] / (len(x) * w), x.mean()))
    want = pd.DataFrame(rows, columns=["variable", "bin", "bin_low", "bin_high", "count", "density", "mean"])
    assert_same_rows(got, want, list(want.columns), rel=1e-9, abs_tol=1e-9)


def test_kernel_density(spark, tables, filled):
    got = profiling.kernel_density(spark, tables).toPandas()
    for v in ("temp_c", "humidity_pct"):
        x = filled[v].dropna().to_numpy(float)
        n, s = len(x), x.std(ddof=1)
        h = s * n ** (-0.2)
        lo, hi = x.min(), x.max()
        grid = np.linspace(lo - (hi - lo) / 2, hi + (hi - lo) / 2, 1000)
        pick = list(range(1000))
        want = [np.exp(-0.5 * ((g - x) / h) ** 2).sum() / (n * h * math.sqrt(2 * math.pi)) for g in grid[pick]]
        g = got[got.variable == v].set_index("point").sort_index()
        assert len(g) == 1000
        assert np.allclose(g.loc[pick, "x"], grid[pick], rtol=1e-9)
        assert np.allclose(g.loc[pick, "density"], want, rtol=1e-9, atol=1e-300)


def test_correlation_and_autocorrelation(spark, tables, filled):
    cm = profiling.correlation_matrix(spark, tables).toPandas()
    acf = profiling.autocorrelation(spark, tables).toPandas()
    cm_rows, acf_rows = [], []
    for st, g in filled.sort_values("hour_start").groupby("station_id"):
        cols = prof.CORRELATED
        for i, a in enumerate(cols):
            for b in cols[i + 1:]:
                n, r = _corr(g[a], g[b])
                cm_rows.append((st, a, b, n, r))
        t = g["temp_c"].to_numpy(float)
        for k in range(1, 49):
            n, r = _corr(t[k:], t[:-k]) if k < len(t) else (0, None)
            acf_rows.append((st, k, n, r))
    want_cm = pd.DataFrame(cm_rows, columns=["station_id", "var_a", "var_b", "n", "r"])
    want_acf = pd.DataFrame(acf_rows, columns=["station_id", "lag", "pairs", "r"])
    assert_same_rows(cm, want_cm, list(want_cm.columns), rel=1e-7, abs_tol=1e-9)
    assert_same_rows(acf, want_acf, list(want_acf.columns), rel=1e-7, abs_tol=1e-9)
    top = profiling.strongest_lags(spark, tables).toPandas()
    for st, g in want_acf.dropna().groupby("station_id"):
        best = g.sort_values(["r", "lag"], ascending=[False, False]).head(5)["lag"].tolist()
        assert top[top.station_id == st].sort_values("rank")["lag"].tolist() == best


def test_box_stats_and_quantiles(spark, tables, filled):
    box = profiling.monthly_box_stats(spark, tables).toPandas().set_index(["station_id", "month"])
    for (st, m), g in filled.dropna(subset=["temp_c"]).groupby(["station_id", "_month"]):
        x = g["temp_c"].to_numpy(float)
        q1, med, q3 = np.quantile(x, [0.25, 0.5, 0.75])
        iqr = q3 - q1
        lo, hi = q1 - 1.5 * iqr, q3 + 1.5 * iqr
        row = box.loc[(st, m)]
        assert row.n == len(x)
        assert row.q1 == pytest.approx(q1) and row["median"] == pytest.approx(med) and row.q3 == pytest.approx(q3)
        assert row.whisker_low == pytest.approx(x[x >= lo].min()) and row.whisker_high == pytest.approx(x[x <= hi].max())
        assert row.outliers == int(((x < lo) | (x > hi)).sum())
    dq = profiling.delta_quantiles(spark, tables).toPandas().set_index("station_id")
    approx = profiling.approx_delta_quantiles(spark, tables).toPandas().set_index("p")
    pooled = []
    for st, g in filled.sort_values("hour_start").groupby("station_id"):
        d = g["temp_c"].diff().dropna().to_numpy()
        pooled.append(d)
        assert dq.loc[st, "n"] == len(d)
        assert dq.loc[st, "p01"] == pytest.approx(np.quantile(d, 0.01))
        assert dq.loc[st, "p99"] == pytest.approx(np.quantile(d, 0.99))
    allv = np.concatenate(pooled)
    for p in (0.01, 0.5, 0.99):
        lo, hi = np.quantile(allv, [max(0, p - 0.01), min(1, p + 0.01)])
        assert approx.loc[p, "n"] == len(allv)
        assert lo - 1e-9 <= approx.loc[p, "value"] <= hi + 1e-9


def test_calendar_profiles(spark, tables, filled):
    di = profiling.diurnal_profile(spark, tables).toPandas()
    wd = profiling.weekday_profile(spark, tables).toPandas()
    pv = profiling.hour_weekday_pivot(spark, tables).toPandas()
    ps = profiling.precipitation_share(spark, tables).toPandas()
    g = filled.dropna(subset=["temp_c"]).groupby(["station_id", "_hour"])["temp_c"]
    want = pd.DataFrame({"mean_temp_c": g.mean(), "std_temp_c": g.std()}).reset_index().rename(columns={"_hour": "hour"})
    want["upper"], want["lower"] = want.mean_temp_c + want.std_temp_c, want.mean_temp_c - want.std_temp_c
    assert_same_rows(di, want, list(want.columns), rel=1e-9, abs_tol=1e-9)
    gw = filled.groupby(["station_id", "_dow"])
    want = pd.DataFrame({"mean_temp_c": gw["temp_c"].mean(), "std_temp_c": gw["temp_c"].std(),
                         "mean_wind_speed_ms": gw["wind_speed_ms"].mean()}).reset_index().rename(columns={"_dow": "dayofweek"})
    assert_same_rows(wd, want, list(want.columns), rel=1e-9, abs_tol=1e-9)
    piv = filled.pivot_table(index=["station_id", "_hour"], columns="_dow", values="temp_c", aggfunc="mean")
    piv = piv.reindex(columns=range(7)).reset_index()
    piv.columns = ["station_id", "hour"] + [f"d{k}" for k in range(7)]
    assert_same_rows(pv, piv, list(piv.columns), rel=1e-9, abs_tol=1e-9)
    gp = filled.groupby("station_id")
    want = pd.DataFrame({"hours": gp.size(), "rain_hours": gp["rain_1h_mm"].apply(lambda s: int((s > 0).sum())),
                         "snow_hours": gp["snow_1h_mm"].apply(lambda s: int((s > 0).sum()))}).reset_index()
    want["rain_pct"], want["snow_pct"] = 100 * want.rain_hours / want.hours, 100 * want.snow_hours / want.hours
    assert_same_rows(ps, want, list(want.columns))


def test_daily_precipitation(spark, tables, filled):
    got = profiling.daily_precipitation(spark, tables).toPandas()
    rows = []
    for st, g in filled.groupby("station_id"):
        sums = g.groupby("_day")[["rain_1h_mm", "snow_1h_mm"]].sum()
        for d in pd.date_range(min(g["_day"]), max(g["_day"]), freq="D").date:
            r = sums.loc[d] if d in sums.index else None
            rows.append((st, d, 0.0 if r is None else r["rain_1h_mm"], 0.0 if r is None else r["snow_1h_mm"]))
    want = pd.DataFrame(rows, columns=["station_id", "day", "rain_mm", "snow_mm"])
    assert_same_rows(got, want, list(want.columns), rel=1e-9, abs_tol=1e-9)


@pytest.fixture(scope="module")
def scored(filled):
    parts = []
    for st, g in filled.sort_values("hour_start").groupby("station_id"):
        for h in (1, 3, 6, 24):
            a = g["temp_c"].shift(-h)
            d = pd.DataFrame({"station_id": st, "hour_start": g["hour_start"], "horizon_hours": h,
                              "prediction": g["temp_c"], "actual": a, "_hour": g["_hour"], "_month": g["_month"]})
            parts.append(d.dropna(subset=["prediction", "actual"]))
    s = pd.concat(parts, ignore_index=True)
    s["error"] = s.prediction - s.actual
    return s


def test_persistence_metrics(spark, tables, scored):
    got = profiling.persistence_forecast_metrics(spark, tables).toPandas()
    rows = []
    for h, g in scored.groupby("horizon_hours"):
        e, a = g.error.to_numpy(), g.actual.to_numpy()
        m = np.abs(a) > 0.5
        rows.append((h, len(g), np.abs(e).mean(), math.sqrt((e * e).mean()), 100 * np.abs(e[m] / a[m]).mean()))
    want = pd.DataFrame(rows, columns=["horizon_hours", "rows", "mae", "rmse", "mape"])
    assert_same_rows(got, want, list(want.columns), rel=1e-9, abs_tol=1e-9)


def test_residual_diagnostics(spark, tables, scored):
    dist = profiling.residual_distribution(spark, tables).toPandas()
    bias = profiling.bias_by_decile(spark, tables).toPandas()
    cal = profiling.error_by_calendar(spark, tables).toPandas()
    racf = profiling.residual_autocorrelation(spark, tables).toPandas()
    drows, brows, crows, rrows = [], [], [], []
    for h, g in scored.groupby("horizon_hours"):
        e = g.error.to_numpy()
        lo, hi = e.min(), e.max()
        counts, edges = np.histogram(e, bins=50, range=(lo, hi))
        for b in range(50):
            drows.append((h, b + 1, edges[b], edges[b + 1], int(counts[b]), e.mean()))
        edges = np.quantile(g.actual, np.linspace(0, 1, 11))
        for k in range(1, 11):
            m = (g.actual >= edges[k - 1]) & (g.actual < edges[k])
            if m.any():
                brows.append((h, k, int(m.sum()), g.actual[m].mean(), g.error[m].mean()))
        for by, col in (("hour", "_hour"), ("month", "_month")):
            for v, gg in g.groupby(col):
                crows.append((h, by, v, len(gg), gg.error.abs().mean()))
        for st, gs in g.sort_values("hour_start").groupby("station_id"):
            x = gs.error.to_numpy()
            n = len(x)
            for k in range(1, min(48, n // 2 - 1) + 1):
                rrows.append((st, h, k, _corr(x[k:], x[:-k])[1], 1.96 / math.sqrt(n)))
    assert_same_rows(dist, pd.DataFrame(drows, columns=_cols("horizon_hours", "bin", "bin_low", "bin_high", "count", "mean_error")),
                     ["horizon_hours", "bin", "bin_low", "bin_high", "count", "mean_error"], rel=1e-9, abs_tol=1e-9)
    assert_same_rows(bias, pd.DataFrame(brows, columns=_cols("horizon_hours", "bin", "rows", "mean_actual", "mean_error")),
                     ["horizon_hours", "bin", "rows", "mean_actual", "mean_error"], rel=1e-9, abs_tol=1e-9)
    assert_same_rows(cal, pd.DataFrame(crows, columns=_cols("horizon_hours", "by", "value", "rows", "mae")),
                     ["horizon_hours", "by", "value", "rows", "mae"], rel=1e-9, abs_tol=1e-9)
    assert_same_rows(racf, pd.DataFrame(rrows, columns=_cols("station_id", "horizon_hours", "lag", "r", "band")),
                     ["station_id", "horizon_hours", "lag", "r", "band"], rel=1e-7, abs_tol=1e-9)


def test_delta_histogram_counts_every_change(spark, tables):
    got = profiling.delta_histogram(spark, tables).toPandas().sort_values(["variable", "bin"])
    lags = profiling.lag_features(spark, tables).toPandas()
    for variable, h in got.groupby("variable"):
        values = lags[variable].dropna().astype(float).to_numpy()
        counts, edges = np.histogram(values, bins=60)
        assert h["count"].sum() == len(values)
        assert np.allclose(h["bin_low"], edges[:-1]) and np.allclose(h["bin_high"], edges[1:])
        assert np.abs(np.cumsum(h["count"]) - np.cumsum(counts)).max() <= (np.abs(values[:, None] - edges[None, 1:-1]) < 1e-9).sum()


def test_copies_are_collapsed_by_one_number_per_reading(spark):
    from aerolith.sources.tables import null_flags

    at = dt.datetime(2025, 1, 1)
    rows = [(1, "a", at, 2.5, None, "x"), (1, "a", at, 2.5, None, "x"), (2, "a", at, None, None, "y"), (3, None, at, 0.0, 4, None)]
    flags = null_flags(spark.createDataFrame(rows, "seq long, station_id string, measured_at timestamp, temp_c double, wind_deg int, raw_payload string"))
    assert sorted(map(tuple, flags.collect()), key=lambda r: r[0]) == [
        (1, "a", at, 1, None, 1), (2, "a", at, None, None, 1), (3, None, at, 1, 1, None)]
    plan = flags._jdf.queryExecution().optimizedPlan().toString()
    kept = next(line for line in plan.splitlines() if "Aggregate" in line)
    assert kept.count("first(") == 1  # what each reading takes in memory does not grow with the number of columns
