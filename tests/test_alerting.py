"""Alert rules: DuckDB statement, boundary cases, chunked windows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from aerolith.operators.anomalies import anomaly_alerts, extreme_weather_episodes, resolve_alerts, to_alert_rows
from aerolith.plans import alerting
from aerolith.sources.tables import read_alerts
from helpers import assert_same_rows

COLS = ["station_id", "seq", "measured_at", "alert_type", "severity", "trigger_value", "threshold_value", "direction"]


def test_anomaly_alerts_match_sql(spark, tables, duck):
    got = alerting.anomaly_alerts(spark, tables).toPandas()
    want = duck.execute(alerting.ANOMALY_ALERTS_SQL).df()
    assert set(got.alert_type) == {"TEMP_ANOMALY", "PRESSURE_DROP", "HIGH_WIND", "LOW_VISIBILITY"}
    assert_same_rows(got, want, COLS)


def test_anomaly_alerts_odd_rows(spark, odd_tables, duck_odd):
    got = alerting.anomaly_alerts(spark, odd_tables).toPandas()
    want = duck_odd.execute(alerting.ANOMALY_ALERTS_SQL).df()
    assert_same_rows(got, want, COLS)


def test_chunks_do_not_change_results(spark, tables):
    whole = alerting.anomaly_alerts(spark, tables).toPandas()
    chunked = alerting.anomaly_alerts(spark, tables, chunk_rows=23).toPandas()
    assert_same_rows(chunked, whole, COLS + ["message"])


def test_scan_matches_sql(spark, tables, duck):
    got = alerting.historical_anomaly_scan(spark, tables).toPandas()
    want = duck.execute(alerting.HISTORICAL_ANOMALY_SCAN_SQL).df()
    assert_same_rows(got, want, COLS)


def _readings(spark, temps=None, pressures=None, winds=None, vis=None):
    n = max(len(x) for x in (temps or [], pressures or [], winds or [], vis or []))
    t0 = dt.datetime(2025, 1, 1)
    rows = []
    for i in range(n):
        def pick(xs, cast):
            if xs is None or i >= len(xs) or xs[i] is None:
                return None
            return cast(xs[i])
        rows.append((
            "st_x", i + 1, t0 + dt.timedelta(hours=i),
            pick(temps, lambda v: Decimal(str(v))), pick(pressures, lambda v: Decimal(str(v))),
            pick(winds, lambda v: Decimal(str(v))), pick(vis, int),
        ))
    schema = ("station_id string, seq bigint, measured_at timestamp, temp_c decimal(7,3), "
              "pressure_hpa decimal(7,2), wind_speed_ms decimal(6,3), visibility_m int")
    return spark.createDataFrame(rows, schema)


def _fired(df, kind):
    return [r.asDict() for r in anomaly_alerts(df).where(F.col("alert_type") == kind).orderBy("seq").collect()]


@pytest.mark.parametrize(
    "temps, expected",
    [
        ([10, 11, 30], []),                 # fewer than three earlier values
        ([10, 10, 10, 30], []),             # flat history never alerts
        ([10, 11, 12, 13], []),             # exactly two sd is not beyond two sd
        ([10, None, 11, 12, 13.1], [(5, Decimal("13.000"), "up")]),
        ([10, 11, 12, 8.9], [(4, Decimal("13.000"), "down")]),  # threshold is the upper bound
    ],
)
def test_temperature_boundaries(spark, temps, expected):
    got = [(r["seq"], r["threshold_value"], r["direction"]) for r in _fired(_readings(spark, temps=temps), "TEMP_ANOMALY")]
    assert got == expected


def test_temperature_window_keeps_twenty(spark):
    # 50 leaves the window just before the last reading, so 12 stands out.
    temps = [50] + [10, 11] * 10 + [12]
    got = {r["seq"]: r for r in _fired(_readings(spark, temps=temps), "TEMP_ANOMALY")}
    assert 22 in got
    assert got[22]["threshold_value"] == Decimal("11.526")


@pytest.mark.parametrize(
    "pressures, expected",
    [
        ([1000, 1005], []),
        ([1000, None, 1005.1], [(3, Decimal("5.100"), "up")]),
        ([1019.4, 1024.4], []),
        ([1010, 1004.9], [(2, Decimal("5.100"), "down")]),
    ],
)
def test_pressure_boundaries(spark, pressures, expected):
    got = [(r["seq"], r["trigger_value"], r["direction"]) for r in _fired(_readings(spark, pressures=pressures), "PRESSURE_DROP")]
    assert got == expected


def test_wind_and_visibility_boundaries(spark):
    df = _readings(spark, winds=[15, 15.1, 25, 25.1, None, 3], vis=[1000, 999, 200, 199, 0, None])
    wind = [(r["seq"], r["severity"]) for r in _fired(df, "HIGH_WIND")]
    vis = [(r["seq"], r["severity"]) for r in _fired(df, "LOW_VISIBILITY")]
    assert wind == [(2, "WARNING"), (3, "WARNING"), (4, "CRITICAL")]
    assert vis == [(2, "WARNING"), (3, "WARNING"), (4, "CRITICAL"), (5, "CRITICAL")]


def test_scan_job_is_repeatable(spark, tables, tmp_path):
    obs_path = str(tmp_path / "observations")
    alerts_path = str(tmp_path / "alerts")
    spark.read.parquet(f"{tables}/observations.parquet").write.parquet(obs_path)
    spark.read.parquet(f"{tables}/alerts.parquet").write.parquet(alerts_path)
    before = spark.read.parquet(alerts_path).count()
    first = alerting.run_historical_scan(spark, obs_path, alerts_path, dt.datetime(2026, 1, 2))
    assert first["new"] > 0
    assert read_alerts(spark, alerts_path).count() == before + first["new"]
    second = alerting.run_historical_scan(spark, obs_path, alerts_path, dt.datetime(2026, 1, 3))
    assert second["new"] == 0
    assert second["skipped"] == first["new"] + first["skipped"]


def test_small_chunks_on_odd_rows(spark, odd_tables, duck_odd):
    # Chunks far smaller than the busiest station force many chunk boundaries and halo copies.
    got = alerting.anomaly_alerts(spark, odd_tables, chunk_rows=21).toPandas()
    want = duck_odd.execute(alerting.ANOMALY_ALERTS_SQL).df()
    assert_same_rows(got, want, COLS)


def test_alerts_end_by_readings_that_came_after_them(spark):
    # Twenty steady readings long before the alert decide whether the reading after it is an outlier.
    temps = [10, 11] * 12 + [30, 10.5, None, 40]
    readings = _readings(spark, temps=temps).where(F.col("temp_c").isNotNull())
    at = {r.seq: r.measured_at for r in readings.collect()}
    fired = anomaly_alerts(readings).where(F.col("alert_type") == "TEMP_ANOMALY")
    stored = to_alert_rows(fired, F.current_timestamp(), 0)
    other = stored.limit(1).withColumn("station_id", F.lit("elsewhere"))
    got = {(r.station_id, r.measured_at): r.resolved_at for r in resolve_alerts(stored.unionByName(other), readings).collect()}
    station = readings.first().station_id
    assert got[station, at[25]] == at[26] and got[station, at[28]] is None
    assert [v for (s, _), v in got.items() if s == "elsewhere"] == [None]


def test_episodes_continue_over_days_and_gaps(spark):
    day = lambda d, h: dt.datetime(2025, 1, d, h)
    winds = [(day(1, 22), 16), (day(1, 23), 17), (day(2, 0), 26), (day(4, 5), 18), (day(4, 6), 3), (day(5, 0), 4), (day(6, 0), 20), (day(6, 1), None),
             (day(6, 2), 21)]
    rows = [("a", i, t, None if w is None else Decimal(w), None) for i, (t, w) in enumerate(winds)]
    readings = spark.createDataFrame(rows * 2, "station_id string, seq long, measured_at timestamp, wind_speed_ms decimal(6,3), visibility_m int")
    got = sorted((r.first_seq, r.readings, r.peak_value, r.severity) for r in extreme_weather_episodes(readings).collect())
    assert got == [(0, 4, Decimal(26), "CRITICAL"), (6, 2, Decimal(21), "WARNING")]
