"""Forecast accuracy jobs against DuckDB, and the nearest-match boundary cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from aerolith.plans import accuracy
from helpers import assert_same_rows

CASES = [
    ("prediction_accuracy", accuracy.prediction_accuracy, accuracy.PREDICTION_ACCURACY_SQL),
    ("forecast_series", accuracy.forecast_series, accuracy.FORECAST_SERIES_SQL),
    ("actual_series", accuracy.actual_series, accuracy.ACTUAL_SERIES_SQL),
    ("mae_by_horizon", accuracy.mae_by_horizon, accuracy.MAE_BY_HORIZON_SQL),
    ("live_forecast_metrics", accuracy.live_forecast_metrics, accuracy.LIVE_FORECAST_METRICS_SQL),
    ("backfill_actuals", accuracy.backfill_actuals, accuracy.BACKFILL_ACTUALS_SQL),
]


@pytest.mark.parametrize("name, job, sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, tables, duck, name, job, sql):
    got = job(spark, tables).toPandas()
    want = duck.execute(sql).df()
    assert list(got.columns) == list(want.columns)
    assert_same_rows(got, want, list(want.columns))


@pytest.mark.parametrize("name, job, sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_tables, duck_odd, name, job, sql):
    assert_same_rows(job(spark, odd_tables).toPandas(), duck_odd.execute(sql).df(),
                     list(duck_odd.execute(sql).df().columns))


def _frames(spark, readings, forecasts):
    obs = spark.createDataFrame(
        [("s", i + 1, t, None if v is None else Decimal(str(v))) for i, (t, v) in enumerate(readings)],
        "station_id string, seq bigint, measured_at timestamp, temp_c decimal(7,3)")
    preds = spark.createDataFrame(
        [(i + 1, "s", dt.datetime(2025, 1, 1, 6), t, 1, "m", "v1", Decimal(str(v)), None, None, None, None, None,
          None, None) for i, (t, v) in enumerate(forecasts)],
        "prediction_id bigint, station_id string, created_at timestamp, predicted_for timestamp, horizon_hours smallint, "
        "model_name string, model_version string, pred_temp_c decimal(7,3), pred_pressure_hpa decimal(7,2), "
        "pred_humidity_pct decimal(5,2), pred_wind_speed_ms decimal(6,3), pred_temp_lower decimal(7,3), "
        "pred_temp_upper decimal(7,3), actual_temp_c decimal(7,3), mae_temp decimal(7,3)")
    return obs, preds


def test_backfill_snapshot_is_repeatable(spark, tables, tmp_path):
    first = accuracy.write_backfill_snapshot(spark, f"{tables}/predictions.parquet", f"{tables}/observations.parquet",
                                             str(tmp_path / "snap1"))
    assert first > 0
    again = accuracy.write_backfill_snapshot(spark, str(tmp_path / "snap1"), f"{tables}/observations.parquet",
                                             str(tmp_path / "snap2"))
    assert again == 0
    a = spark.read.parquet(str(tmp_path / "snap1")).toPandas()
    b = spark.read.parquet(str(tmp_path / "snap2")).toPandas()
    assert_same_rows(a, b, list(a.columns))
