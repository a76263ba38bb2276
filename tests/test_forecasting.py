"""Forecast models: persistence is beaten, models round-trip, serving follows its rules."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from aerolith.operators import  forecast
from aerolith.operators.features import FEATURES
from aerolith.plans import forecasting
from aerolith.sources.tables import read_stored

TREES = 20  # a short ensemble keeps the test quick; the jobs default to 300 trees


@pytest.fixture(scope="module")
def models(spark, tables):
    return forecasting.trained_models(spark, tables, trees=TREES)[0]


def test_evaluation_columns(spark, tables, models):
    df = forecasting.evaluate_forecast_models(spark, tables, trees=TREES)
    assert df.columns == ["horizon_hours", "test_rows", "mae", "rmse", "mape"]
    rows = df.collect()
    assert all(r.test_rows > 0 and r.rmse >= r.mae for r in rows)


def test_best_trained_model_is_chosen_and_served(spark, tables, models, tmp_path):
    path = str(tmp_path / "chosen")
    rows = forecasting.select_forecast_models(spark, tables, path, trees=TREES).collect()
    mae = {(r.horizon_hours, r.model): r.mae for r in rows}
    assert set(mae) == {(h, m) for h in (1, 3, 6, 24) for m in ("boosted_trees", "linear", "persistence")}
    assert len({r.test_rows for r in rows}) == 1
    chosen = {r.horizon_hours: r.model for r in rows if r.chosen}
    for h in (1, 3, 6, 24):
        assert mae[h, chosen[h]] == min(mae[h, "boosted_trees"], mae[h, "linear"]) < mae[h, "persistence"]
    as_of = dt.datetime(2025, 1, 10)
    latest = forecast.latest_features(_hourly_obs(spark, "s", as_of - dt.timedelta(hours=55), 55), as_of)
    served = forecast.forecast_rows(forecast.load_models(path), latest, as_of).collect()
    assert {r.horizon_hours: r.model_name == forecast.LINEAR_MODEL_NAME for r in served} == {
        h: m == "linear" for h, m in chosen.items()}
    assert all(r.pred_temp_c is not None for r in served)


def test_save_load_round_trip(spark, tables, models, tmp_path):
    forecast.save_models(models, str(tmp_path / "m"))
    loaded = forecast.load_models(str(tmp_path / "m"))
    test = forecasting.split_features(spark, tables).where(F.col("split") == "test").limit(200)
    a = forecast.score(models, test).orderBy("horizon_hours", "station_id", "hour_start").collect()
    b = forecast.score(loaded, test).orderBy("horizon_hours", "station_id", "hour_start").collect()
    assert [r.prediction for r in a] == [r.prediction for r in b]
    assert loaded[1].stages[0].getInputCols() == list(FEATURES)


def test_feature_importance(spark, tables, models):
    fi = forecasting.feature_importance(spark, tables, trees=TREES).orderBy("rank").collect()
    assert [r["rank"] for r in fi] == list(range(1, 16))
    assert len({r.feature for r in fi}) == 15 and all(r.feature in FEATURES for r in fi)
    assert all(a.importance >= b.importance for a, b in zip(fi, fi[1:]))
    assert sum(r.importance for r in fi) <= 1 + 1e-9


def test_rank_features(spark, tables):
    rk = forecasting.rank_features(spark, tables).orderBy("rank").collect()
    assert len(rk) == 20 and all(a.abs_r >= b.abs_r for a, b in zip(rk, rk[1:]))
    assert rk[0].feature in ("temp_c", "feels_like_c", "temp_roll_mean_3h", "temp_lag_1h")


def test_features_are_stored_once(spark, data_root):
    rows = forecasting.split_features(spark, f"{data_root}/sf0.001")
    assert len(rows.inputFiles()) > 0  # a scan of stored columns, not a recomputation or a row-wise checkpoint
    assert {r.split for r in rows.select("split").distinct().collect()} == {"train", "test"}


def test_scoring_uses_the_features_of_training(spark, data_root, monkeypatch):
    stored, store = [], forecasting.stored_once
    monkeypatch.setattr(forecasting, "stored_once", lambda df, name: stored.append(name) or store(df, name))
    scored = forecasting.score_holdout(spark, f"{data_root}/sf0.001", trees=1)
    assert stored == ["features"] and scored.count() > 0


def test_features_are_ranked_one_by_one(spark):
    rows = [(float(i), float(i % 3), 1.0, 2.0 * i + i % 2) for i in range(30)]
    df = spark.createDataFrame(rows, "rising double, cycle double, constant double, target double")
    ranked = forecast.rank_features(df, "target", features=("rising", "cycle", "constant"))
    expected = df.toPandas().corr()["target"]
    found = {r.feature: r.r for r in ranked.collect()}
    assert set(found) == {"rising", "cycle"}  # a constant has no correlation
    assert all(found[f] == pytest.approx(expected[f]) for f in found)
    plan = ranked._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [feature#" in plan  # not one aggregate over all features


def _hourly_obs(spark, station, start, hours):
    rows = [(station, i + 1, start + dt.timedelta(hours=i, minutes=45), float(i % 24) / 2) for i in range(hours)]
    return spark.createDataFrame(rows, "station_id string, seq bigint, measured_at timestamp, temp_c double").select(
        "station_id", "seq", "measured_at", F.col("temp_c").cast("decimal(7,3)").alias("temp_c"),
        *[F.lit(None).cast(t).alias(c) for c, t in (
            ("feels_like_c", "decimal(7,3)"), ("pressure_hpa", "decimal(7,2)"), ("humidity_pct", "smallint"),
            ("wind_speed_ms", "decimal(6,3)"), ("wind_deg", "smallint"), ("wind_gust_ms", "decimal(6,3)"),
            ("clouds_pct", "smallint"), ("rain_1h_mm", "decimal(6,2)"), ("snow_1h_mm", "decimal(6,2)"),
            ("visibility_m", "int"))])


def test_serving_gate_and_targets(spark, models):
    as_of = dt.datetime(2025, 1, 10)
    start = as_of - dt.timedelta(hours=55)
    obs = _hourly_obs(spark, "enough", start, 49).unionByName(_hourly_obs(spark, "short", start, 48))
    latest = forecast.latest_features(obs, as_of)
    assert [r.station_id for r in latest.collect()] == ["enough"]
    preds = spark.createDataFrame([], "station_id string, created_at timestamp")
    rows = forecasting.cycle_forecasts(spark, obs, preds, models, as_of).collect()
    newest = start + dt.timedelta(hours=48)
    assert sorted((r.horizon_hours, r.predicted_for) for r in rows) == [
        (h, newest + dt.timedelta(hours=h)) for h in (1, 3, 6, 24)]
    assert all(r.created_at == as_of and r.model_name == forecast.MODEL_NAME for r in rows)
    retry = spark.createDataFrame([("enough", as_of)], "station_id string, created_at timestamp")
    assert forecasting.cycle_forecasts(spark, obs, retry, models, as_of).count() == 0


def test_forecast_cycle_job(spark, tables, models, tmp_path):
    mpath = str(tmp_path / "models")
    forecast.save_models(models, mpath)
    preds = str(tmp_path / "predictions")
    spark.read.parquet(f"{tables}/predictions.parquet").write.parquet(preds)
    before = spark.read.parquet(preds).count()
    first = forecasting.run_forecast_cycle(spark, f"{tables}/observations.parquet", preds, mpath,
                                           str(tmp_path / "snap1"), "2026-01-01 00:00:00")
    assert first["forecasts"] > 0 and first["forecasts"] % 4 == 0
    assert read_stored(spark, preds).count() == before + first["forecasts"]
    again = forecasting.run_forecast_cycle(spark, f"{tables}/observations.parquet", preds, mpath,
                                           str(tmp_path / "snap2"), "2026-01-01 00:00:00")
    assert again["forecasts"] == 0
    assert spark.read.parquet(str(tmp_path / "snap2")).count() == before + first["forecasts"]


def test_cycle_appends_then_fills_actuals(spark, data_root):
    tables = f"{data_root}/sf0.001"
    stored = spark.read.parquet(f"{tables}/predictions.parquet")
    after = forecasting.forecast_cycle_backfilled(spark, tables, trees=2).persist()
    added = after.join(stored.select("prediction_id"), "prediction_id", "left_anti").persist()
    assert after.columns == stored.columns and after.count() == stored.count() + added.count()
    assert added.count() > 0 and added.select("prediction_id").distinct().count() == added.count()
    assert added.where("pred_temp_c is null or actual_temp_c is not null").count() == 0
    acf = forecasting.holdout_residual_autocorrelation(spark, tables, trees=2).toPandas()
    assert len(acf) > 0 and acf["lag"].between(1, 48).all() and (acf["r"].dropna().abs() <= 1 + 1e-9).all()


def test_all_horizons_share_the_jobs_of_a_tree(spark):
    df = spark.range(3000).selectExpr("cast(id % 50 as double) x", *[f"cast(id % 50 + {h} as double) target_temp_{h}h" for h in (1, 3, 6, 24)])
    sc = spark.sparkContext

    def jobs(trees):
        sc.setJobGroup(f"fit-{trees}", "training")
        forecast.train_models(df, features=["x"], trees=trees, depth=3)
        return len(sc.statusTracker().getJobIdsForGroup(f"fit-{trees}"))

    assert jobs(12) - jobs(2) == 10 * 3  # one per level
