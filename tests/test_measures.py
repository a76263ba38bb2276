"""Forecasts of all measures beat repeating the newest values, and their bounds hold most temperatures."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import functions as F

from aerolith.operators import features, measures
from aerolith.plans import forecasting
from aerolith.sources.tables import read_stored

AS_OF = "2025-12-30 00:00:00"


@pytest.fixture(scope="module")
def models(spark, tables, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("measures") / "models")
    obs = spark.read.parquet(f"{tables}/observations.parquet").where(F.col("measured_at") <= AS_OF)
    forecasting.train_measures(spark, obs, path)
    return path


def test_tasks_read_no_more_when_the_table_grows(spark, monkeypatch):
    monkeypatch.setattr(features, "ROWS_PER_TASK", 500)
    names = [*features.FEATURES, *[measures._label(m, h) for m in measures.MEASURES for h in measures.HORIZONS]]
    read = []

    class Fit(measures.LinearRegression):
        def fit(self, table):
            read.append([len(part) for part in table.rdd.glom().collect()])
            return super().fit(table)

    monkeypatch.setattr(measures, "LinearRegression", Fit)
    rows = spark.range(0, 4000, 1, 1).selectExpr("'s' station_id", "timestamp_seconds(id * 3600) hour_start",
                                                 *[f"cast(hash(id, {i}) % 100 as double) {c}" for i, c in enumerate(names)])
    measures.train(rows)
    assert all(sum(sizes) == 4000 and max(sizes) < 1000 for sizes in read) and len(read) == 16


def test_held_out_errors(spark, tables, models):
    from pyspark.ml import PipelineModel

    obs = spark.read.parquet(f"{tables}/observations.parquet")
    rows = measures.labelled_rows(forecasting.fill_and_interpolate(forecasting.resample_hourly(obs))).where("split = 'test'")
    scored = PipelineModel.load(f"{models}/model").transform(rows).persist()
    bounds = {r.horizon_hours: r for r in spark.read.parquet(f"{models}/bounds").collect()}
    for m in measures.MEASURES:
        error = lambda of: sum(F.avg(F.abs(F.col(of(m, h)) - F.col(measures._label(m, h)))) for h in measures.HORIZONS)
        model, repeated = scored.agg(error(measures._forecast), error(lambda m, h: m)).first()
        assert model < repeated, m
    for h, b in bounds.items():
        off = F.col(measures._label("temp_c", h)) - F.col(measures._forecast("temp_c", h))
        assert 0.88 < scored.agg(F.avg(off.between(b.lower, b.upper).cast("int"))).first()[0] < 0.99


def test_forecasts_are_appended_once(spark, tables, models, tmp_path):
    preds = f"{tmp_path}/predictions.parquet"
    shutil.copyfile(f"{tables}/predictions.parquet", preds)
    before = read_stored(spark, preds).count()
    args = (spark, f"{tables}/observations.parquet", preds, models, AS_OF)
    n = forecasting.run_measure_forecasts(*args)
    assert n > 0 and n % 4 == 0 and forecasting.run_measure_forecasts(*args) == 0
    table = read_stored(spark, preds)
    added = table.where("model_name = 'linear_measures'").persist()
    assert table.count() == before + n == before + added.count()
    assert table.select("prediction_id").distinct().count() == table.count()
    whole = [c for c in measures.COLUMNS]
    assert added.dropna(subset=whole).count() == n
    assert added.where("pred_humidity_pct NOT BETWEEN 0 AND 100 OR pred_wind_speed_ms < 0 OR "
                       "pred_temp_c NOT BETWEEN pred_temp_lower AND pred_temp_upper").count() == 0
