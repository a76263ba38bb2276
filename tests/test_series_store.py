"""The stored hourly series follows the readings, and profiles read it."""

from __future__ import annotations

import datetime as dt
import shutil

from pyspark.sql import functions as F

from aerolith.operators import hourly
from aerolith.plans import profiling, series_store
from helpers import assert_same_rows

COLUMNS = list(series_store.SERIES.names)


def test_changed_hours(spark, data_root):
    tables = f"{data_root}/sf0.001"
    last_run = "2025-12-31 00:00:00"
    obs = spark.read.parquet(f"{tables}/observations.parquet")
    old = hourly.resample_hourly(obs.where(F.col("ingested_at") <= last_run))
    new = hourly.resample_hourly(obs)
    got = series_store.refresh_hourly_series(spark, tables, last_run).persist()
    keys = old.select("station_id", "hour_start").withColumn("change", F.lit("updated"))
    want = new.exceptAll(old).join(keys, ["station_id", "hour_start"], "left").fillna("inserted", ["change"])
    assert {r.change for r in got.select("change").distinct().collect()} == {"inserted", "updated"}
    assert_same_rows(got.toPandas(), want.toPandas(), [*COLUMNS, "change"])


def test_refreshes_add_up_to_the_whole_series(spark, data_root, tmp_path):
    tables = f"{data_root}/sf0.001"
    source, path = f"{tables}/observations.parquet", str(tmp_path / "hourly_series.parquet")
    shutil.copyfile(source, tmp_path / "observations.parquet")
    days = [dt.datetime(2025, 6, 1), dt.datetime(2025, 12, 30), dt.datetime(2025, 12, 31, 12), dt.datetime(2027, 1, 1)]
    counts = [series_store.run_refresh(spark, source, path, day) for day in days]
    assert all(c["inserted"] for c in counts)
    assert series_store.run_refresh(spark, source, path, dt.datetime(2027, 1, 2)) == {"inserted": 0, "updated": 0}
    whole = profiling.resample_hourly(spark, tables).toPandas()
    assert_same_rows(series_store.stored_series(spark, path).toPandas(), whole, COLUMNS)
    assert_same_rows(profiling.fill_and_interpolate(spark, str(tmp_path)).toPandas(), profiling.fill_and_interpolate(spark, tables).toPandas(), COLUMNS)
