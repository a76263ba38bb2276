"""Forecasts corrected by the last known error: which error is taken, and that it helps on later forecasts."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from aerolith.operators import correction
from aerolith.plans import accuracy


def plain_last_error(rows, row):
    known = [r for r in rows if r is not row and r[1] == row[1] and r[4] == row[4] and r[6] is not None
             and r[3] + dt.timedelta(minutes=5) <= row[2]]
    best = max(known, key=lambda r: (r[3], r[2], r[0]), default=None)
    return best and best[5] - best[6]


def test_last_error(spark):
    rng, start, rows = random.Random(6), dt.datetime(2025, 12, 1), []
    for i in range(300):
        made = start + dt.timedelta(minutes=30 * rng.randint(0, 60))
        target = made + dt.timedelta(minutes=rng.choice([60, 180, 55, -10]))  # some are made after their target time
        actual = rng.choice([None, Decimal(rng.randint(-90, 90)) / 10])
        rows.append((i, rng.choice("ab"), made, target, rng.choice([1, 3]), Decimal(rng.randint(-90, 90)) / 10, actual))
    frame = spark.createDataFrame(rows, "prediction_id long, station_id string, created_at timestamp, predicted_for timestamp, horizon_hours short, "
                                        "pred_temp_c decimal(7,3), actual_temp_c decimal(7,3)").repartition(3)
    got = {r.prediction_id: r.last_error_c for r in correction.with_last_error(frame).collect()}
    assert got == {r[0]: plain_last_error(rows, r) for r in rows}


def test_correction_lowers_later_errors(spark, tables):
    fixed = accuracy.correct_forecasts(spark, tables).persist()
    matched = accuracy.prediction_accuracy(spark, tables)
    assert fixed.count() == matched.count()
    assert fixed.where("last_error_c IS NULL AND corrected_temp_c <> pred_temp_c").count() == 0
    later = fixed.join(matched.select("prediction_id", "actual_temp_c"), "prediction_id").where(
        "actual_temp_c IS NOT NULL AND last_error_c IS NOT NULL AND created_at >= '2025-12-31' AND horizon_hours < 24")
    mae = lambda c: F.avg(F.abs(F.col(c) - F.col("actual_temp_c")).cast("double"))
    before, after = later.agg(mae("pred_temp_c"), mae("corrected_temp_c")).first()
    assert after < before
