"""Forecast accuracy jobs: the nearest-reading report, its rollups and the actuals backfill."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolith.functions.timefns import instant
from aerolith.operators import accuracy, correction
from aerolith.session import new_run_dir, use_utc
from aerolith.sources.tables import read_stored, read_table

AS_OF = "2026-01-01 00:00:00"


def prediction_accuracy(spark: SparkSession, tables: str) -> DataFrame:
    """Each stored forecast with the reading nearest its target time within five minutes."""
    use_utc(spark)
    return accuracy.prediction_accuracy(read_table(spark, tables, "predictions"),
                                        read_table(spark, tables, "observations"))


def forecast_series(spark: SparkSession, tables: str) -> DataFrame:
    """Mean forecast per station, target time and horizon."""
    return accuracy.forecast_series(prediction_accuracy(spark, tables))


def actual_series(spark: SparkSession, tables: str) -> DataFrame:
    """Matched actual temperature per station and target time."""
    return accuracy.actual_series(prediction_accuracy(spark, tables))


def mae_by_horizon(spark: SparkSession, tables: str) -> DataFrame:
    """Mean absolute error per station and horizon."""
    return accuracy.mae_by_horizon(prediction_accuracy(spark, tables))


def live_forecast_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """MAE, RMSE and MAPE per model version and horizon."""
    return accuracy.live_forecast_metrics(prediction_accuracy(spark, tables))


def backfill_actuals(spark: SparkSession, tables: str, as_of=AS_OF) -> DataFrame:
    """The predictions table with past forecasts' actuals filled in."""
    use_utc(spark)
    return accuracy.backfill_actuals(read_table(spark, tables, "predictions"),
                                     read_table(spark, tables, "observations"), as_of)


def write_backfill_snapshot(spark: SparkSession, predictions_path: str, observations_path: str, output_path: str,
                            as_of=AS_OF) -> int:
    """Write the backfilled predictions as a new snapshot; returns the rows updated.

    Parquet files cannot be rewritten while they are read, so the result goes
    to a new folder that readers switch to.  Filled values are never revised,
    so running again with the same ``as_of`` gives the same snapshot.
    """
    use_utc(spark)
    preds = read_stored(spark, predictions_path)
    out = accuracy.backfill_actuals(preds, read_stored(spark, observations_path), as_of)
    out.write.mode("errorifexists").parquet(output_path)
    before = preds.where("actual_temp_c IS NOT NULL").count()
    after = spark.read.parquet(output_path).where("actual_temp_c IS NOT NULL").count()
    return after - before


def run_learn_correction(spark: SparkSession, tables: str, correction_path: str, learned_until="2025-12-31 00:00:00") -> None:
    """Learn the correction from forecasts whose errors were known by ``learned_until``, and save it for new forecasts."""
    past = correction.with_last_error(prediction_accuracy(spark, tables)).where(correction.known_at() <= instant(learned_until))
    correction.learn_correction(past).coalesce(1).write.mode("errorifexists").parquet(correction_path)


def correct_forecasts(spark: SparkSession, tables: str, learned_until="2025-12-31 00:00:00") -> DataFrame:
    """Every stored temperature forecast corrected by the station's latest error known when it was made."""
    path = new_run_dir(spark, "forecast-correction")
    run_learn_correction(spark, tables, path, learned_until)
    return correction.correct(correction.with_last_error(prediction_accuracy(spark, tables)), spark.read.parquet(path))


PREDICTION_ACCURACY_SQL = """
WITH p AS (SELECT * FROM predictions WHERE pred_temp_c IS NOT NULL),
m AS (
  SELECT p.prediction_id, o.temp_c,
         row_number() OVER (PARTITION BY p.prediction_id
                            ORDER BY abs(epoch_us(o.measured_at) - epoch_us(p.predicted_for)), o.measured_at, o.seq) AS rn
  FROM p JOIN observations o ON o.station_id = p.station_id
   AND o.measured_at BETWEEN p.predicted_for - INTERVAL 5 MINUTE AND p.predicted_for + INTERVAL 5 MINUTE)
SELECT p.prediction_id, p.station_id, p.created_at, p.predicted_for, p.horizon_hours, p.model_name, p.model_version,
       p.pred_temp_c, m.temp_c AS actual_temp_c, CAST(abs(p.pred_temp_c - m.temp_c) AS DECIMAL(8,3)) AS abs_error_temp
FROM p LEFT JOIN m ON m.prediction_id = p.prediction_id AND m.rn = 1
"""

FORECAST_SERIES_SQL = f"""
SELECT station_id, predicted_for, horizon_hours, '+' || horizon_hours || 'h' AS series,
       avg(pred_temp_c)::DOUBLE AS mean_pred_temp_c
FROM ({PREDICTION_ACCURACY_SQL}) WHERE horizon_hours IN (1, 3, 6, 24) GROUP BY ALL
"""

ACTUAL_SERIES_SQL = f"""
SELECT station_id, predicted_for, avg(actual_temp_c)::DOUBLE AS mean_actual_temp_c
FROM ({PREDICTION_ACCURACY_SQL}) GROUP BY ALL
"""

MAE_BY_HORIZON_SQL = f"""
SELECT station_id, horizon_hours, '+' || horizon_hours || 'h' AS label, count(abs_error_temp)::BIGINT AS matched,
       avg(abs_error_temp)::DOUBLE AS mae
FROM ({PREDICTION_ACCURACY_SQL}) GROUP BY station_id, horizon_hours
"""

LIVE_FORECAST_METRICS_SQL = f"""
SELECT model_name, model_version, horizon_hours, count(*)::BIGINT AS rows,
       avg(abs(pred_temp_c - actual_temp_c))::DOUBLE AS mae,
       sqrt(avg(((pred_temp_c - actual_temp_c)::DOUBLE) ^ 2)) AS rmse,
       100 * avg(CASE WHEN abs(actual_temp_c) > 0.5 THEN abs((pred_temp_c - actual_temp_c)::DOUBLE / actual_temp_c) END) AS mape
FROM ({PREDICTION_ACCURACY_SQL}) WHERE actual_temp_c IS NOT NULL GROUP BY ALL
"""

BACKFILL_ACTUALS_SQL = """
WITH o AS (SELECT DISTINCT * FROM observations),
h AS (SELECT station_id, date_trunc('hour', measured_at) AS hs, temp_c FROM o
      QUALIFY row_number() OVER (PARTITION BY station_id, date_trunc('hour', measured_at)
                                 ORDER BY measured_at DESC, seq DESC) = 1),
j AS (SELECT p.*, h.temp_c AS ht, h.hs IS NOT NULL AS found,
             p.actual_temp_c IS NULL AND p.pred_temp_c IS NOT NULL
             AND p.predicted_for < TIMESTAMPTZ '2026-01-01 00:00:00+00' AS pending
      FROM predictions p LEFT JOIN h ON h.station_id = p.station_id AND h.hs = date_trunc('hour', p.predicted_for))
SELECT prediction_id, station_id, created_at, predicted_for, horizon_hours, model_name, model_version, pred_temp_c,
       pred_pressure_hpa, pred_humidity_pct, pred_wind_speed_ms, pred_temp_lower, pred_temp_upper,
       CAST(CASE WHEN pending AND found THEN ht ELSE actual_temp_c END AS DECIMAL(7,3)) AS actual_temp_c,
       CAST(CASE WHEN pending AND found THEN abs(pred_temp_c - ht) ELSE mae_temp END AS DECIMAL(7,3)) AS mae_temp
FROM j
"""
