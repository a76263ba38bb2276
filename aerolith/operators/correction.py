"""Correct forecasts by the station's latest known forecast error.

Forecast errors of a station persist for hours.  How much of the last error to expect again is learned per horizon by least squares
on past forecasts, and taken off new ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A forecast's error is known this long after its target time, when the nearest reading is.
KNOWN_AFTER = "INTERVAL 5 MINUTES"
CORRECTED_COLUMNS = ("prediction_id", "station_id", "created_at", "predicted_for", "horizon_hours", "pred_temp_c", "last_error_c", "corrected_temp_c")


def known_at() -> Column:
    return F.col("predicted_for") + F.expr(KNOWN_AFTER)


def with_last_error(accuracy: DataFrame) -> DataFrame:
    """Matched forecasts (``prediction_accuracy``) with their ``error_c`` and the ``last_error_c`` known when they were made.

    The last error is that of another forecast of the station and horizon: the one with the latest target time, then the
    one made last.  Errors and forecasts are merged in order of time, and each forecast takes the last error before it.
    """
    rows = accuracy.withColumn("error_c", (F.col("pred_temp_c") - F.col("actual_temp_c")).cast("decimal(8,3)"))
    series = Window.partitionBy("station_id", "horizon_hours")
    error = F.struct("prediction_id", "error_c", F.lag("error_c").over(series.orderBy("predicted_for", "created_at", "prediction_id")).alias("before"))
    known = rows.where("error_c IS NOT NULL").select("station_id", "horizon_hours", known_at().alias("_at"), F.lit(0).alias("_kind"),
                                                     F.col("created_at").alias("_made"), F.col("prediction_id").alias("_id"), error.alias("_error"))
    asking = rows.withColumns({"_at": F.col("created_at"), "_kind": F.lit(1), "_made": F.col("created_at"), "_id": F.col("prediction_id")})
    in_order = series.orderBy("_at", "_kind", "_made", "_id").rowsBetween(Window.unboundedPreceding, 0)
    merged = asking.unionByName(known, allowMissingColumns=True).withColumn("_last", F.last("_error", ignorenulls=True).over(in_order))
    own = F.col("_last.prediction_id") == F.col("prediction_id")  # a late forecast's own error does not count
    return merged.where("_kind = 1").withColumn("last_error_c", F.when(own, F.col("_last.before")).otherwise(F.col("_last.error_c"))).select(
        *rows.columns, "last_error_c")


def learn_correction(past: DataFrame) -> DataFrame:
    """Per horizon, the ``share`` of the last error and the ``constant`` to expect again (one row per horizon)."""
    e, last = F.col("error_c").cast("double"), F.col("last_error_c").cast("double")
    fit = past.where("error_c IS NOT NULL AND last_error_c IS NOT NULL").groupBy("horizon_hours").agg(
        F.try_divide(F.regr_sxy(e, last), F.regr_sxx(e, last)).alias("share"), F.avg(e).alias("mean"), F.avg(last).alias("mean_last"))
    share = F.coalesce("share", F.lit(0.0))
    return fit.select("horizon_hours", share.alias("share"), (F.col("mean") - share * F.col("mean_last")).alias("constant"))


def correct(forecasts: DataFrame, correction: DataFrame) -> DataFrame:
    """Forecasts less the error expected from their last one; unchanged where none is known."""
    expected = F.coalesce(F.col("constant") + F.col("share") * F.col("last_error_c"), F.lit(0.0))
    corrected = F.when(F.col("last_error_c").isNull(), F.col("pred_temp_c")).otherwise(F.round(F.col("pred_temp_c") - expected, 3))
    # One row per horizon.
    return forecasts.join(F.broadcast(correction), "horizon_hours", "left").withColumn(
        "corrected_temp_c", corrected.cast("decimal(7,3)")).select(*CORRECTED_COLUMNS)
