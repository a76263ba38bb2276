"""The hourly series as a stored table that follows the readings.

Resampling all readings for every profile costs more with each year of history.  A refresh instead takes the readings that arrived since
the last one, computes the hours they fall into anew from all stored readings, and writes the hours that changed.  The table is
a log: each refresh adds one folder named after the instant up to which it took readings, and readers
take every hour's newest row.  Profiles and features use the table where there is one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolith.functions.timefns import hour_start, instant
from aerolith.operators import hourly
from aerolith.schemas import OBSERVATIONS
from aerolith.session import new_run_dir, use_utc, work_dir
from aerolith.sources.tables import path_exists, read_stored, table_path
from aerolith.streaming.sinks import BATCH_COLUMN, latest_versions, read_batches, write_batch

KEYS = ("station_id", "hour_start")
SERIES = T.StructType([T.StructField("station_id", T.StringType()), T.StructField("hour_start", T.TimestampType()),
                       *[OBSERVATIONS[c] for c in hourly.MEASURES]])


def stored_series(spark: SparkSession, path: str) -> DataFrame:
    """The hourly series in a stored table; empty if there is none yet."""
    log = read_batches(spark, path, SERIES)
    return spark.createDataFrame([], SERIES) if log is None else latest_versions(log, KEYS).select(*SERIES.names)


def hourly_series(spark: SparkSession, tables: str) -> DataFrame:
    """The hourly series of a tables folder: stored, or else resampled from the readings."""
    path = table_path(tables, "hourly_series")
    if path_exists(spark, path):
        return stored_series(spark, path)
    return hourly.resample_hourly(read_stored(spark, table_path(tables, "observations")))


def changed_hours(readings: DataFrame, arrived: DataFrame, series: DataFrame) -> DataFrame:
    """Hours of ``arrived`` readings whose row, computed from all ``readings``, differs from ``series``.

    ``change`` is ``inserted`` for new hours and ``updated`` for others.
    """
    touched = arrived.select("station_id", hour_start("measured_at").alias("hour_start")).distinct().checkpoint()
    first, last = touched.agg(F.min("hour_start"), F.max("hour_start")).first()
    if first is None:
        return series.withColumn("change", F.lit(None).cast("string")).limit(0)
    near = readings.where((F.col("measured_at") >= F.lit(first)) & (F.col("measured_at") < F.lit(last + dt.timedelta(hours=1))))
    rows = near.withColumn("hour_start", hour_start("measured_at")).join(touched, list(KEYS), "left_semi").drop("hour_start")
    old = series.where(F.col("hour_start").between(F.lit(first), F.lit(last))).select(*KEYS, F.struct(*hourly.MEASURES).alias("_old"))
    new = hourly.resample_hourly(rows).join(old, list(KEYS), "left")
    change = F.when(F.col("_old").isNull(), "inserted").when(~F.struct(*hourly.MEASURES).eqNullSafe(F.col("_old")), "updated")
    return new.withColumn("change", change).where("change IS NOT NULL").select(*KEYS, "change", *hourly.MEASURES)


def run_refresh(spark: SparkSession, observations_path: str, series_path: str, up_to: dt.datetime, overlap_hours: float = 1.0) -> dict[str, int]:
    """Bring a stored series up to date with the readings written until ``up_to``; how many hours were inserted and updated.

    Readings written up to ``overlap_hours`` before the last refresh are looked at again, in case they became visible after it; hours that
    keep their values give no row, so running again changes nothing.
    """
    use_utc(spark)
    work_dir(spark)
    log = read_batches(spark, series_path, SERIES)
    last = None if log is None else log.agg(F.max(BATCH_COLUMN)).first()[0]
    readings = read_stored(spark, observations_path).where(F.col("ingested_at") <= instant(up_to))
    if last is None:
        changed = hourly.resample_hourly(readings).withColumn("change", F.lit("inserted"))
    else:
        since = F.timestamp_micros(F.lit(last - int(overlap_hours * 3_600_000_000)))
        changed = changed_hours(readings, readings.where(F.col("ingested_at") > since), stored_series(spark, series_path))
    changed = changed.checkpoint()
    counts = {r.change: r["count"] for r in changed.groupBy("change").count().collect()}
    if counts:
        number = int(up_to.replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
        write_batch(changed.select(*SERIES.names), series_path, number)
    return {"inserted": counts.get("inserted", 0), "updated": counts.get("updated", 0)}


def refresh_hourly_series(spark: SparkSession, tables: str, last_run="2025-12-31 00:00:00") -> DataFrame:
    """The hours that readings written after ``last_run`` insert or change in the hourly series stored then."""
    path, observations = table_path(new_run_dir(spark, "hourly-series"), "hourly_series"), table_path(tables, "observations")
    run_refresh(spark, observations, path, dt.datetime.fromisoformat(last_run))
    readings = read_stored(spark, observations)
    return changed_hours(readings, readings.where(F.col("ingested_at") > instant(last_run)), stored_series(spark, path))
