"""Forecasts of temperature, pressure, humidity and wind together, with bounds for the temperature.

Each measure and horizon has a ridge regression on the same features, so all of them are fitted on one assembled table, saved as one
pipeline, and applied in one pass.  The bounds come from the errors on held-out rows.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolith.functions.stats import grouped_quantiles
from aerolith.functions.timefns import instant
from aerolith.operators.features import FEATURES, HORIZONS, chronological_split, evenly_dealt, feature_frame, series_window

MODEL_NAME = "linear_measures"
MODEL_VERSION = "1.0"
#: Forecast columns by measure, with their types and limits.
MEASURES = {"temp_c": ("pred_temp_c", "decimal(7,3)", None, None), "pressure_hpa": ("pred_pressure_hpa", "decimal(7,2)", None, None),
            "humidity_pct": ("pred_humidity_pct", "decimal(5,2)", 0.0, 100.0), "wind_speed_ms": ("pred_wind_speed_ms", "decimal(6,3)", 0.0, None)}
#: Share of temperatures that lie outside the bounds, half on either side.
OUTSIDE = 0.05
COLUMNS = ("station_id", "created_at", "predicted_for", "horizon_hours", "model_name", "model_version",
           *[c for c, *_ in MEASURES.values()], "pred_temp_lower", "pred_temp_upper")


def _label(measure: str, horizon: int) -> str:
    return f"{measure}_in_{horizon}h"


def _forecast(measure: str, horizon: int) -> str:
    return f"{measure}_forecast_{horizon}h"


def labelled_rows(filled: DataFrame) -> DataFrame:
    """Feature rows of a filled hourly series with every measure's value at every horizon, split by time into train and test."""
    rows = feature_frame(filled, with_targets=False)
    ahead = {_label(m, h): F.lead(m, h).over(series_window()) for m in MEASURES for h in HORIZONS}
    return chronological_split(rows.withColumns(ahead), cols=list(ahead))


def train(rows: DataFrame, penalty: float = 1e-3) -> PipelineModel:
    """One pipeline with a model per measure and horizon; features missing in a row take their mean."""
    filled = [f"{f}_filled" for f in FEATURES]
    imputer = Imputer(inputCols=list(FEATURES), outputCols=filled).fit(rows)
    assembler = VectorAssembler(inputCols=filled, outputCol="features")
    labels = [(m, h) for m in MEASURES for h in HORIZONS]
    table = assembler.transform(imputer.transform(evenly_dealt(rows))).select("features", *[_label(*at) for at in labels]).persist()

    def fit(at: tuple[str, int]):
        return LinearRegression(labelCol=_label(*at), predictionCol=_forecast(*at), regParam=penalty).fit(table)

    try:
        table.count()
        with ThreadPoolExecutor(max_workers=4) as pool:
            return PipelineModel([imputer, assembler, *pool.map(fit, labels)])
    finally:
        table.unpersist()


def temperature_bounds(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """What to add to a temperature forecast for its bounds: ``horizon_hours``, ``lower`` and ``upper`` (one row per horizon)."""
    errors = [F.struct(F.lit(h).alias("horizon_hours"), (F.col(_label("temp_c", h)) - F.col(_forecast("temp_c", h))).alias("error")) for h in HORIZONS]
    found = grouped_quantiles(model.transform(rows).select(F.inline(F.array(*errors))), ["horizon_hours"], "error", [OUTSIDE / 2, 1 - OUTSIDE / 2])
    return found.select("horizon_hours", F.least(F.lit(0.0), F.col("quantiles")[0]).alias("lower"), F.greatest(F.lit(0.0), F.col("quantiles")[1]).alias("upper"))


def _limited(value: Column, low: float | None, high: float | None) -> Column:
    value = value if low is None else F.greatest(value, F.lit(low))
    return value if high is None else F.least(value, F.lit(high))


def forecast(model: PipelineModel, bounds: DataFrame, latest: DataFrame, as_of) -> DataFrame:
    """Forecasts of every measure from each station's newest feature row, one row per horizon."""
    each = [F.struct(F.lit(h).alias("horizon_hours"), *[_limited(F.col(_forecast(m, h)), low, high).cast(kind).alias(c)
                                                        for m, (c, kind, low, high) in MEASURES.items()]) for h in HORIZONS]
    rows = model.transform(latest).select("station_id", "hour_start", F.inline(F.array(*each))).join(F.broadcast(bounds), "horizon_hours")
    return rows.withColumns({
        "created_at": instant(as_of), "predicted_for": F.col("hour_start") + F.make_dt_interval(hours=F.col("horizon_hours")),
        "horizon_hours": F.col("horizon_hours").cast("smallint"), "model_name": F.lit(MODEL_NAME), "model_version": F.lit(MODEL_VERSION),
        "pred_temp_lower": (F.col("pred_temp_c") + F.col("lower")).cast("decimal(7,3)"),
        "pred_temp_upper": (F.col("pred_temp_c") + F.col("upper")).cast("decimal(7,3)")}).select(*COLUMNS)
