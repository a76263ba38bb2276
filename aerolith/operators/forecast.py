"""Multi-horizon temperature forecasts: training, scoring, importance and serving features.

One boosted-tree model per horizon is trained on the pooled training rows
of all stations.  Serving builds the same features over each station's
recent hours, so training and serving share one feature builder.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolith.functions.stats import safe_corr
from aerolith.functions.timefns import DEFAULT_TZ, instant
from aerolith.operators.boosting import boosted_trees
from aerolith.operators.features import FEATURES, HORIZONS, evenly_dealt, feature_frame
from aerolith.operators.hourly import fill_and_interpolate, resample_hourly

MODEL_NAME = "gbt_temperature"
LINEAR_MODEL_NAME = "linear_temperature"
MODEL_VERSION = "1.0"
TREES, DEPTH, STEP, SAMPLING, SEED = 300, 6, 0.05, 0.8, 42


def linear_pipeline(horizon: int, features=FEATURES, penalty: float = 1e-3) -> Pipeline:
    """A ridge regression for one horizon; features missing at serving time take their training mean."""
    filled = [f"{f}_filled" for f in features]
    return Pipeline(stages=[
        Imputer(inputCols=list(features), outputCols=filled), VectorAssembler(inputCols=filled, outputCol="features"),
        LinearRegression(featuresCol="features", labelCol=f"target_temp_{horizon}h", regParam=penalty)])


def train_models(train: DataFrame, horizons=HORIZONS, features=FEATURES, trees: int = TREES, depth: int = DEPTH, step: float = STEP,
                 sampling: float = SAMPLING, seed: int = SEED) -> dict[int, PipelineModel]:
    """One boosted-tree model per horizon, all fitted together on every training row.

    The models carry the ordered feature list, so a saved model knows which columns it scores.
    """
    fitted = boosted_trees(train, features, [f"target_temp_{h}h" for h in horizons], trees, depth, step, sampling, seed)
    return {h: PipelineModel([m]) for h, m in zip(horizons, fitted)}


def train_linear_models(train: DataFrame, horizons=HORIZONS) -> dict[int, PipelineModel]:
    """One ridge regression per horizon, fitted side by side on the same cached training rows."""
    rows = evenly_dealt(train).select(*FEATURES, *[f"target_temp_{h}h" for h in horizons]).persist()
    try:
        rows.count()
        with ThreadPoolExecutor(max_workers=len(horizons)) as pool:
            futures = {h: pool.submit(linear_pipeline(h).fit, rows) for h in horizons}
            return {h: f.result() for h, f in futures.items()}
    finally:
        rows.unpersist()


def save_models(models: dict[int, PipelineModel], path: str) -> None:
    for h, m in models.items():
        m.save(f"{path.rstrip('/')}/h{h}")


def load_models(path: str, horizons=HORIZONS) -> dict[int, PipelineModel]:
    return {h: PipelineModel.load(f"{path.rstrip('/')}/h{h}") for h in horizons}


def score(models: dict[int, PipelineModel], rows: DataFrame, keys=("station_id", "hour_start")) -> DataFrame:
    """Predictions of every model for every row, in long format with the actual when known."""
    out = None
    for h, m in models.items():
        target = f"target_temp_{h}h"
        actual = F.col(target) if target in rows.columns else F.lit(None).cast("double")
        s = m.transform(rows).select(
            *keys, F.lit(h).alias("horizon_hours"), F.col("prediction").alias("prediction"), actual.alias("actual"))
        out = s if out is None else out.unionByName(s)
    return out.withColumn("error", F.col("prediction") - F.col("actual"))


def persistence_scores(rows: DataFrame, horizons=HORIZONS) -> DataFrame:
    """Rows scored like ``score`` by the forecast that the temperature stays as it is."""
    items = [F.struct(F.lit(h).alias("horizon_hours"), F.col("temp_c").alias("prediction"),
                      F.col(f"target_temp_{h}h").alias("actual")) for h in horizons]
    return rows.select("station_id", "hour_start", F.inline(F.array(*items))).withColumn(
        "error", F.col("prediction") - F.col("actual"))


def feature_importance(spark: SparkSession, model: PipelineModel, k: int = 15) -> DataFrame:
    """Top ``k`` features by total gain, normalised to sum 1; ties by name."""
    names, values = model.stages[-1].getInputCols(), model.stages[-1].gains()
    total = sum(values) or 1.0
    rows = [(n, v / total) for n, v in zip(names, values)]
    df = spark.createDataFrame(rows, "feature string, importance double")
    w = Window.orderBy(F.col("importance").desc(), F.col("feature").asc())
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        F.col("rank").cast("int"), "feature", "importance")


def rank_features(train: DataFrame, target: str = "target_temp_1h", k: int = 20, features=FEATURES) -> DataFrame:
    """Features by absolute Pearson r with the target over training rows; top ``k``."""
    items = [F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("x")) for f in features]
    # One narrow aggregate per feature: Spark compiles it, which it does not for a single one over all features.
    each = train.select(F.col(target).alias("y"), F.inline(F.array(*items)))
    long = each.groupBy("feature").agg(safe_corr("x", "y").alias("r")).where(F.col("r").isNotNull())
    w = Window.orderBy(F.abs(F.col("r")).desc(), F.col("feature").asc())
    return long.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        F.col("rank").cast("int"), "feature", "r", F.abs("r").alias("abs_r"))


def latest_features(obs: DataFrame, as_of, hours: int = 55, min_rows: int = 49, tz: str = DEFAULT_TZ) -> DataFrame:
    """The newest feature row per station from its recent hourly series, NULLs filled by window medians.

    Readings from ``as_of - hours`` on (no upper bound) are resampled; a
    station needs ``min_rows`` hours, else it gets no row.
    """
    since = instant(as_of) - F.expr(f"INTERVAL {int(hours)} HOURS")
    hourly = resample_hourly(obs.where(F.col("measured_at") >= since))
    counted = hourly.withColumn("_rows", F.count(F.lit(1)).over(Window.partitionBy("station_id")))
    feat = feature_frame(fill_and_interpolate(counted.where(F.col("_rows") >= min_rows).drop("_rows")), tz,
                         with_targets=False)
    medians = feat.groupBy("station_id").agg(
        *[F.percentile(F.col(f), F.lit(0.5)).alias(f"_m_{f}") for f in FEATURES])
    newest = feat.groupBy("station_id").agg(
        F.max_by(F.struct(*FEATURES), F.col("hour_start")).alias("_r"), F.max("hour_start").alias("hour_start"))
    return newest.join(medians, "station_id").select(
        "station_id", "hour_start",
        *[F.coalesce(F.col(f"_r.{f}"), F.col(f"_m_{f}")).alias(f) for f in FEATURES])


def forecast_rows(models: dict[int, PipelineModel], latest: DataFrame, as_of,
                  model_version: str = MODEL_VERSION) -> DataFrame:
    """Four forecast rows per station: target = newest hour label + horizon, value at 3 dp."""
    scored = score(models, latest)
    names = {h: LINEAR_MODEL_NAME if isinstance(m.stages[-1], LinearRegressionModel) else MODEL_NAME for h, m in models.items()}
    model_name = F.create_map(*[F.lit(x) for item in names.items() for x in item])[F.col("horizon_hours")]
    return scored.select(
        "station_id",
        instant(as_of).alias("created_at"),
        (F.col("hour_start") + F.make_dt_interval(hours=F.col("horizon_hours"))).alias("predicted_for"),
        F.col("horizon_hours").cast("smallint"),
        model_name.alias("model_name"),
        F.lit(model_version).alias("model_version"),
        F.round(F.col("prediction"), 3).cast("decimal(7,3)").alias("pred_temp_c"),
    )
