"""Forecast model jobs: train, evaluate, explain and serve one model per horizon.

Trained models are saved under the shared work folder.  Within a process, the
evaluation, importance and serving jobs of one table share a training run.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.functions.timefns import instant
from aerolith.operators import accuracy, features, forecast, measures
from aerolith.operators.evaluation import error_metrics
from aerolith.operators.hourly import fill_and_interpolate, resample_hourly
from aerolith.session import new_run_dir, stored_once, use_utc
from aerolith.sources.tables import add_rows, read_stored, read_table

AS_OF = "2026-01-01 00:00:00"
TRAIN_SHARE = 0.8


def split_features(spark: SparkSession, tables: str) -> DataFrame:
    """Complete feature rows labelled train or test, stored once in the shared folder.

    Every fit and score reads them again, and then scans only the columns it needs.
    """
    use_utc(spark)
    obs = read_table(spark, tables, "observations")
    return stored_once(features.chronological_split(features.build_features(obs), TRAIN_SHARE), "features")


#: Folders of the models trained in this process, by session, table content, parameters and horizon.
_TRAINED: dict[tuple, str] = {}


def trained_models(spark: SparkSession, tables: str, horizons=features.HORIZONS, rows: DataFrame | None = None, **params):
    """Models of the given horizons for this table, and the folder of each; ``rows`` are its labelled feature rows if they are stored already.

    A model is trained once per process and table content.  Every training run saves into a new folder, whose name is
    used only once the models are complete, so runs side by side cannot mix.
    """
    obs = read_table(spark, tables, "observations")
    content = tuple(obs.agg(F.count("*"), F.max("seq"), F.max("ingested_at")).first())
    key = (spark.sparkContext.applicationId, tables, content, repr(sorted(params.items())))
    missing = [h for h in horizons if (*key, h) not in _TRAINED]
    if missing:
        rows = split_features(spark, tables) if rows is None else rows
        train = rows.where(F.col("split") == "train")
        path = new_run_dir(spark, "models")
        forecast.save_models(forecast.train_models(train, missing, **params), path)
        _TRAINED.update({(*key, h): path for h in missing})
    paths = {h: _TRAINED[(*key, h)] for h in horizons}
    return {h: forecast.load_models(p, [h])[h] for h, p in paths.items()}, paths


def train_forecast_models(spark: SparkSession, tables: str, **params) -> DataFrame:
    """Train and save one model per horizon; one row per model with its size and location."""
    models, paths = trained_models(spark, tables, **params)
    rows = [(h, f"{paths[h]}/h{h}", m.stages[-1].n_trees, m.stages[-1].n_nodes, forecast.MODEL_NAME,
             forecast.MODEL_VERSION) for h, m in models.items()]
    return spark.createDataFrame(rows, "horizon_hours int, model_path string, trees int, nodes int, "
                                       "model_name string, model_version string")


def score_holdout(spark: SparkSession, tables: str, **params) -> DataFrame:
    """Prediction and actual for every test row and horizon."""
    rows = split_features(spark, tables)
    models, _ = trained_models(spark, tables, rows=rows, **params)
    return forecast.score(models, rows.where(F.col("split") == "test"))


def evaluate_forecast_models(spark: SparkSession, tables: str, **params) -> DataFrame:
    """Test rows, MAE, RMSE and MAPE per horizon of the trained models."""
    m = error_metrics(score_holdout(spark, tables, **params))
    return m.select(F.col("horizon_hours").cast("int"), F.col("rows").alias("test_rows"), "mae", "rmse", "mape")


def select_forecast_models(spark: SparkSession, tables: str, models_path: str | None = None, **params) -> DataFrame:
    """Compare boosted trees, a linear model and persistence on the test rows, and mark the best trained model per horizon.

    The chosen models are saved for ``run_forecast_cycle`` in ``models_path``, by default a new folder under the work folder.
    """
    rows = split_features(spark, tables)
    test = rows.where(F.col("split") == "test")
    trained = {"boosted_trees": trained_models(spark, tables, rows=rows, **params)[0],
               "linear": forecast.train_linear_models(rows.where(F.col("split") == "train"))}
    scored = forecast.persistence_scores(test).withColumn("model", F.lit("persistence"))
    for name, models in trained.items():
        scored = scored.unionByName(forecast.score(models, test).withColumn("model", F.lit(name)))
    metrics = error_metrics(scored, ["horizon_hours", "model"]).collect()  # one row per horizon and candidate
    best = {h: min((m.mae, m.model) for m in metrics if m.horizon_hours == h and m.model in trained)[1]
            for h in {m.horizon_hours for m in metrics}}
    if best:
        forecast.save_models({h: trained[name][h] for h, name in best.items()}, models_path or new_run_dir(spark, "chosen-models"))
    return spark.createDataFrame(
        [(m.horizon_hours, m.model, m.rows, m.mae, m.rmse, m.mape, best[m.horizon_hours] == m.model) for m in metrics],
        "horizon_hours int, model string, test_rows bigint, mae double, rmse double, mape double, chosen boolean")


def feature_importance(spark: SparkSession, tables: str, **params) -> DataFrame:
    """Top 15 features of the 1-hour model by gain."""
    models, _ = trained_models(spark, tables, [1], **params)
    return forecast.feature_importance(spark, models[1], 15)


def rank_features(spark: SparkSession, tables: str) -> DataFrame:
    """Features ranked by absolute correlation with the 1-hour target on training rows."""
    train = split_features(spark, tables).where(F.col("split") == "train")
    return forecast.rank_features(train, "target_temp_1h", 20)


def latest_features(spark: SparkSession, tables: str, as_of=AS_OF) -> DataFrame:
    """Newest feature row per station from its last 55 hours."""
    use_utc(spark)
    return forecast.latest_features(read_table(spark, tables, "observations"), as_of)


def cycle_forecasts(spark: SparkSession, obs: DataFrame, preds: DataFrame, models, as_of) -> DataFrame:
    """Forecast rows of one cycle; stations already forecast at ``as_of`` are skipped."""
    done = preds.where(F.col("created_at") == F.lit(str(as_of)).cast("timestamp")).select("station_id").distinct()
    latest = forecast.latest_features(obs, as_of).join(done, "station_id", "left_anti")
    return forecast.forecast_rows(models, latest, as_of)


def forecast_cycle(spark: SparkSession, tables: str, as_of=AS_OF, **params) -> DataFrame:
    """The forecasts one cycle at ``as_of`` appends for all stations."""
    models, _ = trained_models(spark, tables, **params)
    obs = read_table(spark, tables, "observations")
    return cycle_forecasts(spark, obs, read_table(spark, tables, "predictions"), models, as_of)


def numbered_forecasts(rows: DataFrame, preds: DataFrame) -> DataFrame:
    """Forecast rows in the layout of the predictions table, numbered above its ids."""
    top = preds.agg(F.max("prediction_id")).first()[0] or 0
    numbered = rows.withColumn("prediction_id", F.lit(top + 1) + F.monotonically_increasing_id())
    return numbered.select(*[(F.col(c) if c in numbered.columns else F.lit(None)).cast(preds.schema[c].dataType).alias(c)
                             for c in accuracy.PREDICTION_COLUMNS])


def forecast_cycle_backfilled(spark: SparkSession, tables: str, as_of=AS_OF, **params) -> DataFrame:
    """The predictions after one cycle at ``as_of``: its forecasts appended, then past forecasts given their actuals."""
    preds = read_table(spark, tables, "predictions")
    appended = numbered_forecasts(forecast_cycle(spark, tables, as_of, **params).checkpoint(), preds)
    return accuracy.backfill_actuals(preds.unionByName(appended), read_table(spark, tables, "observations"), as_of)


def run_forecast_cycle(spark: SparkSession, observations_path: str, predictions_path: str, models_path: str,
                       snapshot_path: str, as_of) -> dict[str, int]:
    """One cycle: load models, append forecasts, then backfill actuals into a new snapshot."""
    use_utc(spark)
    models = forecast.load_models(models_path)
    obs = read_stored(spark, observations_path)
    preds = read_stored(spark, predictions_path)
    rows = cycle_forecasts(spark, obs, preds, models, as_of).checkpoint()
    n = rows.count()
    if n:
        add_rows(numbered_forecasts(rows, preds), predictions_path)
    updated = accuracy.backfill_actuals(read_stored(spark, predictions_path), obs, as_of)
    updated.write.mode("errorifexists").parquet(snapshot_path)
    return {"forecasts": n}


def train_measures(spark: SparkSession, obs: DataFrame, models_path: str) -> None:
    """Train the models of all measures on the readings of all stations, and save them with their bounds."""
    filled = fill_and_interpolate(resample_hourly(obs))
    rows = stored_once(measures.labelled_rows(filled), "labelled-rows")
    model = measures.train(rows.where(F.col("split") == "train"))
    model.save(f"{models_path}/model")
    measures.temperature_bounds(model, rows.where(F.col("split") == "test")).coalesce(1).write.parquet(f"{models_path}/bounds")


def measure_forecasts(obs: DataFrame, preds: DataFrame, models_path: str, as_of) -> DataFrame:
    """Forecasts of all measures at ``as_of``; stations already forecast then are skipped."""
    done = preds.where(F.col("created_at") == instant(as_of)).select("station_id").distinct()
    latest = forecast.latest_features(obs, as_of).join(done, "station_id", "left_anti")
    return measures.forecast(PipelineModel.load(f"{models_path}/model"), obs.sparkSession.read.parquet(f"{models_path}/bounds"), latest, as_of)


def forecast_all_measures(spark: SparkSession, tables: str, as_of="2025-12-30 00:00:00") -> DataFrame:
    """Temperature with bounds, pressure, humidity and wind of every station, forecast from what was measured by ``as_of``."""
    use_utc(spark)
    path = new_run_dir(spark, "measure-models")
    obs = read_table(spark, tables, "observations").where(F.col("measured_at") <= instant(as_of))
    train_measures(spark, obs, path)
    return measure_forecasts(obs, read_table(spark, tables, "predictions"), path, as_of)


def run_measure_forecasts(spark: SparkSession, observations_path: str, predictions_path: str, models_path: str, as_of) -> int:
    """Append the forecasts of saved models to the predictions; repeatable.  Returns how many were appended."""
    use_utc(spark)
    obs = read_stored(spark, observations_path).where(F.col("measured_at") <= instant(as_of))
    preds = read_stored(spark, predictions_path)
    rows = stored_once(measure_forecasts(obs, preds, models_path, as_of), "measure-forecasts")
    n = rows.count()
    if n:
        add_rows(numbered_forecasts(rows, preds), predictions_path)
    return n


def holdout_residual_distribution(spark: SparkSession, tables: str, **params) -> DataFrame:
    """Error histogram (50 bins per horizon) of the trained models on the test rows."""
    from aerolith.operators.evaluation import residual_distribution

    return residual_distribution(stored_once(score_holdout(spark, tables, **params), "scored"))


def holdout_bias_by_decile(spark: SparkSession, tables: str, **params) -> DataFrame:
    """Mean actual and error of the trained models by decile of the actual, on the test rows."""
    from aerolith.operators.evaluation import bias_by_decile

    return bias_by_decile(stored_once(score_holdout(spark, tables, **params), "scored"))


def holdout_residual_autocorrelation(spark: SparkSession, tables: str, **params) -> DataFrame:
    """Autocorrelation of the trained models' errors on the test rows, with the white-noise band."""
    from aerolith.operators.evaluation import residual_autocorrelation

    return residual_autocorrelation(score_holdout(spark, tables, **params))


def holdout_error_by_calendar(spark: SparkSession, tables: str, **params) -> DataFrame:
    """MAE of the trained models per horizon by local hour and month of issue."""
    from aerolith.operators.evaluation import error_by_calendar

    return error_by_calendar(score_holdout(spark, tables, **params))
