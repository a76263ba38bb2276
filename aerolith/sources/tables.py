"""Readers for the stored tables.

Every table is one Parquet dataset ``<base>/<name>.parquet``.  Readers return
lazy DataFrames, so Catalyst pushes filters and column pruning into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

TABLES = (
    "observations",
    "weather_messages",
    "archive_docs",
    "stations",
    "weather_codes",
    "alerts",
    "predictions",
)

#: Tables that jobs and streams add rows to.
APPENDED = ("observations", "alerts", "predictions")

OBSERVATION_COLUMNS = (
    "seq", "station_id", "measured_at", "ingested_at", "temp_k", "temp_c", "feels_like_k", "feels_like_c",
    "temp_min_k", "temp_max_k", "pressure_hpa", "humidity_pct", "visibility_m", "wind_speed_ms", "wind_deg",
    "wind_gust_ms", "clouds_pct", "rain_1h_mm", "snow_1h_mm", "weather_id", "weather_main", "weather_description",
    "weather_icon", "sunrise_at", "sunset_at", "lat", "lon", "raw_payload",
)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jvm_path)


def added_path(table: str, by: str) -> str:
    """Where rows added to a table lie: a dataset beside it, whether the table is one file or many.

    ``by`` is ``live`` for streams, which write one folder per micro-batch, and ``jobs`` for batch jobs.  Inside the table, such
    folders would hide its other files from Spark's partition discovery.
    """
    return f"{table.rstrip('/').removesuffix('.parquet')}_{by}.parquet"


def add_rows(rows: DataFrame, table: str) -> None:
    """Append a batch job's rows to a table; every reader of the table sees them."""
    rows.write.mode("append").parquet(added_path(table, "jobs"))


def _added(stored: DataFrame, path: str) -> DataFrame | None:
    spark = stored.sparkSession
    return spark.read.schema(stored.schema).parquet(path).select(*stored.columns) if path_exists(spark, path) else None


def read_stored(spark: SparkSession, path: str, streamed: bool = True) -> DataFrame:
    """All rows of a table: those of its own files, added by jobs and, unless ``streamed`` is false, by streams."""
    stored = spark.read.parquet(path)
    whole = stored
    for by in ("jobs", "live") if streamed else ("jobs",):
        added = _added(stored, added_path(path, by))
        whole = whole if added is None else whole.unionByName(added)
    return whole


def read_alerts(spark: SparkSession, path: str) -> DataFrame:
    """All rows of an alerts table.

    A scan and a stream that run at the same time can both add an alert before either sees the other's; the scan's row is then left out.
    """
    stored = spark.read.parquet(path)
    scanned, streamed = (_added(stored, added_path(path, by)) for by in ("jobs", "live"))
    if scanned is not None and streamed is not None:
        key = ["station_id", "alert_type", "measured_at"]
        scanned = scanned.join(streamed.select(*key), key, "left_anti").select(*stored.columns)
    for added in (scanned, streamed):
        stored = stored if added is None else stored.unionByName(added)
    return stored


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    path = table_path(base, name)
    if name == "alerts":
        return read_alerts(spark, path)
    return read_stored(spark, path) if name in APPENDED else spark.read.parquet(path)


def stream_files(spark: SparkSession, path: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    """A Parquet table as a stream from its first file on, whether it is one file or a folder of files."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(jvm_path).isDirectory():
        return reader.option("pathGlobFilter", "*.parquet").parquet(path)
    folder, _, name = path.rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(folder)


def stream_table(spark: SparkSession, path: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    """All rows of a table as a stream: its files and those of rows added to it, also if their folders come later."""
    folder, _, name = path.rstrip("/").rpartition("/")
    added = [added_path(path, by).rpartition("/")[2] for by in ("jobs", "live")]
    # Looked up file by file, for only the streamed rows lie in folders named like partitions.
    reader = spark.readStream.schema(schema).option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", True)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{folder}/{{{','.join([name, *added])}}}")


def distinct_observations(obs: DataFrame) -> DataFrame:
    """Stored readings with retried appends collapsed.

    A retried append repeats a whole row under the same ``seq``, so rows equal
    in ``seq`` are copies.  The dedup key also names station and time, which
    copies share: filters on them are then pushed below the dedup into the
    scan.  The partial aggregate collapses copies before the shuffle, so a
    large group of copies never reaches one task whole.

    Aggregates that only take maxima, minima or the value at the latest
    (time, seq) give the same result with or without copies and skip this
    step and its shuffle.
    """
    return obs.dropDuplicates(["station_id", "measured_at", "seq"])


def observations(spark: SparkSession, base: str) -> DataFrame:
    """Deduplicated observations."""
    return distinct_observations(read_table(spark, base, "observations"))


def null_flags(obs: DataFrame) -> DataFrame:
    """Readings with each value but the dedup key reduced to 1 or NULL.

    While copies are collapsed, one number per reading says which values it has, so that tasks hold little.
    """
    keys = ["station_id", "measured_at", "seq"]
    bits = {c: F.lit(1 << i).cast("long") for i, c in enumerate(c for c in obs.columns if c not in keys)}
    present = sum((F.when(F.col(c).isNotNull(), bit).otherwise(F.lit(0)) for c, bit in bits.items()), F.lit(0).cast("long"))
    distinct = distinct_observations(obs.select(*keys, present.alias("_present")))
    return distinct.select(*[F.when(F.col("_present").bitwiseAND(bits[c]) != 0, 1).alias(c) if c in bits else F.col(c) for c in obs.columns])


def distinct_messages(messages: DataFrame) -> DataFrame:
    """Landed messages with sink-restart copies collapsed (same partition and offset)."""
    return messages.dropDuplicates(["kafka_partition", "msg_offset"])
