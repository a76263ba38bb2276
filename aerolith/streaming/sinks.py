"""Idempotent micro-batch sinks.

A batch writes into a folder named after its id and replaces it, so a
retried batch rewrites its own output.  Keyed results written in update
mode form a log of versions; readers keep the latest version of each key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolith.sources.tables import path_exists

BATCH_COLUMN = "ingest_batch"


def write_batch(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet") -> None:
    df.write.mode("overwrite").format(fmt).save(f"{path}/{BATCH_COLUMN}={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: T.StructType, before: int | None = None,
                 fmt: str = "parquet") -> DataFrame | None:
    """Rows written by earlier batches (all, or those before ``before``); None if none yet."""
    if not path_exists(spark, path):
        return None
    full = T.StructType(schema.fields + [T.StructField(BATCH_COLUMN, T.LongType())])
    df = spark.read.schema(full).format(fmt).load(path)
    if before is not None:
        df = df.where(F.col(BATCH_COLUMN) < before)
    return df


def written_rows(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """All rows a stream has written, without their batch; empty if it has written no batch."""
    df = read_batches(spark, path, schema, fmt=fmt)
    return spark.createDataFrame([], schema) if df is None else df.drop(BATCH_COLUMN)


class Snapshots:
    """A table that every micro-batch replaces, kept as one snapshot per batch.

    A batch reads what its predecessor wrote, so a repeated batch starts from the same rows.  Snapshots that this run wrote
    and no batch can need again are deleted.
    """

    def __init__(self, path: str, schema: T.StructType):
        self.path, self.schema, self.own = path, schema, []

    def read(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """What a batch wrote; before the first one there are no rows."""
        path = f"{self.path}/{BATCH_COLUMN}={batch_id}"
        return spark.read.schema(self.schema).parquet(path) if batch_id >= 0 else spark.createDataFrame([], self.schema)

    def write(self, df: DataFrame, batch_id: int) -> None:
        write_batch(df.select(*self.schema.names), self.path, batch_id)
        self.own.append(batch_id)
        if len(self.own) > 2:
            old = df.sparkSession._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{BATCH_COLUMN}={self.own.pop(0)}")
            old.getFileSystem(df.sparkSession._jsc.hadoopConfiguration()).delete(old, True)


def latest_versions(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The newest version of each key in an update log."""
    cols = [c for c in log.columns if c != BATCH_COLUMN]
    newest = F.max_by(F.struct(*[c for c in cols if c not in keys]), F.col(BATCH_COLUMN))
    return log.groupBy(*keys).agg(newest.alias("_v")).select(*keys, "_v.*")


def pinned_value(spark: SparkSession, checkpoint: str, name: str, compute) -> int:
    """A number fixed at a query's first start and kept beside its checkpoint.

    Restarts read it back, so ids and sequence numbers derived from it stay
    the same however often the query restarts.
    """
    path = f"{checkpoint.rstrip('/')}/_{name}"
    if path_exists(spark, path):
        return int(spark.read.parquet(path).first()[0])
    value = int(compute())
    spark.createDataFrame([(value,)], "value long").coalesce(1).write.parquet(path)
    return value


def first_batch_number(spark: SparkSession, checkpoint: str, target: str, schema: T.StructType) -> int:
    """What to add to a query's batch ids, so that a query with a new checkpoint replaces nothing that another one wrote."""
    def free() -> int:
        written = read_batches(spark, target, schema)
        top = None if written is None else written.agg(F.max(BATCH_COLUMN)).first()[0]
        return 0 if top is None else top + 1

    return pinned_value(spark, checkpoint, "first_batch", free)
