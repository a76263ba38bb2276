"""Row positions and chunks for ordered per-series windows.

Row-count windows (the previous 20 readings, the previous non-null value)
need a series in order.  Partitioning a window by the series key alone sends
a whole series to one task, and one station may hold a large share of all
rows.  Instead each row gets its exact position in its series from counts per
(series, time unit), and series are cut into chunks of ``chunk_rows``
positions.  A window over (series, chunk) sees every row it needs once the
last ``halo`` rows of each chunk are copied into the next one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

DAY_MICROS = 86_400 * 1_000_000
DEFAULT_CHUNK_ROWS = 500_000


def with_position(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    time_col: str,
    unit_micros: int = DAY_MICROS,
) -> DataFrame:
    """Add ``_pos``, the 0-based position of each row in its series by ``order``.

    ``order`` must start with ``time_col``, an instant or a whole number that
    counts up.  Counting per (series, unit) is a partial aggregate; the running total runs over one row per unit, and the
    final numbering windows over (series, unit), so no task holds a series.
    """
    place = F.col(time_col)
    if isinstance(df.schema[time_col].dataType, TimestampType):
        place = F.unix_micros(place)
    unit = F.floor(place / F.lit(unit_micros)).cast("long")
    d = df.withColumn("_unit", unit)
    counts = d.groupBy(key, "_unit").agg(F.count(F.lit(1)).alias("_cnt"))
    earlier = Window.partitionBy(key).orderBy("_unit").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(key, "_unit", F.coalesce(F.sum("_cnt").over(earlier), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(key, "_unit").orderBy(*order)
    return (
        d.join(offsets, [key, "_unit"])
        .withColumn("_pos", F.col("_offset") + F.row_number().over(within) - F.lit(1))
        .drop("_unit", "_offset")
    )


def with_chunks(df: DataFrame, chunk_rows: int, halo: int) -> DataFrame:
    """Add ``_chunk`` and ``_halo``; rows near a chunk's end also join the next chunk.

    Copies carry ``_halo = true``: they give context to the next chunk's
    first rows and are filtered out of its results.
    """
    if not 0 <= halo <= chunk_rows:
        raise ValueError("halo must be between 0 and chunk_rows")
    chunk = F.floor(F.col("_pos") / F.lit(chunk_rows)).cast("long")
    own = F.struct(chunk.alias("_chunk"), F.lit(False).alias("_halo"))
    nxt = F.struct((chunk + 1).alias("_chunk"), F.lit(True).alias("_halo"))
    tail = (F.col("_pos") % F.lit(chunk_rows)) >= F.lit(chunk_rows - halo)
    places = F.when(tail & F.lit(halo > 0), F.array(own, nxt)).otherwise(F.array(own))
    return df.select("*", F.inline(places))


def chunk_window(key: str) -> Window:
    return Window.partitionBy(key, "_chunk").orderBy("_pos")


def ordered_series(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    time_col: str,
    halo: int,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    unit_micros: int = DAY_MICROS,
) -> DataFrame:
    """Positions plus chunks: window with ``chunk_window(key)``, then drop ``_halo`` rows."""
    return with_chunks(with_position(df, key, order, time_col, unit_micros), chunk_rows, halo)


def own_rows(df: DataFrame) -> Column:
    return ~F.col("_halo")
