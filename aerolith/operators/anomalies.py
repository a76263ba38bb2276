"""The four alert rules: temperature outlier, pressure jump, high wind, low visibility.

Rules are column expressions over per-reading context (window statistics of
earlier temperatures, the previous pressure), so the batch scan and the
stream share them.  Within a station, readings are ordered by
``(measured_at, seq)`` in batch and by arrival, ``seq`` alone, in the stream.

Temperature statistics are exact: with n earlier values, their sum S and sum
of squares Q in thousandths of a degree, ``|x - mean| > k sd`` is
``(n - 1)(n x - S)^2 > k^2 n (n Q - S^2)`` and ``sd > 0`` is ``n Q > S^2``.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolith.functions.series import DEFAULT_CHUNK_ROWS, chunk_window, ordered_series
from aerolith.functions.timefns import reading_order

ALERT_COLUMNS = (
    "station_id",
    "seq",
    "measured_at",
    "alert_type",
    "severity",
    "trigger_value",
    "threshold_value",
    "direction",
    "message",
)

ALERT_VALUE = "decimal(10,3)"

#: Order of a station's readings: by time, or as they arrived (in units of so many numbers).
BY_TIME = {"order": ["measured_at", "seq"], "time_col": "measured_at"}
BY_ARRIVAL = {"order": ["seq"], "time_col": "seq", "unit_micros": 1 << 32}


def _dec(col: Column) -> Column:
    return col.cast("decimal(38,0)")


def temperature_rule(
    x: Column, n: Column, s: Column, q: Column, sigma: float = 2.0, min_n: int = 3
) -> tuple[Column, Column, Column, Column]:
    """(fires, threshold, direction, message) for a temperature reading.

    ``x`` is the reading and ``s``, ``q`` the sum and sum of squares of the
    ``n`` earlier values, all in thousandths of a degree.
    """
    k2 = Decimal(str(sigma)) ** 2
    dx, dn, ds, dq = _dec(x), _dec(n), _dec(s), _dec(q)
    spread = dn * dq - ds * ds
    dev = dn * dx - ds
    fires = (
        x.isNotNull()
        & (n >= F.lit(min_n))
        & (spread > 0)
        & (_dec(dn - 1) * dev * dev > F.lit(k2) * dn * spread)
    )
    mean = s.cast("double") / n / F.lit(1000.0)
    sd = F.sqrt(spread.cast("double") / (n.cast("double") * (n - 1).cast("double"))) / F.lit(1000.0)
    threshold = F.round(mean + F.lit(float(sigma)) * sd, 3).cast(ALERT_VALUE)
    direction = F.when(dev > 0, F.lit("up")).when(dev < 0, F.lit("down"))
    message = F.format_string(
        "Temperature %.1f C is %.1f sd %s the mean %.1f C of the previous %d readings",
        x.cast("double") / F.lit(1000.0),
        F.abs(x.cast("double") / F.lit(1000.0) - mean) / sd,
        F.when(dev > 0, F.lit("above")).otherwise(F.lit("below")),
        mean,
        n,
    )
    return fires, threshold, direction, message


def pressure_rule(p: Column, prev: Column, delta: float = 5.0) -> tuple[Column, Column, Column, Column]:
    """(fires, change, direction, message): the change from the previous reading, at 2 dp."""
    d = (p.cast("decimal(7,2)") - prev.cast("decimal(7,2)")).cast("decimal(8,2)")
    fires = p.isNotNull() & prev.isNotNull() & (F.abs(d) > F.lit(Decimal(str(delta))))
    direction = F.when(d > 0, F.lit("up")).when(d < 0, F.lit("down"))
    message = F.format_string(
        "Pressure %s by %.2f hPa to %.2f hPa since the previous reading",
        F.when(d > 0, F.lit("rose")).otherwise(F.lit("fell")),
        F.abs(d).cast("double"),
        p.cast("double"),
    )
    return fires, F.abs(d), direction, message


def alert_rows(df: DataFrame, alert_type: str, severity: Column, trigger: Column, threshold: Column,
            direction: Column, message: Column, order_col: str) -> DataFrame:
    return df.select(
        "station_id",
        F.col(order_col).alias(order_col),
        "measured_at",
        F.lit(alert_type).alias("alert_type"),
        severity.alias("severity"),
        trigger.cast(ALERT_VALUE).alias("trigger_value"),
        threshold.cast(ALERT_VALUE).alias("threshold_value"),
        direction.cast("string").alias("direction"),
        message.alias("message"),
    )


def wind_alerts(readings: DataFrame, warn: float = 15.0, critical: float = 25.0, order_col: str = "seq") -> DataFrame:
    """HIGH_WIND when speed > warn; CRITICAL above ``critical``."""
    v = F.col("wind_speed_ms")
    hits = readings.where(v > F.lit(Decimal(str(warn))))
    sev = F.when(v > F.lit(Decimal(str(critical))), F.lit("CRITICAL")).otherwise(F.lit("WARNING"))
    msg = F.format_string("Wind %.1f m/s above %.1f m/s", v.cast("double"), F.lit(float(warn)))
    return alert_rows(hits, "HIGH_WIND", sev, v, F.lit(Decimal(str(warn))), F.lit(None), msg, order_col)


def visibility_alerts(readings: DataFrame, warn: int = 1000, critical: int = 200, order_col: str = "seq") -> DataFrame:
    """LOW_VISIBILITY when visibility < warn metres; CRITICAL below ``critical``."""
    v = F.col("visibility_m")
    hits = readings.where(v < F.lit(warn))
    sev = F.when(v < F.lit(critical), F.lit("CRITICAL")).otherwise(F.lit("WARNING"))
    msg = F.format_string("Visibility %d m below %d m", v, F.lit(warn))
    return alert_rows(hits, "LOW_VISIBILITY", sev, v, F.lit(warn), F.lit(None), msg, order_col)


def temperature_context(
    readings: DataFrame, size: int = 20, chunk_rows: int = DEFAULT_CHUNK_ROWS, place: dict = BY_TIME
) -> DataFrame:
    """Non-null temperatures with n, sum and sum of squares of the previous ``size``.

    NULL readings are dropped first, so the frame counts non-null values only.
    """
    t = readings.where(F.col("temp_c").isNotNull()).select(
        "station_id", "seq", "measured_at", (F.col("temp_c") * F.lit(1000)).cast("long").alias("_x")
    )
    t = ordered_series(t, "station_id", halo=size, chunk_rows=chunk_rows, **place)
    w = chunk_window("station_id").rowsBetween(-size, -1)
    return t.select(
        "station_id", "seq", "measured_at", "_x", "_halo",
        F.count("_x").over(w).alias("_n"),
        F.sum("_x").over(w).alias("_s"),
        F.sum(F.col("_x") * F.col("_x")).over(w).alias("_q"),
    ).where(~F.col("_halo"))


def pressure_context(readings: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS, place: dict = BY_TIME) -> DataFrame:
    """Non-null pressures with the previous non-null pressure of the station, of any age."""
    p = readings.where(F.col("pressure_hpa").isNotNull()).select("station_id", "seq", "measured_at", "pressure_hpa")
    p = ordered_series(p, "station_id", halo=1, chunk_rows=chunk_rows, **place)
    return p.select(
        "station_id", "seq", "measured_at", "pressure_hpa", "_halo",
        F.lag("pressure_hpa", 1).over(chunk_window("station_id")).alias("_prev_p"),
    ).where(~F.col("_halo"))


def temperature_alerts(readings: DataFrame, size: int = 20, sigma: float = 2.0, min_n: int = 3,
                       chunk_rows: int = DEFAULT_CHUNK_ROWS, place: dict = BY_TIME) -> DataFrame:
    """TEMP_ANOMALY (WARNING) where a reading is over ``sigma`` sd from the previous ``size``."""
    ctx = temperature_context(readings, size, chunk_rows, place)
    fires, threshold, direction, message = temperature_rule(
        F.col("_x"), F.col("_n"), F.col("_s"), F.col("_q"), sigma, min_n
    )
    hits = ctx.where(fires)
    return alert_rows(hits, "TEMP_ANOMALY", F.lit("WARNING"), F.col("_x") / F.lit(1000), threshold,
                   direction, message, "seq")


def pressure_alerts(readings: DataFrame, delta: float = 5.0, chunk_rows: int = DEFAULT_CHUNK_ROWS,
                    place: dict = BY_TIME) -> DataFrame:
    """PRESSURE_DROP (WARNING) where pressure moved more than ``delta`` hPa either way."""
    ctx = pressure_context(readings, chunk_rows, place)
    fires, change, direction, message = pressure_rule(F.col("pressure_hpa"), F.col("_prev_p"), delta)
    return alert_rows(ctx.where(fires), "PRESSURE_DROP", F.lit("WARNING"), change, F.lit(Decimal(str(delta))),
                   direction, message, "seq")


def anomaly_alerts(readings: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS, copies: bool = True,
                   place: dict = BY_TIME) -> DataFrame:
    """All four rules over the readings: at most one alert per rule and row.

    With ``copies`` the input may hold stored copies of a row (same seq).
    Each rule then drops NULL inputs and collapses copies on its own narrow
    projection, so only the rows a rule can use are shuffled; the wind and
    visibility rules filter to alerting rows before any shuffle.
    """
    def prepared(value: str, condition=None) -> DataFrame:
        d = readings.select("station_id", "seq", "measured_at", value).where(F.col(value).isNotNull())
        if condition is not None:
            d = d.where(condition)
        return distinct_readings(d) if copies else d

    return (
        temperature_alerts(prepared("temp_c"), chunk_rows=chunk_rows, place=place)
        .unionByName(pressure_alerts(prepared("pressure_hpa"), chunk_rows=chunk_rows, place=place))
        .unionByName(wind_alerts(prepared("wind_speed_ms", F.col("wind_speed_ms") > F.lit(Decimal("15")))))
        .unionByName(visibility_alerts(prepared("visibility_m", F.col("visibility_m") < F.lit(1000))))
    )


#: Numbers of the rules, for alert ids.
ALERT_TYPE_CODE = {"TEMP_ANOMALY": 0, "PRESSURE_DROP": 1, "HIGH_WIND": 2, "LOW_VISIBILITY": 3}


def to_alert_rows(alerts: DataFrame, created_at: Column, id_base: int, streamed: bool = False) -> DataFrame:
    """Alerts in the stored layout, with ids that do not depend on task order.

    An id is made of the reading's ``seq`` and the rule, since each reading fires each rule at most once, and lies above ``id_base``.
    Streamed alerts have odd ids and scanned ones even ids, so the two never meet.
    """
    code = F.create_map(*[x for k, v in ALERT_TYPE_CODE.items() for x in (F.lit(k), F.lit(v))])
    first = id_base + 1 + (id_base + 1 + streamed) % 2
    return alerts.select(
        (F.lit(first) + (F.col("seq") * 4 + code[F.col("alert_type")]) * 2).cast("long").alias("alert_id"),
        "station_id", created_at.cast("timestamp").alias("created_at"), "alert_type", "severity", "message", "measured_at",
        "trigger_value", "threshold_value", F.lit(None).cast("timestamp").alias("resolved_at"))


def distinct_readings(df: DataFrame) -> DataFrame:
    """Copies of a stored row share (station, time, seq); keep one."""
    return df.dropDuplicates(["station_id", "measured_at", "seq"])


def first_alert_per_reading_time(alerts: DataFrame, order_col: str = "seq") -> DataFrame:
    """One alert per (station, type, measured_at): the lowest ``order_col`` wins."""
    best = F.min_by(F.struct(*[c for c in alerts.columns]), F.col(order_col))
    return (
        alerts.groupBy("station_id", "alert_type", "measured_at")
        .agg(best.alias("_a"))
        .select("_a.*")
    )


def new_alerts(candidates: DataFrame, stored: DataFrame) -> DataFrame:
    """Candidates whose (station, type, measured_at) is not stored yet."""
    keys = stored.select("station_id", "alert_type", "measured_at").where(F.col("measured_at").isNotNull())
    return candidates.join(keys, ["station_id", "alert_type", "measured_at"], "left_anti")


#: The measure each rule looks at.
RULE_MEASURES = {"TEMP_ANOMALY": "temp_c", "PRESSURE_DROP": "pressure_hpa", "HIGH_WIND": "wind_speed_ms",
                 "LOW_VISIBILITY": "visibility_m"}


def _episodes(readings: DataFrame, alert_type: str, hit: Column, critical: Column, peak) -> DataFrame:
    """Unbroken runs of ``hit`` among a station's readings of the rule's measure.

    Readings of one run have the same number of calm readings before them.  These are counted within each day and then over
    the days, of which a station has few, so readings are shuffled and sorted once and no task holds a series.
    """
    value = RULE_MEASURES[alert_type]
    day = F.unix_date(F.to_date("measured_at")).cast("long")
    rows = readings.where(F.col(value).isNotNull()).select("station_id", "seq", "measured_at", value, day.alias("_day"))
    rows = rows.repartition("station_id", "_day").dropDuplicates(["station_id", "_day", "measured_at", "seq"])
    upto = Window.partitionBy("station_id", "_day").orderBy("measured_at", "seq").rowsBetween(Window.unboundedPreceding, 0)
    placed = rows.withColumn("_calm", F.sum(F.when(hit, 0).otherwise(1)).over(upto))
    in_days = placed.groupBy("station_id", "_day", F.when(hit, F.col("_calm")).alias("_part")).agg(  # no part: the day's calm readings
        F.min(reading_order()).alias("_first"),
        F.min_by("seq", reading_order()).alias("_seq"),
        F.min("measured_at").alias("_from"),
        F.max("measured_at").alias("_to"),
        F.count(F.lit(1)).alias("_n"),
        peak(value).alias("_peak"),
        F.max(critical).alias("_critical"),
    )
    earlier_days = Window.partitionBy("station_id").orderBy("_day").rangeBetween(Window.unboundedPreceding, -1)
    calm_before = F.coalesce(F.sum(F.when(F.col("_part").isNull(), F.col("_n"))).over(earlier_days), F.lit(0))
    parts = in_days.withColumn("_run", calm_before + F.col("_part")).where(F.col("_part").isNotNull())
    return parts.groupBy("station_id", "_run").agg(
        F.min_by("_seq", "_first").alias("first_seq"),
        F.min("_from").alias("started_at"),
        F.max("_to").alias("ended_at"),
        F.sum("_n").alias("readings"),
        peak("_peak").cast(ALERT_VALUE).alias("peak_value"),
        F.when(F.max("_critical"), F.lit("CRITICAL")).otherwise(F.lit("WARNING")).alias("severity"),
    ).select("station_id", F.lit(alert_type).alias("alert_type"), "first_seq", "started_at", "ended_at", "readings",
             "peak_value", "severity")


def extreme_weather_episodes(readings: DataFrame) -> DataFrame:
    """Spells of high wind and of low visibility: start, end, number of readings, peak and severity."""
    wind, visibility = F.col("wind_speed_ms"), F.col("visibility_m")
    return _episodes(readings, "HIGH_WIND", wind > 15, wind > 25, F.max).unionByName(
        _episodes(readings, "LOW_VISIBILITY", visibility < 1000, visibility < 200, F.min))


def _since_first_alert(readings: DataFrame, open_alerts: DataFrame, alert_type: str, earlier: int = 0) -> DataFrame:
    """Readings of the rule's measure after a station's first open alert, and at least the ``earlier`` ones before them.

    How far back those reach is told by the hours that have readings, of which there are never more than readings: a
    station's day needs one number, whatever it reported.  Stations without open alerts are left out.
    """
    value = RULE_MEASURES[alert_type]
    rows = readings.where(F.col(value).isNotNull()).select("station_id", "seq", "measured_at", value)
    since = open_alerts.where(F.col("alert_type") == alert_type).groupBy("station_id").agg(F.min("measured_at").alias("_since"))
    if earlier:
        hour = F.call_function("shiftleft", F.lit(1), F.hour("measured_at"))
        hours = rows.join(since, "station_id").where(F.col("measured_at") <= F.col("_since")).groupBy(
            "station_id", F.to_date("measured_at").alias("_day")).agg(F.bit_count(F.bit_or(hour)).alias("_hours"))
        back = Window.partitionBy("station_id").orderBy(F.desc("_day")).rowsBetween(Window.unboundedPreceding, 0)
        enough = hours.select("station_id", "_day", F.sum("_hours").over(back).alias("_hours")).where(F.col("_hours") >= earlier)
        start = enough.groupBy("station_id").agg(F.max("_day").cast("timestamp").alias("_start"))
        since = since.join(start, "station_id", "left").select("station_id", F.col("_start").alias("_since"))
    return rows.join(since, "station_id").where(
        F.col("_since").isNull() | (F.col("measured_at") >= F.col("_since"))).drop("_since")


def _calm_readings(readings: DataFrame, open_alerts: DataFrame) -> DataFrame:
    """(station, alert type, time) of readings after the open alerts that fire no such alert."""
    temperature = temperature_context(distinct_readings(_since_first_alert(readings, open_alerts, "TEMP_ANOMALY", 20)))
    pressure = pressure_context(distinct_readings(_since_first_alert(readings, open_alerts, "PRESSURE_DROP", 1)))
    wind = _since_first_alert(readings, open_alerts, "HIGH_WIND")
    visibility = _since_first_alert(readings, open_alerts, "LOW_VISIBILITY")
    outlier, jump = temperature_rule(*map(F.col, ("_x", "_n", "_s", "_q")))[0], pressure_rule(F.col("pressure_hpa"), F.col("_prev_p"))[0]
    calm = {
        "TEMP_ANOMALY": temperature.where(~F.coalesce(outlier, F.lit(False))),
        "PRESSURE_DROP": pressure.where(~F.coalesce(jump, F.lit(False))),
        "HIGH_WIND": wind.where(F.col("wind_speed_ms") <= 15),
        "LOW_VISIBILITY": visibility.where(F.col("visibility_m") >= 1000),
    }
    return reduce(DataFrame.unionByName, (d.select("station_id", F.lit(rule).alias("alert_type"), "measured_at") for rule, d in calm.items()))


def resolve_alerts(alerts: DataFrame, readings: DataFrame) -> DataFrame:
    """``alerts`` with ``resolved_at`` set where the station has since had a reading that fires no such alert.

    Only readings of stations with open alerts are looked at, from shortly before the first of these on.  The next calm
    reading is searched within the alert's day first, then among the first calm readings of later days, so no task holds a
    whole series.
    """
    open_alerts = alerts.where(F.col("resolved_at").isNull() & F.col("measured_at").isNotNull()
                               & F.col("alert_type").isin(*RULE_MEASURES))
    asked = open_alerts.select("station_id", "alert_type", "measured_at").distinct()
    calm = _calm_readings(readings, asked).withColumn("_calm", F.col("measured_at"))
    keys = ["station_id", "alert_type"]
    events = asked.withColumn("_calm", F.lit(None).cast("timestamp")).unionByName(calm).withColumn(
        "_day", F.to_date("measured_at"))
    backwards = -F.unix_micros("measured_at")
    later = Window.partitionBy(*keys, "_day").orderBy(backwards).rangeBetween(Window.unboundedPreceding, -1)
    same_day = events.withColumn("_same_day", F.min("_calm").over(later)).where(F.col("_calm").isNull())
    days = events.groupBy(*keys, "_day").agg(F.min("_calm").alias("_first"))
    later_days = Window.partitionBy(*keys).orderBy(F.desc("_day")).rowsBetween(Window.unboundedPreceding, -1)
    next_days = days.select(*keys, "_day", F.min("_first").over(later_days).alias("_next_day"))
    ended = same_day.join(next_days, [*keys, "_day"]).select(
        *keys, "measured_at", F.coalesce("_same_day", "_next_day").alias("_ended"))
    return alerts.join(ended, [*keys, "measured_at"], "left").withColumn(
        "resolved_at", F.coalesce("resolved_at", "_ended")).select(*alerts.columns)
