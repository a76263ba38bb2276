"""Streaming jobs: equal to their batch definitions, and restarts neither lose nor repeat rows."""

from __future__ import annotations

import datetime as dt
import json
import os
import shutil
from decimal import Decimal

import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from aerolith.operators import reports
from aerolith.plans import alerting, reporting, streams
from aerolith.schemas import ALERTS, OBSERVATIONS
from aerolith.sources.tables import read_table
from aerolith.streaming import alerts as stream_alerts
from aerolith.streaming import rollups
from aerolith.streaming.sinks import BATCH_COLUMN
from helpers import assert_same_rows

OBS_COLS = [f.name for f in OBSERVATIONS.fields]


def split_file(src: str, folder: str, parts: int, prefix: str) -> list[str]:
    """Write a table as ``parts`` files, in stored order."""
    table = pq.read_table(src)
    n = table.num_rows
    os.makedirs(folder, exist_ok=True)
    paths = []
    for i in range(parts):
        p = os.path.join(folder, f"{prefix}-{i:03d}.parquet")
        pq.write_table(table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts), p)
        paths.append(p)
    return paths


def brute_alerts(readings: pd.DataFrame) -> set[tuple]:
    """The four rules over readings of each station in offset order, in plain Python."""
    out = {}
    for st, g in readings.sort_values("msg_offset").groupby("station_id"):
        temps, prev = [], None
        for r in g.itertuples(index=False):
            hits = []
            if r.temp_c is not None and not pd.isna(r.temp_c):
                x = int(Decimal(r.temp_c) * 1000)
                n, s, q = len(temps), sum(temps), sum(v * v for v in temps)
                if n >= 3 and n * q > s * s and (n - 1) * (n * x - s) ** 2 > 4 * n * (n * q - s * s):
                    hits.append("TEMP_ANOMALY")
                temps = (temps + [x])[-20:]
            if r.pressure_hpa is not None and not pd.isna(r.pressure_hpa):
                p = Decimal(r.pressure_hpa)
                if prev is not None and abs(p - prev) > 5:
                    hits.append("PRESSURE_DROP")
                prev = p
            if r.wind_speed_ms is not None and not pd.isna(r.wind_speed_ms) and Decimal(r.wind_speed_ms) > 15:
                hits.append("HIGH_WIND")
            if r.visibility_m is not None and not pd.isna(r.visibility_m) and r.visibility_m < 1000:
                hits.append("LOW_VISIBILITY")
            for h in hits:
                key = (st, h, pd.Timestamp(r.measured_at))
                out.setdefault(key, r.msg_offset)
    return {(k[0], k[1], k[2], off) for k, off in out.items()}


def test_stream_downsample_equals_batch(spark, tables, tmp_path):
    src = str(tmp_path / "obs")
    split_file(f"{tables}/observations.parquet", src, 3, "part")
    split_file(f"{tables}/observations.parquet", src, 1, "copy")  # every row again: copies count once
    target, ck = str(tmp_path / "rollup"), str(tmp_path / "ck")
    rollups.start_stream_downsample(spark, src, target, ck, max_files=1).awaitTermination()
    got = rollups.current_rollup(spark, target, rollups.DOWNSAMPLE_SCHEMA, list(rollups.DOWNSAMPLE_KEYS)).toPandas()
    want = reports.downsample(spark.read.parquet(f"{tables}/observations.parquet").dropDuplicates(["seq"])).toPandas()
    assert_same_rows(got, want, list(want.columns), rel=1e-12, abs_tol=1e-9)


ALERT_COUNTS_SQL = """
SELECT station_id, alert_type, time_bucket(INTERVAL 15 MINUTE, created_at) AS window_start,
       count(*)::BIGINT AS alerts, count(*) FILTER (WHERE severity = 'CRITICAL')::BIGINT AS critical
FROM (SELECT DISTINCT * FROM alerts) GROUP BY ALL
"""


def test_stream_alert_counts(spark, tables, duck):
    got = streams.stream_alert_counts(spark, tables).toPandas()
    want = duck.execute(ALERT_COUNTS_SQL).df()
    assert_same_rows(got, want, list(want.columns))


def test_alert_topic_records(spark, data_root):
    tables = f"{data_root}/sf0.001"
    got = streams.alert_topic_messages(spark, tables).toPandas()
    alerts = streams.anomaly_alert_stream(spark, tables).toPandas()
    alerts["measured_at"] = [t.isoformat() + "+00:00" for t in alerts["measured_at"]]
    assert len(got) > 0
    assert_same_rows(got, alerts, ["station_id", "alert_type", "measured_at", "severity", "trigger_value", "threshold_value"])
    members = {"station_id", "alert_type", "severity", "message", "trigger_value", "threshold_value", "measured_at", "published_at"}
    assert all(json.loads(v).keys() == members for v in got["value"])


def test_late_file_updates_its_hours_only(spark, tables, tmp_path):
    src = str(tmp_path / "obs")
    files = split_file(f"{tables}/observations.parquet", src, 3, "part")
    os.rename(files[0], files[0] + ".later")
    target, ck = str(tmp_path / "rollup"), str(tmp_path / "ck")
    for _ in range(2):
        rollups.start_stream_downsample(spark, src, target, ck).awaitTermination()
        if os.path.exists(files[0] + ".later"):
            os.rename(files[0] + ".later", files[0])
    got = rollups.current_rollup(spark, target, rollups.DOWNSAMPLE_SCHEMA, list(rollups.DOWNSAMPLE_KEYS)).toPandas()
    want = reports.downsample(spark.read.parquet(f"{tables}/observations.parquet").dropDuplicates(["seq"])).toPandas()
    assert_same_rows(got, want, list(want.columns), rel=1e-12, abs_tol=1e-9)


def test_streamed_and_scanned_alerts_share_one_table(spark, data_root, tmp_path):
    small, base = f"{data_root}/sf0.001", str(tmp_path)
    src = f"{base}/landed"
    files = split_file(f"{small}/weather_messages.parquet", src, 3, "part")
    os.rename(files[2], files[2] + ".later")
    spark.read.parquet(f"{small}/alerts.parquet").repartition(3).write.parquet(f"{base}/alerts.parquet")
    shutil.copyfile(f"{small}/observations.parquet", f"{base}/observations.parquet")
    before = read_table(spark, base, "alerts").count()
    scans = []

    def scan_meanwhile(records, batch_id):
        stream_alerts.to_folder(f"{base}/topic")(records, batch_id)
        if not scans:  # in the middle of a batch, whose alerts the scan may or may not see
            scans.append(alerting.run_historical_scan(spark, f"{base}/observations.parquet", f"{base}/alerts.parquet", dt.datetime(2026, 1, 2)))

    args = (spark, src, f"{base}/alerts.parquet", f"{base}/ck", scan_meanwhile)
    alerting.run_alert_stream(*args, max_files=1)
    os.rename(files[2] + ".later", files[2])
    alerting.run_alert_stream(*args, max_files=1)
    table = read_table(spark, base, "alerts").toPandas()
    added = table[table.created_at > pd.Timestamp("2026-01-01 12:00")]
    assert scans[0]["new"] > 0 and len(table) == before + len(added) > before + scans[0]["new"]
    assert table.alert_id.is_unique
    assert not added.duplicated(["station_id", "alert_type", "measured_at"]).any()
    assert reporting.latest_alerts(spark, base).where(F.col("created_at") > "2026-01-01 12:00").count() > 0
    again = alerting.run_historical_scan(spark, f"{base}/observations.parquet", f"{base}/alerts.parquet", dt.datetime(2026, 1, 3))
    assert again == {"new": 0, "skipped": sum(scans[0].values())}
    want = streams.anomaly_alert_stream(spark, small).count() + alerting.historical_anomaly_scan(spark, small).count()
    both = streams.anomaly_alert_stream(spark, small).join(alerting.historical_anomaly_scan(spark, small), ["station_id", "alert_type", "measured_at"]).count()
    assert len(added) == want - both


def test_alert_that_scan_and_stream_both_added_is_read_once(spark, tmp_path):
    row = [(1, "st_a", dt.datetime(2026, 1, 1), "HIGH_WIND", "WARNING", None, dt.datetime(2026, 1, 1), None, None, None)]
    alert = spark.createDataFrame(row, ALERTS)
    alert.write.parquet(f"{tmp_path}/alerts.parquet")
    late = alert.withColumn("measured_at", F.lit("2026-01-01 01:00:00").cast("timestamp"))
    late.write.parquet(f"{tmp_path}/alerts_jobs.parquet")
    late.write.parquet(f"{tmp_path}/alerts_live.parquet/{BATCH_COLUMN}=0")
    assert read_table(spark, str(tmp_path), "alerts").count() == 2


def test_seen_offsets_become_ranges(spark, monkeypatch):
    monkeypatch.setattr(stream_alerts, "OFFSETS_TOGETHER", 4)
    messages = lambda offsets: spark.createDataFrame([(0, o) for o in offsets] + [(1, 7)], "kafka_partition int, msg_offset long")
    seen = spark.createDataFrame([], stream_alerts.SEEN_SCHEMA)
    seen = stream_alerts.seen_offsets(seen, messages([0, 1, 2, 3, 4, 5, 9, 9, 12]))
    assert sorted(map(tuple, seen.collect())) == [(0, 0, 5), (0, 9, 9), (0, 12, 12), (1, 7, 7)]
    assert [r.msg_offset for r in stream_alerts.unseen_messages(messages([3, 6, 6, 12, 8]), seen).orderBy("msg_offset").collect()] == [6, 8]
    seen = stream_alerts.seen_offsets(seen, messages([6, 7, 8, 3]))
    assert sorted(map(tuple, seen.collect())) == [(0, 0, 9), (0, 12, 12), (1, 7, 7)]
