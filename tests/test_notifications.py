"""Alert periods kept from a stream equal their definition, whatever the order of the alerts."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
import pytest

from aerolith.plans import streams
from aerolith.streaming import notifications
from helpers import assert_same_rows

COLUMNS = ["station_id", "started_at", "ended_at", "alerts", "critical", "types"]


def _plain(frame):
    return frame.assign(types=[",".join(t) for t in frame.alert_types])


@pytest.mark.parametrize("base", ["tables", "odd_tables"])
def test_periods_match_sql(spark, request, base):
    con = request.getfixturevalue("duck" if base == "tables" else "duck_odd")
    got = streams.alert_notifications(spark, request.getfixturevalue(base)).toPandas()
    want = con.execute(streams.ALERT_NOTIFICATIONS_SQL).df()
    assert (want.alerts > 1).any() and got.message.notna().all()
    assert_same_rows(_plain(got), _plain(want), COLUMNS)


def test_late_alerts_join_periods_and_each_is_announced_once(spark, tables, duck, tmp_path):
    table = pq.read_table(f"{tables}/alerts.parquet")
    order = random.Random(1).sample(range(table.num_rows), table.num_rows)
    (tmp_path / "alerts.parquet").mkdir()
    told, args = [], (spark, f"{tmp_path}/alerts.parquet", f"{tmp_path}/periods", f"{tmp_path}/ck", lambda df, n: told.extend(df.collect()))
    for i in range(3):
        pq.write_table(table.take(order[i::3]), f"{tmp_path}/alerts.parquet/part-{i}.parquet")
        notifications.start_notifications(*args).awaitTermination()
    want = duck.execute(streams.ALERT_NOTIFICATIONS_SQL).df()
    assert_same_rows(_plain(notifications.current_periods(spark, f"{tmp_path}/periods").toPandas()), _plain(want), COLUMNS)
    spans = {(r.station_id, r.started_at, r.ended_at) for r in told}
    assert len(spans) == len(told)
    # every period was announced, by the part of it that came first
    for r in want.itertuples():
        assert any(s == r.station_id and r.started_at.tz_localize(None) <= start <= r.ended_at.tz_localize(None) for s, start, _ in spans)
