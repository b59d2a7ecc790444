"""The delivery-lag profile and the lifecycle-anomaly report."""

from __future__ import annotations


from pyspark.sql import functions as F

from emporia.functions.messages import event_time, with_payload
from emporia import schemas
from emporia.operators import orders as order_ops
from emporia.plans import queries
from tests.conftest import table_dir
from tests.fixtures import messages


def test_lag_counts_are_exact_and_quantiles_close(spark):
    src = table_dir("sf0.01")
    got = {r.topic: r for r in queries.late_event_lag(spark, src).collect()}
    for topic, log in [("clicks", "click_messages"), ("orders", "order_messages")]:
        payload = schemas.CLICK_PAYLOAD if topic == "clicks" else schemas.ORDER_PAYLOAD
        raw = spark.read.parquet(f"{src}/{log}.parquet")
        lag = (F.unix_micros("publish_time") - F.unix_micros(event_time("data.timestamp"))) / 1e6
        lags = [r.l for r in with_payload(raw, payload).select(lag.alias("l")).collect()]
        timed = sorted(x for x in lags if x is not None)
        row = got[topic]
        assert (row.n_messages, row.n_timed) == (len(lags), len(timed))
        assert row.max_lag_sec == timed[-1]
        assert row.n_late_hour == sum(1 for x in timed if x > 3600)
        for q, value in [(0.5, row.p50_lag_sec), (0.9, row.p90_lag_sec), (0.99, row.p99_lag_sec)]:
            below = sum(1 for x in timed if x <= value) / len(timed)
            assert abs(below - q) < 0.01


def test_transition_anomalies_by_hand(spark):
    # Made-up order histories for the test.
    lines = [
        '{"order_id":"a","status":"placed","timestamp":"2026-07-01T10:00:00+00:00"}',
        '{"order_id":"a","status":"paid","timestamp":"2026-07-01T11:00:00+00:00"}',
        '{"order_id":"a","status":"paid","timestamp":"2026-07-01T11:00:00+00:00"}',
        '{"order_id":"b","status":"placed","timestamp":"2026-07-01T10:00:00+00:00"}',
        '{"order_id":"b","status":"cancelled","timestamp":"2026-07-01T11:00:00+00:00"}',
        '{"order_id":"b","status":"paid","timestamp":"2026-07-01T12:00:00+00:00"}',
        '{"order_id":"c","status":"placed","timestamp":"2026-07-01T10:00:00+00:00"}',
        '{"order_id":"c","status":"PAID","timestamp":"2026-07-01T11:00:00+00:00"}',
        '{"order_id":"c","amount":5,"timestamp":"2026-07-01T12:00:00+00:00"}',
    ]
    from emporia.functions.messages import parse_orders

    events = parse_orders(messages(spark, lines))
    got = sorted((r.order_id, r.seq, r.from_status, r.to_status) for r in order_ops.transition_anomalies(events).collect())
    assert got == [("b", 3, "cancelled", "paid"), ("c", 2, "placed", "PAID")]
