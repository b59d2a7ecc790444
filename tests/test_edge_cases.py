"""Hand-checked results on the small logs in ``tests.fixtures``."""

from __future__ import annotations

from emporia.functions.messages import parse_clicks, parse_orders
from emporia.operators import clicks as click_ops
from emporia.operators import orders as order_ops
from emporia.operators import quality, summary
from emporia.plans import layers, models
from tests.fixtures import CLICK_LINES, ORDER_LINES, at, messages, utc


def _by_order(rows):
    return {r.order_id: r for r in rows}


def test_live_click_parse_keeps_malformed_row(spark):
    bronze = parse_clicks(messages(spark, CLICK_LINES))
    rows = bronze.collect()
    assert len(rows) == 6
    assert sum(all(v is None for v in r) for r in rows) == 1
    bad_time = [r for r in rows if r.timestamp == "bad"][0]
    assert utc(bad_time.event_time) is None and bad_time.user_id == "u2"
    assert click_ops.distinct_clicks(bronze).count() == 5


def test_replay_drops_messages_without_user(spark):
    bronze = parse_clicks(messages(spark, CLICK_LINES)).filter("user_id IS NOT NULL")
    assert bronze.count() == 5
    assert click_ops.distinct_clicks(bronze).count() == 4


def test_two_spellings_of_one_instant_are_two_clicks(spark):
    silver = click_ops.distinct_clicks(parse_clicks(messages(spark, CLICK_LINES)))
    u1 = silver.filter("user_id = 'u1'").collect()
    assert len(u1) == 2
    assert {utc(r.event_time) for r in u1} == {at(10)}


def test_order_fold_matches_hand_result(spark):
    bronze = parse_orders(messages(spark, ORDER_LINES))
    got = _by_order(order_ops.fold_orders(bronze).collect())
    assert set(got) == {"o1", "o2", "o3", "o4", "o5", None}
    o1 = got["o1"]
    assert (o1.user_id, o1.current_status, o1.amount, o1.items) == ("u1", "paid", 100.0, ["a", "b"])
    assert (utc(o1.first_event_time), utc(o1.last_event_time)) == (at(10), at(12))
    o2 = got["o2"]
    assert (o2.current_status, utc(o2.first_event_time), utc(o2.last_event_time)) == ("cancelled", at(10), at(10))
    o3 = got["o3"]
    assert (o3.user_id, o3.current_status, o3.amount, o3.first_event_time, utc(o3.last_event_time)) == (
        "u2", "paid", 25.5, None, at(11))
    o4 = got["o4"]
    assert (o4.user_id, o4.amount, o4.items, o4.current_status) == (None, None, None, "shipped")
    o5 = got["o5"]
    assert (o5.user_id, o5.current_status, o5.amount, o5.items) == ("u3", "refunded", None, ["b"])
    assert all(v is None for v in got[None])


def test_sql_model_fold_equals_dataframe_fold(spark):
    bronze = parse_orders(messages(spark, ORDER_LINES))
    assert sorted(map(tuple, models.stg_orders(spark, bronze).collect()), key=str) == sorted(
        map(tuple, order_ops.fold_orders(bronze).collect()), key=str)


def test_gold_after_live_ingest(spark):
    clicks = click_ops.distinct_clicks(parse_clicks(messages(spark, CLICK_LINES)))
    orders = order_ops.fold_orders(parse_orders(messages(spark, ORDER_LINES)))
    rows = sorted(map(tuple, summary.user_summary(clicks, orders).collect()), key=str)
    assert rows == sorted([
        ("u1", 2, 1, 100.0, 0.5),
        ("u2", 1, 2, 75.5, 2.0),
        ("u3", 0, 1, 0.0, 0.0),
        ("u4", 1, 0, 0.0, 0.0),
        (None, 1, 0, 0.0, 0.0),
        (None, 0, 2, 0.0, 0.0),
    ], key=str)
    sql_rows = sorted(map(tuple, models.user_summary(spark, clicks, orders).collect()), key=str)
    assert sql_rows == rows


def test_quality_report_live_and_replay(spark):
    def report(replay: bool):
        c = parse_clicks(messages(spark, CLICK_LINES))
        o = parse_orders(messages(spark, ORDER_LINES))
        if replay:
            c, o = c.filter("user_id IS NOT NULL"), o.filter("order_id IS NOT NULL")
        sc, so = click_ops.distinct_clicks(c), order_ops.fold_orders(o)
        tables = {layers.SILVER_CLICKS: sc, layers.SILVER_ORDERS: so,
                  layers.GOLD_SUMMARY: summary.user_summary(sc, so)}
        return {(r.table_name, r.column_name, r.check_name): r.failures
                for r in quality.quality_report(spark, tables).collect()}

    keys = [(r.table, r.column, r.check) for r in quality.DECLARED_RULES]
    live, replay = report(False), report(True)
    assert [live[k] for k in keys] == [1, 1, 1, 0, 1, 1, 2, 0]
    assert [replay[k] for k in keys] == [0, 0, 0, 0, 0, 1, 1, 0]


def test_one_plain_text_click_fails_exactly_three_checks(spark):
    orders = [line for line in ORDER_LINES if '"o1"' in line or '"o2"' in line or '"o3"' in line]
    sc = click_ops.distinct_clicks(parse_clicks(messages(spark, CLICK_LINES)))
    so = order_ops.fold_orders(parse_orders(messages(spark, orders)))
    tables = {layers.SILVER_CLICKS: sc, layers.SILVER_ORDERS: so,
              layers.GOLD_SUMMARY: summary.user_summary(sc, so)}
    failing = {(r.table_name, r.column_name, r.check_name): r.failures
               for r in quality.quality_report(spark, tables).collect() if r.failures}
    assert failing == {
        ("silver.clickstream_events", "user_id", "not_null"): 1,
        ("silver.clickstream_events", "session_id", "not_null"): 1,
        ("gold.user_summary", "user_id", "not_null"): 1,
    }


def test_unique_check_on_bronze_order_ids(spark):
    bronze = parse_orders(messages(spark, ORDER_LINES))
    assert quality.repeated_values(bronze, "order_id").count() == 3


def test_invalid_utf8_and_non_objects_are_malformed(spark):
    lines = [b'\xff\xfe\x00garbage', "[1,2,3]", "null", "", '{"user_id": "10', '{}}', None,
             '{"user_id": "u9", "page": "/search?q=na\\u00efve"}']
    rows = parse_clicks(messages(spark, lines)).collect()
    assert [r.user_id for r in rows] == [None] * 7 + ["u9"]
    assert rows[-1].page == "/search?q=naïve"


def test_order_amount_types(spark):
    lines = ['{"order_id":"a","amount":12}', '{"order_id":"b","amount":"NaN"}', '{"order_id":"c","amount":"oops"}',
             '{"order_id":"d","amount":1.25,"items":[]}']
    rows = {r.order_id: r for r in parse_orders(messages(spark, lines)).collect()}
    assert rows["a"].amount == 12.0
    assert rows["b"].amount is None and rows["c"].amount is None
    assert rows["d"].items == []


def test_text_after_the_object_is_malformed(spark):
    # Made-up payloads with junk around a valid object.
    lines = ['{"user_id":"a"} junk', ' \n{"user_id":"b"}\t ', '{"user_id":"c"}{"user_id":"d"}']
    got = [r.user_id for r in parse_clicks(messages(spark, lines)).collect()]
    assert got == [None, "b", None]


def test_only_objects_with_fields_of_the_declared_type_count(spark):
    # Made-up payloads: wrong types, wrong quotes, a repeated key, nanoseconds.
    lines = ['{"order_id":123,"status":5,"items":[1,2],"user_id":"u"}', "{'order_id':'sq'}", '{"order_id":"a"} junk}',
             '{"order_id":"x","order_id":"y","items":["s"],"timestamp":"2026-04-30T10:00:00.123456789Z"}',
             '{"order_id":"z","items":[],"amount":3}']
    got = parse_orders(messages(spark, lines)).collect()
    assert [(r.order_id, r.user_id, r.status, r.items, r.amount) for r in got] == [
        (None, "u", None, None, None), (None,) * 5, (None,) * 5, ("y", None, None, ["s"], None), ("z", None, None, [], 3.0)]
    assert got[3].event_time is not None


def test_unknown_times_are_no_lifecycle_breaks(spark):
    rows = [("o", "placed", "2026-01-01 10:00:00"), ("o", "paid", None), ("o", "shipped", "2026-01-03 10:00:00"),
            ("p", "paid", "2026-01-01 10:00:00"), ("p", "placed", "2026-01-02 10:00:00")]
    events = spark.createDataFrame(rows, "order_id string, status string, t string").selectExpr(
        "order_id", "status", "CAST(t AS TIMESTAMP) AS event_time")
    found = [(r.order_id, r.seq, r.from_status, r.to_status) for r in order_ops.transition_anomalies(events).collect()]
    assert found == [("o", 2, "placed", "shipped"), ("p", 2, "paid", "placed")]


def test_revenue_keeps_amounts_beyond_the_exact_range(spark):
    from pyspark.sql import functions as F

    # Made-up amounts: one far too large for DECIMAL(38,10).
    df = spark.createDataFrame([("u", 10.25), ("u", 1e30), ("u", None), ("v", None)], "user_id string, amount double")
    got = {r.user_id: r.s for r in df.groupBy("user_id").agg(summary.money_sum("amount").alias("s")).collect()}
    assert got["u"] == 1e30 + 10.25 and got["v"] is None
    sql = spark.sql(
        "SELECT user_id, total_revenue FROM ({q})".format(q=models.model_sql("user_summary")),
        silver_clicks=df.select("user_id").limit(0), silver_orders=df.withColumn("x", F.lit(1)),
    ).collect()
    assert {r.user_id: r.total_revenue for r in sql} == {"u": 1e30 + 10.25, "v": 0.0}
