"""Last clicks, visits and shop reports on small made-up histories and against plain Python."""

from __future__ import annotations

import datetime as dt
from bisect import bisect_left, bisect_right

import pytest

from emporia.functions.messages import parse_clicks
from emporia.operators import clicks as click_ops
from emporia.operators import journeys, reports
from emporia.plans import queries
from tests.conftest import table_dir
from tests.fixtures import T0, messages, utc

CLICK = "user_id string, session_id string, event_type string, page string, timestamp string, event_time timestamp"
ORDER = ("order_id string, user_id string, current_status string, amount double, items array<string>, "
         "first_event_time timestamp, last_event_time timestamp")


def after(**parts):
    return T0 + dt.timedelta(**parts)


def test_last_click_with_ties_gaps_and_nulls(spark):
    clicks = spark.createDataFrame([
        ("u", "s1", "search", "/old", "t", after(days=-40)),
        ("u", "s1", "search", "/a", "t", after(hours=1)),
        ("u", "s2", None, "/b", "t", after(hours=1)),
        ("u", "s2", "search", "/c", "t", after(hours=1)),
        ("u", None, "search", "/d", "t", after(hours=5)),
        ("v", "s9", "search", "/v", "t", after(hours=2)),
        (None, "s0", "search", "/n", "t", after(hours=0)),
        ("u", "s3", "search", "/untimed", "t", None),
    ], CLICK)
    orders = spark.createDataFrame([
        ("before", "u", "paid", 1.0, None, after(days=-41), None),
        ("late", "u", "paid", 1.0, None, after(days=-2), None),
        ("tie", "u", "paid", 1.0, None, after(hours=1), None),
        ("same-tie", "u", "paid", 1.0, None, after(hours=1), None),
        ("next-day", "u", None, None, None, after(days=3), None),
        ("untimed", "u", "paid", 1.0, None, None, None),
        ("early", "v", "paid", 1.0, None, after(hours=1), None),
        (None, None, "paid", 1.0, None, after(hours=9), None),
    ], ORDER)
    found = {r.order_id: r for r in journeys.last_click_before_orders(clicks, orders).collect()}
    assert {key: r.page for key, r in found.items()} == {
        "before": None, "late": "/old", "tie": "/c", "same-tie": "/c", "next-day": "/d", "untimed": None, "early": None, None: None}
    assert utc(found["next-day"].click_time) == after(hours=5) and found["next-day"].session_id is None
    assert journeys.last_click_before_orders(clicks.limit(0), orders).where("click_time IS NULL").count() == 8
    assert journeys.last_click_before_orders(clicks, orders.limit(0)).count() == 0


def test_visits_end_after_a_longer_pause_only(spark):
    pause = dt.timedelta(minutes=30)
    times = [after(hours=22), after(hours=22) + pause, after(hours=23, minutes=45), after(days=1, minutes=15),
             after(days=1, minutes=45, microseconds=1), after(days=3)]
    rows = [("u", "s", "checkout" if k == 3 else None, "/", str(k), at) for k, at in enumerate(times)]
    rows += [("u", "s", "Checkout", "/", "again", times[-1]), ("u", "s", "x", "/", "untimed", None), (None, "s", "x", "/", "1", times[0])]
    visits = journeys.user_visits(spark.createDataFrame(rows, CLICK)).orderBy("visit_start").collect()
    assert [(utc(v.visit_start), utc(v.visit_end), v.n_clicks, v.reached_checkout) for v in visits] == [
        (times[0], times[1], 2, False), (times[2], times[3], 2, True), (times[4], times[4], 1, False), (times[5], times[5], 2, False)]


def test_a_visit_can_last_for_days(spark):
    rows = [("u", "s", "x", "/", str(k), after(minutes=29 * k)) for k in range(200)]
    visit, = journeys.user_visits(spark.createDataFrame(rows, CLICK)).collect()
    assert (utc(visit.visit_start), utc(visit.visit_end), visit.n_clicks) == (T0, after(minutes=29 * 199), 200)


def test_visits_of_parsed_clicks_keep_every_click(spark):
    lines = ['{"user_id":"u","session_id":"s","event_type":"checkout","page":"/","timestamp":"2026-07-01T10:00:00Z"}'] * 3
    clicks = click_ops.distinct_clicks(parse_clicks(messages(spark, [*lines, "not json"])))
    assert [v.n_clicks for v in journeys.user_visits(clicks).collect()] == [1]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fulfilment_times_against_plain_python(spark, folder):
    source = table_dir(folder)
    first = {}
    for r in spark.read.parquet(f"{source}/bronze_order_events.parquet").collect():
        if r.order_id is not None and r.event_time is not None and r.status in ("placed", "paid", "shipped", "delivered"):
            key = r.order_id, r.status
            first[key] = min(first.get(key, r.event_time), r.event_time)
    steps = {}
    for order in {order for order, _ in first}:
        for a, b in (("placed", "paid"), ("paid", "shipped"), ("shipped", "delivered"), ("placed", "delivered")):
            if (order, a) in first and (order, b) in first:
                day = utc(first[order, a]).date()
                steps.setdefault((a, b, day - dt.timedelta(days=day.weekday())), []).append(
                    (first[order, b] - first[order, a]).total_seconds())
    found = queries.fulfilment_times(spark, source).collect()
    assert len(found) == len(steps) > 20
    for r in found:
        taken = sorted(steps[r.from_status, r.to_status, r.week])
        assert r.n_orders == len(taken) and r.mean_seconds == pytest.approx(sum(taken) / len(taken))
        for value, share in ((r.p50_seconds, 0.5), (r.p95_seconds, 0.95)):
            assert bisect_left(taken, value) <= share * len(taken) <= bisect_right(taken, value)


def test_daily_report_shares_one_undated_day(spark):
    clicks = spark.createDataFrame([("u", "s", "x", "/", "1", None), ("u", "s", "x", "/", "2", T0), (None, "s", "x", "/", "3", T0)], CLICK)
    orders = spark.createDataFrame([
        ("a", "u", "cancelled", 2.5, None, None, None), ("b", None, None, 1e300, None, after(days=1), None),
        ("c", "u", "paid", None, None, after(days=1), None)], ORDER)
    found = {r.day: tuple(r)[1:] for r in reports.daily_shop_report(clicks, orders).collect()}
    assert found == {None: (1, 1, 1, 1, 1, 2.5, 1.0), T0.date(): (2, 1, 0, 0, 0, 0.0, 0.0),
                     after(days=1).date(): (0, 0, 2, 1, 0, 1e300, 0.0)}


def test_products_bought_together_ignore_repeats_and_nulls(spark):
    baskets = [["b", "a", "a", None], ["a"], ["b", "a", "é"], [], None, [None], ["é"]]
    orders = spark.createDataFrame([(str(k), "u", "paid", 1.0, items, None, None) for k, items in enumerate(baskets)], ORDER)
    found = {(r.sku_a, r.sku_b): (r.n_orders, r.lift) for r in reports.bought_together(orders).collect()}
    assert found == {("a", "b"): (2, 2 * 4 / 6), ("a", "é"): (1, 4 / 6), ("b", "é"): (1, 4 / 4)}
