"""Random small logs: the Spark operators equal plain-Python versions.

Inputs are generated: order ids, users and statuses from small alphabets,
so duplicates, ties, NULLs and unknown statuses are frequent.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from emporia import schemas
from emporia.operators import clicks as click_ops
from emporia.operators import orders as order_ops
from emporia.operators import summary

RANK = {s: i for i, s in enumerate(schemas.ORDER_STATUSES)}
BASE = dt.datetime(2026, 7, 1)

def maybe(s):
    """NULL or a value from ``s``."""
    return st.one_of(st.none(), s)


order_event = st.tuples(
    maybe(st.sampled_from(["o1", "o2", "o3"])),
    maybe(st.sampled_from(["u1", "u2"])),
    maybe(st.sampled_from(["placed", "paid", "shipped", "delivered", "cancelled", "PAID"])),
    maybe(st.sampled_from([10.0, 20.5, 99.99])),
    maybe(st.sampled_from([["a"], ["a", "b"], []])),
    maybe(st.integers(0, 3)),
)
click = st.tuples(*[maybe(st.sampled_from(["x", "y"])) for _ in range(5)])

SETTINGS = settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _time(h):
    return None if h is None else BASE + dt.timedelta(hours=h)


def brute_fold(events):
    """The fold by its definition, one order at a time."""
    out = {}
    for oid in {e[0] for e in events}:
        evs = [e for e in events if e[0] == oid]

        def key(e):
            t = e[5]
            return (t is not None, t if t is not None else 0, RANK.get(e[2], -1))

        evs.sort(key=key)

        def first(i):
            vals = [e for e in evs if e[i] is not None]
            if not vals:
                return None
            k0 = key(vals[0])
            return min(e[i] for e in vals if key(e) == k0)

        def last_status():
            vals = [e for e in evs if e[2] is not None]
            if not vals:
                return None
            k1 = key(vals[-1])
            return max(e[2] for e in vals if key(e) == k1)

        times = [e[5] for e in evs]
        known = [t for t in times if t is not None]
        out[oid] = (first(1), last_status(), first(3), first(4),
                    None if any(t is None for t in times) else _time(min(known)),
                    _time(max(known)) if known else None)
    return out


def _orders_df(spark, events):
    rows = [(o, u, s, a, i, None, _time(h)) for o, u, s, a, i, h in events]
    return spark.createDataFrame(rows, schemas.BRONZE_ORDERS)


@SETTINGS
@given(st.lists(order_event, min_size=0, max_size=12))
def test_fold_equals_definition(spark, events):
    got = {r.order_id: (r.user_id, r.current_status, r.amount, r.items, r.first_event_time, r.last_event_time)
           for r in order_ops.fold_orders(_orders_df(spark, events)).collect()}
    want = brute_fold(events)
    assert set(got) == set(want)
    for oid, (u, s, a, items, first, last) in want.items():
        g = got[oid]
        assert (g[0], g[1], g[2], g[3], g[4], g[5]) == (u, s, a, items, first, last)


@SETTINGS
@given(st.lists(order_event, min_size=0, max_size=12), st.lists(order_event, min_size=0, max_size=6))
def test_merge_equals_refold(spark, old, new):
    silver = order_ops.fold_orders(_orders_df(spark, old), keep_state=True)
    merged = order_ops.merge_events_into(silver, _orders_df(spark, new))
    again = order_ops.merge_events_into(merged, _orders_df(spark, new))
    cols = schemas.columns(schemas.SILVER_ORDERS)
    whole = sorted(map(tuple, order_ops.fold_orders(_orders_df(spark, old + new)).select(*cols).collect()), key=repr)
    assert sorted(map(tuple, merged.select(*cols).collect()), key=repr) == whole
    assert sorted(map(tuple, again.select(*cols).collect()), key=repr) == whole


@SETTINGS
@given(st.lists(click, min_size=0, max_size=15), st.lists(order_event, min_size=0, max_size=8))
def test_summary_equals_definition(spark, clicks, events):
    cdf = spark.createDataFrame([c + (None,) for c in clicks], schemas.BRONZE_CLICKS)
    got = sorted(map(tuple, summary.user_summary(click_ops.distinct_clicks(cdf),
                                                 order_ops.fold_orders(_orders_df(spark, events))).collect()), key=repr)
    distinct = set(clicks)
    folded = brute_fold(events)
    per_click = {}
    for c in distinct:
        per_click[c[0]] = per_click.get(c[0], 0) + 1
    per_order = {}
    for u, _, a, _, _, _ in folded.values():
        n, rev = per_order.get(u, (0, None))
        per_order[u] = (n + 1, rev if a is None else (a if rev is None else rev + a))
    want = []
    for u in set(per_click) | set(per_order):
        if u is None:
            continue
        c, (n, r) = per_click.get(u, 0), per_order.get(u, (0, None))
        want.append((u, c, n, r or 0.0, n / c if c else 0.0))
    if None in per_click:
        want.append((None, per_click[None], 0, 0.0, 0.0))
    if None in per_order:
        n, r = per_order[None]
        want.append((None, 0, n, r or 0.0, 0.0))
    assert [(r[0], r[1], r[2], round(r[3], 6), r[4]) for r in got] == sorted(
        [(w[0], w[1], w[2], round(w[3], 6), w[4]) for w in want], key=repr)


group_row = st.tuples(maybe(st.sampled_from(["a", "b"])), maybe(st.integers(0, 3)), maybe(st.sampled_from(["x", "y"])))


@SETTINGS
@given(st.lists(group_row, min_size=0, max_size=30), st.integers(1, 8))
def test_numbering_equals_plain_window(spark, data, width):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from emporia.operators.sequence import number_within_groups

    df = spark.createDataFrame(data, "k string, t int, v string")
    got = number_within_groups(df, ["k"], [F.col("t").asc_nulls_first()], F.floor(F.col("t") / width))
    plain = df.withColumn("seq", F.row_number().over(
        Window.partitionBy("k").orderBy(F.col("t").asc_nulls_first(), F.col("v").asc_nulls_first())).cast("int"))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, plain.collect()), key=repr)
