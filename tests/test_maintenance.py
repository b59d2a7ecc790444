"""Erasing users and filling gaps in a lakehouse of made-up events."""

from __future__ import annotations

import os

import pytest

from emporia.functions.messages import parse_clicks, parse_orders
from emporia.operators import clicks as click_ops
from emporia.operators import orders as order_ops
from emporia.operators import summary
from emporia.plans import layers, maintenance
from emporia.sources.tables import Lakehouse
from tests.fixtures import CLICK_LINES, ORDER_LINES, messages

NAMELESS = ['{"user_id":"u2","status":"paid","timestamp":"2026-07-01T10:00:00Z"}', '{"status":"paid","timestamp":"2026-07-01T11:00:00Z"}']


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture()
def lake(spark, scratch_dir):
    """Bronze in several batches, two of which hold nothing but rows of user u2."""
    lake = Lakehouse(spark, os.path.join(scratch_dir, "lake"))
    orders, clicks = parse_orders(messages(spark, ORDER_LINES + NAMELESS)), parse_clicks(messages(spark, CLICK_LINES))
    theirs = "coalesce(user_id = 'u2', false)"
    for table, parsed in ((layers.BRONZE_ORDERS, orders), (layers.BRONZE_CLICKS, clicks)):
        lake.append(table, layers.as_load(parsed.where(f"NOT {theirs}"), "a"), maintenance.BATCH)
        lake.append(table, layers.as_load(parsed.where(theirs), "b"), maintenance.BATCH)
        lake.append(table, layers.as_load(parsed, "c"), maintenance.BATCH)
    layers.refresh(lake, layers.read_bronze(lake, layers.BRONZE_CLICKS), layers.read_bronze(lake, layers.BRONZE_ORDERS))
    return lake


def everything(lake):
    bronze = {table: rows(layers.read_bronze(lake, table)) for table in (layers.BRONZE_CLICKS, layers.BRONZE_ORDERS)}
    return bronze | {table: rows(df) for table, df in layers.published_tables(lake).items()}


def test_erased_user_is_gone_from_every_layer(spark, lake):
    before = everything(lake)
    reports = {r.table: r.extra.get("erased") for r in maintenance.erase_users(lake, ["u2"])[:2]}
    after = everything(lake)
    orders = {r[0] for r in before[layers.BRONZE_ORDERS] if r[1] == "u2" and r[0]}
    assert orders == {"o2", "o3"}
    assert after[layers.BRONZE_ORDERS] == [r for r in before[layers.BRONZE_ORDERS] if r[1] != "u2" and r[0] not in orders]
    assert after[layers.BRONZE_CLICKS] == [r for r in before[layers.BRONZE_CLICKS] if r[0] != "u2"]
    assert reports == {t: len(before[t]) - len(after[t]) for t in (layers.BRONZE_ORDERS, layers.BRONZE_CLICKS)}
    clicks = click_ops.distinct_clicks(layers.read_bronze(lake, layers.BRONZE_CLICKS))
    folded = order_ops.fold_orders(layers.read_bronze(lake, layers.BRONZE_ORDERS))
    assert after[layers.SILVER_CLICKS] == rows(clicks) and after[layers.SILVER_ORDERS] == rows(folded)
    assert after[layers.GOLD_SUMMARY] == rows(summary.user_summary(clicks, folded))

    for user in ("u2", "nobody", "U1"):
        maintenance.erase_users(lake, [user])
        assert everything(lake) == after


def test_backfill_adds_each_missing_event_once(spark, lake):
    before = rows(layers.read_bronze(lake, layers.BRONZE_ORDERS))
    new = [
        '{"order_id":"o1","status":"paid","timestamp":"2026-07-01T11:00:00+00:00"}',  # stored
        '{"order_id":"o1","status":"paid","timestamp":"2026-07-01T11:00:00Z"}',  # the same instant in other words
        '{"order_id":"o2","user_id":"u2","status":"placed","amount":50.0,"items":["c"],"timestamp":"2026-07-01T10:00:00+00:00"}',  # stored
        '{"order_id":"o2","user_id":"u2","status":"placed","amount":50.0,"items":[],"timestamp":"2026-07-01T10:00:00+00:00"}',
        '{"order_id":"o2","user_id":"u2","status":"placed","amount":50.0,"timestamp":"2026-07-01T10:00:00+00:00"}',
        '{"order_id":"o9"}', '{"order_id":"o9"}', '{"status":"paid"}', "not json", None,
    ]
    events = parse_orders(messages(spark, new))
    assert maintenance.backfill_orders(lake, events).rows_out == 4
    after = rows(layers.read_bronze(lake, layers.BRONZE_ORDERS))
    added = rows(events.where("order_id IS NOT NULL").distinct())
    assert after == sorted(before + [r for r in added if r not in before], key=str)
    assert maintenance.backfill_orders(lake, events).rows_out == 0
    assert rows(layers.read_bronze(lake, layers.BRONZE_ORDERS)) == after
