"""Table-writing jobs: replay, refresh, upserts and their failure modes."""

from __future__ import annotations

import os

import pytest

from emporia.functions.messages import parse_clicks, parse_orders
from emporia.operators import orders as order_ops
from emporia.operators import quality
from emporia.plans import layers
from emporia.sources.tables import Lakehouse
from emporia.sources.topics import Topic
from tests.fixtures import CLICK_LINES, ORDER_LINES, messages


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture()
def lake(spark, scratch_dir):
    return Lakehouse(spark, os.path.join(scratch_dir, "lake"))


def test_refresh_twice_gives_identical_tables(spark, lake):
    clicks, orders = parse_clicks(messages(spark, CLICK_LINES)), parse_orders(messages(spark, ORDER_LINES))
    first = rows(layers.refresh(lake, clicks, orders))
    tables = {k: rows(v) for k, v in layers.published_tables(lake).items()}
    second = rows(layers.refresh(lake, clicks, orders))
    assert first == second
    assert tables == {k: rows(v) for k, v in layers.published_tables(lake).items()}


def test_refresh_from_empty_bronze_empties_tables(spark, lake):
    clicks, orders = parse_clicks(messages(spark, CLICK_LINES)), parse_orders(messages(spark, ORDER_LINES))
    layers.refresh(lake, clicks, orders)
    layers.refresh(lake, clicks.limit(0), orders.limit(0))
    assert all(df.count() == 0 for df in layers.published_tables(lake).values())


def test_failing_check_keeps_tables_and_can_raise(spark, lake):
    clicks, orders = parse_clicks(messages(spark, CLICK_LINES)), parse_orders(messages(spark, ORDER_LINES))
    with pytest.raises(quality.QualityCheckFailed):
        layers.refresh(lake, clicks, orders, raise_on_failure=True)
    assert lake.read(layers.GOLD_SUMMARY).count() == 6
    report = lake.read("quality.report").filter("failures > 0").count()
    assert report > 0


def test_replay_from_missing_source_leaves_bronze(spark, lake, scratch_dir):
    folder = os.path.join(scratch_dir, "log")
    messages(spark, CLICK_LINES).write.parquet(folder)
    layers.replay(lake, Topic(path=folder), "clicks")
    before = rows(layers.read_bronze(lake, layers.BRONZE_CLICKS))
    with pytest.raises(Exception):
        layers.replay(lake, Topic(path=os.path.join(scratch_dir, "missing")), "clicks")
    assert rows(layers.read_bronze(lake, layers.BRONZE_CLICKS)) == before
    assert len(before) == 5


def test_late_placed_event_fills_order(spark, lake):
    without_o4_placed = parse_orders(messages(spark, ORDER_LINES))
    layers.silver_orders(lake, without_o4_placed)
    # The late placed event of o4 arrives after its shipped update.
    late = parse_orders(messages(spark, [
        '{"order_id":"o4","user_id":"u7","status":"placed","amount":12.5,"items":["z"],'
        '"timestamp":"2026-07-01T09:00:00+00:00"}'
    ]))
    layers.upsert_orders(lake, late)
    o4 = layers.read_silver_orders(lake).filter("order_id = 'o4'").collect()[0]
    assert (o4.user_id, o4.amount, o4.items, o4.current_status) == ("u7", 12.5, ["z"], "shipped")
    everything = without_o4_placed.unionByName(late)
    assert rows(layers.read_silver_orders(lake)) == rows(order_ops.fold_orders(everything))
    layers.upsert_orders(lake, late)
    assert rows(layers.read_silver_orders(lake)) == rows(order_ops.fold_orders(everything))


def test_upsert_clicks_is_idempotent(spark, lake):
    old = parse_clicks(messages(spark, CLICK_LINES[:3]))
    new = parse_clicks(messages(spark, CLICK_LINES))
    layers.silver_clicks(lake, old)
    layers.upsert_clicks(lake, new)
    once = rows(layers.read_silver_clicks(lake))
    layers.upsert_clicks(lake, new)
    assert rows(layers.read_silver_clicks(lake)) == once
    assert len(once) == 5


def test_upsert_after_empty_first_batch(spark, lake):
    events = parse_orders(messages(spark, ORDER_LINES))
    layers.upsert_orders(lake, events.limit(0))
    layers.upsert_orders(lake, events)
    assert rows(layers.read_silver_orders(lake)) == rows(order_ops.fold_orders(events))


def test_catalog_registration_serves_sql(spark, scratch_dir):
    lake = Lakehouse(spark, os.path.join(scratch_dir, "cataloged"), catalog=True)
    clicks, orders = parse_clicks(messages(spark, CLICK_LINES)), parse_orders(messages(spark, ORDER_LINES))
    layers.refresh(lake, clicks, orders)
    assert spark.sql("SELECT count(*) AS n FROM gold.user_summary").first().n == 6
    assert spark.sql("SELECT count(*) AS n FROM silver.order_events").first().n == 6
    layers.refresh(lake, clicks.limit(0), orders.limit(0))
    assert spark.sql("SELECT count(*) AS n FROM gold.user_summary").first().n == 0
    assert "gold" in [d.name for d in spark.catalog.listDatabases()]


def test_rebuilt_orders_absorb_their_updates(spark, lake):
    events = parse_orders(messages(spark, ORDER_LINES))
    old, new = events.where("status != 'paid'"), events.where("status = 'paid' OR status IS NULL")
    layers.silver_orders(lake, old)
    layers.upsert_orders(lake, new)
    assert rows(layers.read_silver_orders(lake)) == rows(order_ops.fold_orders(events))
    layers.silver_orders(lake, old)
    assert rows(layers.read_silver_orders(lake)) == rows(order_ops.fold_orders(old))


def test_command_line_replay_and_refresh(spark, scratch_dir):
    from emporia.__main__ import main

    log = os.path.join(scratch_dir, "orders-log")
    messages(spark, ORDER_LINES).write.parquet(log)
    clicks = os.path.join(scratch_dir, "clicks-log")
    messages(spark, CLICK_LINES).write.parquet(clicks)
    lake_root = os.path.join(scratch_dir, "cli-lake")
    main(["--lake", lake_root, "replay", "--log", log, "--kind", "orders"])
    main(["--lake", lake_root, "replay", "--log", clicks, "--kind", "clicks"])
    main(["--lake", lake_root, "refresh"])
    lake = Lakehouse(spark, lake_root)
    assert lake.read(layers.GOLD_SUMMARY).count() == 5


def test_command_line_models_and_inspection(spark, scratch_dir, capsys):
    from emporia.__main__ import main

    log, clicks = os.path.join(scratch_dir, "orders-log"), os.path.join(scratch_dir, "clicks-log")
    messages(spark, ORDER_LINES).write.parquet(log)
    messages(spark, CLICK_LINES).write.parquet(clicks)
    lake_args = ["--lake", os.path.join(scratch_dir, "orc-lake"), "--format", "orc"]
    main([*lake_args, "replay", "--log", log, "--kind", "orders"])
    main([*lake_args, "replay", "--log", clicks, "--kind", "clicks"])
    main([*lake_args, "models"])
    lake = Lakehouse(spark, lake_args[1], format="orc")
    assert lake.read(layers.GOLD_SUMMARY).count() == 5
    capsys.readouterr()
    main([*lake_args, "inspect", "--table", layers.BRONZE_ORDERS, "--rows", "3", "--count-by", "status"])
    printed = capsys.readouterr().out
    assert f"{layers.BRONZE_ORDERS}: {lake.read(layers.BRONZE_ORDERS).count()} rows" in printed
    assert "order_id" in printed and "n_rows" in printed


def test_every_layer_is_the_same_in_another_file_format(spark, scratch_dir):
    clicks, orders = parse_clicks(messages(spark, CLICK_LINES)), parse_orders(messages(spark, ORDER_LINES))
    found = []
    for file_format in ("parquet", "orc"):
        lake = Lakehouse(spark, os.path.join(scratch_dir, file_format), format=file_format)
        layers.refresh(lake, clicks, orders.where("status = 'placed'"))
        layers.upsert_orders(lake, orders)
        layers.upsert_clicks(lake, clicks)
        found.append([rows(layers.read_silver_clicks(lake)), rows(layers.read_silver_orders(lake)), rows(lake.read(layers.GOLD_SUMMARY))])
    assert found[0] == found[1] and all(found[0])
