"""Streaming ingest and stateful streams over file-backed topic logs."""

from __future__ import annotations

import os

import pytest

from emporia.functions.messages import parse_clicks, parse_orders
from emporia.operators import clicks as click_ops
from emporia.operators import orders as order_ops
from emporia.operators import summary
from emporia.plans import layers
from emporia.sources.tables import Lakehouse
from emporia.sources.topics import Topic
from emporia.streaming import ingest, state, tap
from tests.fixtures import CLICK_LINES, ORDER_LINES, messages, write_log


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture()
def lake(spark, scratch_dir):
    return Lakehouse(spark, os.path.join(scratch_dir, "lake"))


def test_ingest_two_files_equals_batch_parse(spark, lake, scratch_dir):
    log = messages(spark, CLICK_LINES)
    folder = write_log(log, os.path.join(scratch_dir, "clicks"), 2)
    topic = Topic(path=folder, max_files_per_trigger=1)
    ckpt = os.path.join(scratch_dir, "ckpt")
    _, writer = ingest.ingest(lake, topic, "clicks", ckpt)
    assert rows(ingest.read_bronze(lake, "clicks")) == rows(parse_clicks(log))
    history = ingest.load_history(lake, "clicks").collect()
    assert len(history) == 2 and sum(r.n_rows for r in history) == len(CLICK_LINES)
    assert sorted(writer.counts) == [0, 1]
    logged = ingest.micro_batch_row_counts(lake).collect()
    assert sorted((r.batch_id, r.n_rows) for r in logged) == sorted(writer.counts.items())

    # A restart with nothing new adds nothing.
    ingest.ingest(lake, topic, "clicks", ckpt)
    assert ingest.read_bronze(lake, "clicks").count() == len(CLICK_LINES)

    # A new file is read once, on the next start.
    extra = messages(spark, CLICK_LINES[:2]).selectExpr("msg_offset + 100 AS msg_offset", "partition_id", "topic",
                                                        "key", "value", "publish_time")
    extra.write.mode("append").parquet(folder)
    ingest.ingest(lake, topic, "clicks", ckpt)
    assert ingest.read_bronze(lake, "clicks").count() == len(CLICK_LINES) + 2


def test_retried_batch_replaces_itself(spark, lake, scratch_dir):
    log = messages(spark, ORDER_LINES)
    writer = ingest.bronze_writer(lake, "orders", ingest.load_id_for(lake, os.path.join(scratch_dir, "c")))
    first, second = log.filter("msg_offset < 5"), log.filter("msg_offset >= 5")
    for batch_id, batch in enumerate([first, second]):
        writer(batch, batch_id)
        writer(batch, batch_id)
    assert rows(ingest.read_bronze(lake, "orders")) == rows(parse_orders(log))


def test_new_checkpoint_keeps_earlier_loads(spark, lake, scratch_dir):
    log = messages(spark, CLICK_LINES)
    folder = write_log(log, os.path.join(scratch_dir, "clicks"), 1)
    ingest.ingest(lake, Topic(path=folder), "clicks", os.path.join(scratch_dir, "ckpt-a"))
    ingest.ingest(lake, Topic(path=folder), "clicks", os.path.join(scratch_dir, "ckpt-b"))
    history = ingest.load_history(lake, "clicks").collect()
    assert len({r.load_id for r in history}) == 2
    assert ingest.read_bronze(lake, "clicks").count() == 2 * len(CLICK_LINES)


def test_stream_dedup_and_order_state_equal_batch(spark, lake, scratch_dir):
    clicks = messages(spark, CLICK_LINES + CLICK_LINES[:3])
    orders = messages(spark, ORDER_LINES)
    click_topic = Topic(path=write_log(clicks, os.path.join(scratch_dir, "c"), 3), max_files_per_trigger=1)
    order_topic = Topic(path=write_log(orders, os.path.join(scratch_dir, "o"), 3), max_files_per_trigger=1)
    state.dedup_clicks(lake, click_topic, os.path.join(scratch_dir, "k0"))
    assert rows(state.read_live_clicks(lake)) == rows(click_ops.distinct_clicks(parse_clicks(clicks)))
    state.user_summary(lake, click_topic, order_topic, os.path.join(scratch_dir, "k1"), os.path.join(scratch_dir, "k2"))
    assert rows(state.read_live_orders(lake)) == rows(order_ops.fold_orders(parse_orders(orders)))
    silver_clicks = click_ops.distinct_clicks(parse_clicks(clicks))
    expected = summary.user_summary(silver_clicks, order_ops.fold_orders(parse_orders(orders)))
    assert rows(lake.read(layers.GOLD_SUMMARY)) == rows(expected)
    # A restart with nothing new leaves gold as it is.
    state.user_summary(lake, click_topic, order_topic, os.path.join(scratch_dir, "k1"), os.path.join(scratch_dir, "k2"))
    assert rows(lake.read(layers.GOLD_SUMMARY)) == rows(expected)


def test_running_counts(spark, lake, scratch_dir):
    log = messages(spark, ORDER_LINES)
    topic = Topic(path=write_log(log, os.path.join(scratch_dir, "o"), 2), max_files_per_trigger=1)
    state.running_counts(lake, topic, "orders", "status", "status_count", "gold.status_counts",
                         os.path.join(scratch_dir, "k"))
    got = {r.status: r.status_count for r in lake.read("gold.status_counts").collect()}
    assert got == {"paid": 3, "placed": 3, None: 2, "cancelled": 1, "shipped": 1, "refunded": 1}


def test_raw_tap_decodes_every_message(spark, lake, scratch_dir):
    lines = CLICK_LINES + [b"\xff\xfe\x00garbage", None]
    topic = Topic(path=write_log(messages(spark, lines), os.path.join(scratch_dir, "c"), 2), max_files_per_trigger=1)
    tap.tap(lake, topic, os.path.join(scratch_dir, "k"), print_rows=2)
    values = sorted((r.value for r in tap.read_tap(lake).collect()), key=str)
    expected = sorted((x.decode("utf-8", "replace") if isinstance(x, bytes) else x for x in lines), key=str)
    assert values == expected


def test_dirty_log_split_and_restarted_equals_batch(spark, lake, scratch_dir):
    from pyspark.sql import functions as F

    from tests.conftest import table_dir

    log = spark.read.parquet(os.path.join(table_dir("odd"), "click_messages.parquet"))
    offsets = sorted(r.msg_offset for r in log.select("msg_offset").collect())
    cuts = [offsets[0], offsets[len(offsets) // 10], offsets[len(offsets) // 2], offsets[-1] + 1]
    folder = os.path.join(scratch_dir, "log")
    parts = [log.filter((F.col("msg_offset") >= lo) & (F.col("msg_offset") < hi)) for lo, hi in zip(cuts, cuts[1:])]
    # First start sees two uneven files, the restart a third one.
    for part in parts[:2]:
        part.coalesce(1).write.mode("append").parquet(folder)
    topic = Topic(path=folder, max_files_per_trigger=1)
    ckpt = os.path.join(scratch_dir, "ckpt")
    ingest.ingest(lake, topic, "clicks", ckpt)
    parts[2].repartition(3).write.mode("append").parquet(folder)
    ingest.ingest(lake, topic, "clicks", ckpt)
    assert rows(ingest.read_bronze(lake, "clicks")) == rows(parse_clicks(log))
    history = ingest.load_history(lake, "clicks").collect()
    assert len({r.load_id for r in history}) == 1 and sum(r.n_rows for r in history) == log.count()


def test_console_tap_runs_and_prints(spark, lake, scratch_dir):
    topic = Topic(path=write_log(messages(spark, CLICK_LINES), os.path.join(scratch_dir, "c"), 2),
                  max_files_per_trigger=1)
    query = tap.console_tap(lake, topic, os.path.join(scratch_dir, "k"), print_rows=3)
    assert query.lastProgress is not None
    assert sum(p["numInputRows"] for p in query.recentProgress) == len(CLICK_LINES)


def test_stream_reads_a_log_stored_as_a_folder(spark, lake, scratch_dir):
    path = write_log(messages(spark, CLICK_LINES), os.path.join(scratch_dir, "clicks.parquet"), 3)
    query = tap.console_tap(lake, Topic(path=path), os.path.join(scratch_dir, "k"), print_rows=3)
    assert sum(p["numInputRows"] for p in query.recentProgress) == len(CLICK_LINES)


def test_continuous_summary_follows_each_micro_batch(spark, lake, scratch_dir):
    clicks = messages(spark, CLICK_LINES)
    orders = messages(spark, ORDER_LINES)
    click_topic = Topic(path=write_log(clicks, os.path.join(scratch_dir, "c"), 2), max_files_per_trigger=1)
    order_topic = Topic(path=write_log(orders, os.path.join(scratch_dir, "o"), 2), max_files_per_trigger=1)
    queries = state.user_summary(lake, click_topic, order_topic, os.path.join(scratch_dir, "k1"),
                                 os.path.join(scratch_dir, "k2"), processing_time="1 second")
    try:
        for q in queries:
            q.processAllAvailable()
        for q in queries:
            q.processAllAvailable()
    finally:
        for q in queries:
            q.stop()
    expected = summary.user_summary(click_ops.distinct_clicks(parse_clicks(clicks)),
                                    order_ops.fold_orders(parse_orders(orders)))
    assert rows(lake.read(layers.GOLD_SUMMARY)) == rows(expected)


def test_kafka_columns_map_to_the_log_layout(spark):
    import datetime as dt

    # A made-up frame shaped like Spark's Kafka source output.
    kafka_rows = spark.createDataFrame(
        [(bytearray(b"k"), bytearray(b"{}"), "t", 2, 7, dt.datetime(2026, 7, 1), 0)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int",
    )
    mapped = Topic._from_kafka(kafka_rows)
    assert mapped.columns == ["msg_offset", "partition_id", "topic", "key", "value", "publish_time"]
    assert (mapped.first().msg_offset, mapped.first().partition_id) == (7, 2)


def test_live_ingest_skips_the_backlog_and_misses_nothing_after(spark, lake, scratch_dir):
    log = messages(spark, ORDER_LINES + ORDER_LINES)  # partitions 0 to 2, offsets 0 to 21
    folder, checkpoint = os.path.join(scratch_dir, "o"), os.path.join(scratch_dir, "k")
    log.where("msg_offset < 7").write.parquet(folder)
    topic = Topic(path=folder)
    ingest.ingest_live(lake, topic, "orders", checkpoint)
    assert ingest.read_bronze(lake, "orders").count() == 0

    # Later messages count even in a partition that is new or has no number.
    odd = log.where("msg_offset = 8").selectExpr("msg_offset", "int(null) partition_id", "topic", "key", "value", "publish_time")
    log.where("msg_offset BETWEEN 7 AND 15 AND msg_offset != 8").union(odd).write.mode("append").parquet(folder)
    ingest.ingest_live(lake, topic, "orders", checkpoint)
    assert rows(ingest.read_bronze(lake, "orders")) == rows(parse_orders(log.where("msg_offset BETWEEN 7 AND 15")))

    # What arrives while the ingest is stopped is read on the next start, once.
    log.where("msg_offset > 15").write.mode("append").parquet(folder)
    for _ in range(2):
        ingest.ingest_live(lake, topic, "orders", checkpoint)
        assert rows(ingest.read_bronze(lake, "orders")) == rows(parse_orders(log.where("msg_offset >= 7")))


def test_first_start_that_fails_keeps_its_position(spark, lake, scratch_dir):
    log = messages(spark, ORDER_LINES)
    folder, checkpoint = os.path.join(scratch_dir, "o"), os.path.join(scratch_dir, "k")
    log.where("msg_offset < 4").write.parquet(folder)
    topic = Topic(path=folder, starting_offsets="latest")
    topic.read_stream(spark, checkpoint)  # the position is stored, but no query ever ran
    log.where("msg_offset >= 4").write.mode("append").parquet(folder)
    ingest.ingest_live(lake, topic, "orders", checkpoint)
    assert rows(ingest.read_bronze(lake, "orders")) == rows(parse_orders(log.where("msg_offset >= 4")))


def test_a_log_without_offsets_has_no_latest_position(spark, scratch_dir):
    log = messages(spark, ORDER_LINES[:2]).selectExpr(
        "bigint(null) msg_offset", "partition_id", "topic", "key", "value", "publish_time")
    log.write.parquet(os.path.join(scratch_dir, "o"))
    with pytest.raises(ValueError, match="no latest position"):
        Topic(path=os.path.join(scratch_dir, "o"), starting_offsets="latest").read_stream(spark, os.path.join(scratch_dir, "k"))


class FailingLake(Lakehouse):
    """Stops in the middle of its n-th write: part of the rows are stored, then an error ends the query."""

    def fail_at(self, write: int) -> None:
        self.left = write

    def _next(self, name, df, write):
        self.left -= 1
        if self.left == 0:
            write(name, df.limit(1))
            raise OSError("interrupted")
        return write(name, df)

    def overwrite_partitions(self, name, df, partition_by):
        return self._next(name, df, lambda n, d: Lakehouse.overwrite_partitions(self, n, d, partition_by))

    def replace(self, name, df, partition_by=()):
        return self._next(name, df, lambda n, d: Lakehouse.replace(self, n, d, partition_by))


@pytest.mark.parametrize("write", [1, 3])
@pytest.mark.parametrize("stream", ["clicks", "orders", "totals", "counts"])
def test_an_interrupted_write_loses_nothing(spark, scratch_dir, stream, write):
    from pyspark.errors import StreamingQueryException

    lines = ORDER_LINES if stream == "orders" else CLICK_LINES + CLICK_LINES[:3]
    log = messages(spark, lines)
    topic = Topic(path=write_log(log, os.path.join(scratch_dir, "log"), 3), max_files_per_trigger=1)
    lake, checkpoint = FailingLake(spark, os.path.join(scratch_dir, "lake")), os.path.join(scratch_dir, "k")
    clicks = click_ops.distinct_clicks(parse_clicks(log))
    run, read, expected = {
        "clicks": (state.dedup_clicks, state.read_live_clicks, clicks),
        "orders": (state.order_state, state.read_live_orders, order_ops.fold_orders(parse_orders(log))),
        "totals": (state.user_clicks, state.read_user_clicks, summary.clicks_per_user(clicks)),
        "counts": (lambda lake, topic, k: state.running_counts(lake, topic, "clicks", "page", "n", "gold.pages", k),
                   lambda lake: lake.read("gold.pages"), parse_clicks(log).groupBy("page").count()),
    }[stream]
    lake.fail_at(write)
    with pytest.raises(StreamingQueryException, match="interrupted"):
        run(lake, topic, checkpoint)
    lake.fail_at(0)
    run(lake, topic, checkpoint)
    assert rows(read(lake)) == rows(expected)
