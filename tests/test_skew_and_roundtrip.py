"""Hot groups stay distributed; publishing and parsing are exact inverses."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql import Window

from emporia import schemas
from emporia.functions.messages import encode_messages, parse_clicks, parse_orders, with_items_array
from emporia.functions.ordering import event_order
from emporia.operators import clicks as click_ops
from emporia.operators.sequence import number_within_groups
from emporia.plans import queries
from tests.conftest import table_dir


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_hot_group_numbering_equals_plain_window(spark):
    # One key holds most rows, NULL keys form a group, and ties are present.
    data = [("hot", i // 3, f"v{i % 5}") for i in range(300)] + [(None, i % 4, "n") for i in range(40)] + [
        ("cold", 1, "a"), ("cold", 1, "b"), ("cold", 0, None)]
    df = spark.createDataFrame(data, "k string, t int, v string")
    got = number_within_groups(df, ["k"], [F.col("t").asc_nulls_first()], F.floor(F.col("t") / 7))
    plain = df.withColumn("seq", F.row_number().over(
        Window.partitionBy("k").orderBy(F.col("t").asc_nulls_first(), F.col("v").asc_nulls_first())).cast("int"))
    assert rows(got) == rows(plain)


def test_order_event_sequence_equals_plain_window(spark):
    events = queries._bronze_orders(spark, table_dir("odd"))
    others = [F.col(c).asc_nulls_first() for c in events.columns if c != "order_id"]
    plain = events.withColumn("seq", F.row_number().over(Window.partitionBy("order_id").orderBy(*event_order(), *others)))
    assert rows(queries.order_event_sequence(spark, table_dir("odd"))) == rows(plain)


def test_copy_rank_chunks_large_groups(spark):
    data = [("u", "s", "e", "p", "t")] * 25 + [(None, None, None, None, None)] * 7 + [("x", "s", "e", "p", "t")]
    df = spark.createDataFrame(data, "user_id string, session_id string, event_type string, page string, timestamp string")
    df = df.withColumn("event_time", F.lit(None).cast("timestamp"))
    got = click_ops.copy_rank(df, chunk_rows=4)
    ranks = {}
    for r in got.collect():
        ranks.setdefault(r.user_id, []).append(r.copy_rank)
    assert sorted(ranks["u"]) == list(range(1, 26))
    assert sorted(ranks[None]) == list(range(1, 8))
    assert ranks["x"] == [1]


def test_click_publish_round_trip(spark):
    bronze = queries._bronze_clicks(spark, table_dir("odd"))
    published = encode_messages(bronze, "user_id", schemas.CLICK_FIELDS)
    assert rows(parse_clicks(published).drop("event_time")) == rows(
        bronze.filter("user_id IS NOT NULL").drop("event_time"))
    # event_time follows from the timestamp text, so it survives the trip.
    sf = queries._bronze_clicks(spark, table_dir("sf0.01"))
    assert rows(parse_clicks(encode_messages(sf, "user_id", schemas.CLICK_FIELDS))) == rows(
        sf.filter("user_id IS NOT NULL"))


def test_order_publish_round_trip(spark):
    bronze = with_items_array(queries._bronze_orders(spark, table_dir("sf0.01")))
    published = encode_messages(bronze, "order_id", schemas.ORDER_FIELDS)
    assert rows(parse_orders(published)) == rows(bronze.filter("order_id IS NOT NULL"))
    keys = {bytes(r.key).decode() for r in published.select("key").distinct().collect()}
    assert keys == {r.order_id for r in bronze.select("order_id").filter("order_id IS NOT NULL").distinct().collect()}


def test_malformed_and_replay_partition_every_message(spark):
    src = table_dir("odd")
    for kind, replay, bad, log in [("clicks", queries.replay_clicks, queries.malformed_click_messages, "click_messages"),
                                   ("orders", queries.replay_orders, queries.malformed_order_messages, "order_messages")]:
        total = spark.read.parquet(f"{src}/{log}.parquet").count()
        assert replay(spark, src).count() + bad(spark, src).count() == total, kind


def test_preview_rows_come_from_bronze(spark):
    from collections import Counter

    src = table_dir("odd")
    shown = Counter(map(tuple, queries.bronze_preview(spark, src).collect()))
    stored = Counter(map(tuple, queries._bronze_orders(spark, src).collect()))
    assert sum(shown.values()) == 20
    assert all(stored[row] >= n for row, n in shown.items())
