"""Named jobs over a folder of input tables, each ``(spark, source_dir)``.

``source_dir`` holds the input tables as ``<name>.parquet``: the two topic
logs (``click_messages``, ``order_messages``) and the two bronze tables
(``bronze_clickstream``, ``bronze_order_events``). Jobs that write tables
write them to a fresh lakehouse under the session's warehouse and return
what they wrote, read back, so every result is the table a user would see.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emporia import schemas
from emporia.functions.messages import encode_messages, parse_clicks, parse_orders, with_items_array, with_items_text
from emporia.operators import clicks as click_ops
from emporia.operators import orders as order_ops
from emporia.operators import journeys, profile, quality, reports, summary
from emporia.operators.sequence import number_within_groups
from emporia.functions.ordering import event_order
from emporia.plans import layers, maintenance, models
from emporia.sources.tables import Lakehouse, read_source_table
from emporia.sources.topics import Topic, publish, source_topic
from emporia.streaming import ingest, state, tap

CLICK_LOG = "click_messages"
ORDER_LOG = "order_messages"
BRONZE_CLICK_TABLE = "bronze_clickstream"
BRONZE_ORDER_TABLE = "bronze_order_events"


def _bronze_clicks(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source_table(spark, source_dir, BRONZE_CLICK_TABLE)


def _bronze_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source_table(spark, source_dir, BRONZE_ORDER_TABLE)


def _click_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    return source_topic(source_dir, CLICK_LOG).read(spark)


def _order_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    return source_topic(source_dir, ORDER_LOG).read(spark)


def _silvers(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    return (
        click_ops.distinct_clicks(_bronze_clicks(spark, source_dir)),
        order_ops.fold_orders(_bronze_orders(spark, source_dir)),
    )


def _stored_silvers(spark: SparkSession, source_dir: str, job: str) -> tuple[DataFrame, DataFrame]:
    """Both silver tables written once, for jobs that read them several times."""
    lake = Lakehouse.for_run(spark, job)
    layers.silver_clicks(lake, _bronze_clicks(spark, source_dir))
    layers.silver_orders(lake, _bronze_orders(spark, source_dir))
    return layers.read_silver_clicks(lake), layers.read_silver_orders(lake)


def _stored_layers(spark: SparkSession, source_dir: str, job: str) -> dict[str, DataFrame]:
    """Silver and gold written once, by table name, for jobs that compare or check them."""
    lake = Lakehouse.for_run(spark, job)
    layers.silver_clicks(lake, _bronze_clicks(spark, source_dir))
    layers.silver_orders(lake, _bronze_orders(spark, source_dir))
    layers.gold(lake, layers.read_silver_clicks(lake), layers.read_silver_orders(lake))
    return layers.published_tables(lake)


# --- gold ------------------------------------------------------------------

def gold_user_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build silver from bronze in one plan and replace the gold table."""
    lake = Lakehouse.for_run(spark, "gold_user_summary")
    silver_clicks, silver_orders = _silvers(spark, source_dir)
    layers.gold(lake, silver_clicks, silver_orders)
    return lake.read(layers.GOLD_SUMMARY)


def user_summary_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """The SQL models: staging clicks and orders, then the gold summary."""
    lake = Lakehouse.for_run(spark, "user_summary_model")
    layers.sql_models(lake, _bronze_clicks(spark, source_dir), _bronze_orders(spark, source_dir))
    return lake.read(layers.GOLD_SUMMARY)


def clicks_per_user(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct clicks per user over every event type; NULL users are one group."""
    silver_clicks, _ = _silvers(spark, source_dir)
    return summary.clicks_per_user(silver_clicks)


def orders_per_user(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders of every status and their summed amount per user."""
    _, silver_orders = _silvers(spark, source_dir)
    return summary.orders_per_user(silver_orders)


def top_revenue_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 highest-revenue rows of the gold summary, ranked 1 to 20."""
    return summary.top_users(gold_user_summary(spark, source_dir), 20)


def user_summary_from_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Topic logs to gold: parse (malformed kept), write bronze, silver, gold."""
    lake = Lakehouse.for_run(spark, "user_summary_from_messages")
    lake.replace("bronze.clicks_from_log", parse_clicks(_click_messages(spark, source_dir)))
    lake.replace("bronze.orders_from_log", parse_orders(_order_messages(spark, source_dir)))
    layers.refresh(lake, lake.read("bronze.clicks_from_log"), lake.read("bronze.orders_from_log"))
    return lake.read(layers.GOLD_SUMMARY)


def full_history_user_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze tables plus the retained logs, overlapping, summarised together."""
    clicks = _bronze_clicks(spark, source_dir).unionByName(parse_clicks(_click_messages(spark, source_dir)))
    # Items stay JSON text through the fold (parsed once per order after it),
    # so only the smaller log side is converted.
    orders = _bronze_orders(spark, source_dir).unionByName(
        with_items_text(parse_orders(_order_messages(spark, source_dir)))
    )
    return summary.user_summary(click_ops.distinct_clicks(clicks), order_ops.fold_orders(orders))


# --- silver ----------------------------------------------------------------

def silver_clickstream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace silver clicks with the distinct clicks of bronze; return the table."""
    lake = Lakehouse.for_run(spark, "silver_clickstream")
    layers.silver_clicks(lake, _bronze_clicks(spark, source_dir))
    return layers.read_silver_clicks(lake)


def stg_clickstream_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """The SQL model of silver clicks, stored in the staging layer."""
    lake = Lakehouse.for_run(spark, "stg_clickstream_model")
    lake.replace(layers.STG_CLICKS, models.stg_clickstream(spark, _bronze_clicks(spark, source_dir)))
    return lake.read(layers.STG_CLICKS)


def silver_order_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace silver orders with the fold of bronze order events; return the table."""
    lake = Lakehouse.for_run(spark, "silver_order_state")
    layers.silver_orders(lake, _bronze_orders(spark, source_dir))
    return layers.read_silver_orders(lake)


def stg_orders_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """The SQL model of the order fold, stored in the staging layer."""
    lake = Lakehouse.for_run(spark, "stg_orders_model")
    lake.replace(layers.STG_ORDERS, models.stg_orders(spark, _bronze_orders(spark, source_dir)))
    return lake.read(layers.STG_ORDERS)


def upsert_order_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver from bronze, then the parsed order log merged in place."""
    lake = Lakehouse.for_run(spark, "upsert_order_state")
    layers.silver_orders(lake, _bronze_orders(spark, source_dir))
    layers.upsert_orders(lake, parse_orders(_order_messages(spark, source_dir)))
    return layers.read_silver_orders(lake)


def upsert_silver_clicks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver from bronze, then new distinct clicks of the log appended."""
    lake = Lakehouse.for_run(spark, "upsert_silver_clicks")
    layers.silver_clicks(lake, _bronze_clicks(spark, source_dir))
    layers.upsert_clicks(lake, parse_clicks(_click_messages(spark, source_dir)))
    return layers.read_silver_clicks(lake)


def refresh_lakehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """The scheduled refresh over bronze; returns the quality report."""
    lake = Lakehouse.for_run(spark, "refresh_lakehouse")
    return layers.refresh(lake, _bronze_clicks(spark, source_dir), _bronze_orders(spark, source_dir))


# --- bronze ----------------------------------------------------------------

def parse_click_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every click message as a bronze row; malformed ones as rows of NULLs."""
    return parse_clicks(_click_messages(spark, source_dir))


def parse_order_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order message as a bronze row; malformed ones as rows of NULLs."""
    return parse_orders(_order_messages(spark, source_dir))


def replay_clicks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild bronze clicks from the whole click log, without user-less messages."""
    lake = Lakehouse.for_run(spark, "replay_clicks")
    layers.replay(lake, source_topic(source_dir, CLICK_LOG), "clicks")
    return layers.read_bronze(lake, layers.BRONZE_CLICKS)


def replay_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild bronze order events from the whole order log, without id-less messages."""
    lake = Lakehouse.for_run(spark, "replay_orders")
    layers.replay(lake, source_topic(source_dir, ORDER_LOG), "orders")
    return layers.read_bronze(lake, layers.BRONZE_ORDERS)


def _stored_bronze_orders(spark: SparkSession, lake: Lakehouse, source_dir: str) -> None:
    events = layers.as_load(with_items_array(_bronze_orders(spark, source_dir)), "initial")
    lake.replace(layers.BRONZE_ORDERS, events, partition_by=maintenance.BATCH)


def backfill_bronze_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append to bronze the retained order messages it lacks; return bronze."""
    lake = Lakehouse.for_run(spark, "backfill_bronze_orders")
    _stored_bronze_orders(spark, lake, source_dir)
    maintenance.backfill_orders(lake, parse_orders(_order_messages(spark, source_dir)))
    return layers.read_bronze(lake, layers.BRONZE_ORDERS)


def erase_user_data(spark: SparkSession, source_dir: str, user_id: str = "1000") -> DataFrame:
    """Erase one user from every layer; return the order events that remain."""
    lake = Lakehouse.for_run(spark, "erase_user_data")
    _stored_bronze_orders(spark, lake, source_dir)
    lake.replace(layers.BRONZE_CLICKS, layers.as_load(_bronze_clicks(spark, source_dir), "initial"), partition_by=maintenance.BATCH)
    maintenance.erase_users(lake, [user_id])
    return with_items_text(layers.read_bronze(lake, layers.BRONZE_ORDERS))


def malformed_click_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw click messages a replay drops, written to a quarantine table."""
    lake = Lakehouse.for_run(spark, "malformed_click_messages")
    layers.quarantine(lake, source_topic(source_dir, CLICK_LOG), "clicks")
    return lake.read("quarantine.clicks_messages")


def malformed_order_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw order messages a replay drops, written to a quarantine table."""
    lake = Lakehouse.for_run(spark, "malformed_order_messages")
    layers.quarantine(lake, source_topic(source_dir, ORDER_LOG), "orders")
    return lake.read("quarantine.orders_messages")


def publish_click_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze clicks re-encoded as keyed JSON and written to a file sink."""
    lake = Lakehouse.for_run(spark, "publish_click_messages")
    outbox = Topic(path=lake.path("outbox.click_messages"), name="clickstream-events")
    publish(encode_messages(_bronze_clicks(spark, source_dir), "user_id", schemas.CLICK_FIELDS), outbox)
    return outbox.read(spark).select("key", "value")


def publish_order_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze order events re-encoded as sparse keyed JSON, items as arrays."""
    lake = Lakehouse.for_run(spark, "publish_order_messages")
    outbox = Topic(path=lake.path("outbox.order_messages"), name="order-events")
    events = with_items_array(_bronze_orders(spark, source_dir))
    publish(encode_messages(events, "order_id", schemas.ORDER_FIELDS), outbox)
    return outbox.read(spark).select("key", "value")


# --- quality and profiles --------------------------------------------------

def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The eight declared checks on silver and gold built from bronze."""
    return quality.quality_report(spark, _stored_layers(spark, source_dir, "quality_report"))


def column_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and NULLs per column of both bronze tables, plus all-NULL rows."""
    return profile.null_profile(BRONZE_CLICK_TABLE, _bronze_clicks(spark, source_dir)).unionByName(
        profile.null_profile(BRONZE_ORDER_TABLE, _bronze_orders(spark, source_dir))
    )


def bronze_order_id_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order ids stored in more than one bronze row, with their row counts."""
    return quality.repeated_values(_bronze_orders(spark, source_dir), "order_id", "n_rows")


def unknown_status_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current statuses outside the five known ones, with their order counts."""
    _, silver_orders = _silvers(spark, source_dir)
    return quality.unaccepted_values(silver_orders, "current_status", schemas.ORDER_STATUSES, "n_orders")


def bronze_event_type_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze click rows per event type, largest first."""
    return profile.frequencies(_bronze_clicks(spark, source_dir), "event_type", "event_count")


def bronze_status_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze order events per status, largest first."""
    return profile.frequencies(_bronze_orders(spark, source_dir), "status", "status_count")


def reconcile_profile_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each bronze frequency table adds up to the table's rows."""
    clicks = _bronze_clicks(spark, source_dir)
    orders = _bronze_orders(spark, source_dir)
    return profile.reconcile_breakdown(
        BRONZE_CLICK_TABLE, clicks, profile.frequencies(clicks, "event_type", "event_count"), "event_count"
    ).unionByName(
        profile.reconcile_breakdown(
            BRONZE_ORDER_TABLE, orders, profile.frequencies(orders, "status", "status_count"), "status_count"
        )
    )


def layer_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows at each layer, to see what dedup and folding removed."""
    bronze = {layers.BRONZE_CLICKS: _bronze_clicks(spark, source_dir), layers.BRONZE_ORDERS: _bronze_orders(spark, source_dir)}
    return profile.row_counts(spark, bronze | _stored_layers(spark, source_dir, "layer_row_counts"))


def bronze_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Any 20 bronze order rows, unchanged."""
    return profile.preview(with_items_text(_bronze_orders(spark, source_dir)), 20)


def gold_totals_reconcile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold totals of clicks, orders and revenue against silver."""
    return profile.gold_reconcile(*_stored_layers(spark, source_dir, "gold_totals_reconcile").values())


# --- click and order inspection --------------------------------------------

def click_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clicks stored more than once in bronze, with their copy counts."""
    return click_ops.duplicate_groups(_bronze_clicks(spark, source_dir))


def click_copy_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every bronze click numbered among its identical copies."""
    return click_ops.copy_rank(_bronze_clicks(spark, source_dir))


def order_event_sequence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every bronze order event numbered in its order's event order."""
    events = with_items_text(_bronze_orders(spark, source_dir))
    return number_within_groups(events, ["order_id"], event_order(), journeys.utc_day("event_time"))


def order_timespan(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last event time and event count per order."""
    return order_ops.order_timespan(_bronze_orders(spark, source_dir))


def order_current_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order's latest stated status."""
    return order_ops.current_status(_bronze_orders(spark, source_dir))


def order_placed_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order's user, amount and items from their earliest carriers."""
    return order_ops.placed_attributes(_bronze_orders(spark, source_dir))


def orphan_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose placed details never arrived."""
    return order_ops.orphan_orders(_bronze_orders(spark, source_dir))


# --- journeys and reports --------------------------------------------------

def order_last_click(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order with its user's last click before it."""
    return journeys.last_click_before_orders(*_stored_silvers(spark, source_dir, "order_last_click"))


def user_visits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clicks grouped into visits by pauses of more than 30 minutes."""
    return journeys.user_visits(_silvers(spark, source_dir)[0])


def daily_shop_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clicks, visitors, orders, buyers and revenue per day."""
    return reports.daily_shop_report(*_silvers(spark, source_dir))


def fulfilment_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Durations between order statuses, week by week."""
    return reports.fulfilment_times(_bronze_orders(spark, source_dir))


def bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products in the same orders, with their lift over chance."""
    return reports.bought_together(_silvers(spark, source_dir)[1])


# --- streaming -------------------------------------------------------------

def _stream_lake(spark: SparkSession, job: str) -> Lakehouse:
    return Lakehouse.for_run(spark, job)


def stream_ingest_clicks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drain the click log as a stream into bronze; return bronze's rows."""
    lake = _stream_lake(spark, "stream_ingest_clicks")
    ingest.ingest(lake, source_topic(source_dir, CLICK_LOG), "clicks", lake.scratch("ingest-clicks"))
    return ingest.read_bronze(lake, "clicks")


def stream_ingest_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drain the order log as a stream into bronze; return bronze's rows."""
    lake = _stream_lake(spark, "stream_ingest_orders")
    ingest.ingest(lake, source_topic(source_dir, ORDER_LOG), "orders", lake.scratch("ingest-orders"))
    return ingest.read_bronze(lake, "orders")


def load_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drain the click log into bronze, then list its loads and micro-batches."""
    lake = _stream_lake(spark, "load_history")
    ingest.ingest(lake, source_topic(source_dir, CLICK_LOG), "clicks", lake.scratch("ingest-clicks"))
    return ingest.load_history(lake, "clicks")


def micro_batch_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drain the click log into bronze, then report rows per micro-batch."""
    lake = _stream_lake(spark, "micro_batch_row_counts")
    ingest.ingest(lake, source_topic(source_dir, CLICK_LOG), "clicks", lake.scratch("ingest-clicks"))
    return ingest.micro_batch_row_counts(lake)


def raw_stream_tap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tap the click log as a stream and return every message as text."""
    lake = _stream_lake(spark, "raw_stream_tap")
    tap.tap(lake, source_topic(source_dir, CLICK_LOG), lake.scratch("tap"))
    return tap.read_tap(lake)


def stream_dedup_clicks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keep live silver clicks from the click log stream; return them."""
    lake = _stream_lake(spark, "stream_dedup_clicks")
    state.dedup_clicks(lake, source_topic(source_dir, CLICK_LOG), lake.scratch("dedup-clicks"))
    return state.read_live_clicks(lake)


def stream_order_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keep live orders current from the order log stream; return them."""
    lake = _stream_lake(spark, "stream_order_state")
    state.order_state(lake, source_topic(source_dir, ORDER_LOG), lake.scratch("order-state"))
    return state.read_live_orders(lake)


def stream_user_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Maintain the user summary from both log streams; return gold."""
    lake = _stream_lake(spark, "stream_user_summary")
    state.user_summary(
        lake,
        source_topic(source_dir, CLICK_LOG),
        source_topic(source_dir, ORDER_LOG),
        lake.scratch("summary-clicks"),
        lake.scratch("summary-orders"),
    )
    return lake.read(layers.GOLD_SUMMARY)


def stream_event_type_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running click counts per event type from the click log stream."""
    lake = _stream_lake(spark, "stream_event_type_counts")
    state.running_counts(lake, source_topic(source_dir, CLICK_LOG), "clicks", "event_type", "event_count",
                         "gold.event_type_counts", lake.scratch("event-type-counts"))
    return lake.read("gold.event_type_counts")


def stream_status_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running order-event counts per status from the order log stream."""
    lake = _stream_lake(spark, "stream_status_counts")
    state.running_counts(lake, source_topic(source_dir, ORDER_LOG), "orders", "status", "status_count",
                         "gold.status_counts", lake.scratch("status-counts"))
    return lake.read("gold.status_counts")


# --- added inspections -----------------------------------------------------

def late_event_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivery lag of both topic logs: how late events and re-sends arrive."""
    return profile.delivery_lag(_click_messages(spark, source_dir), "clicks").unionByName(
        profile.delivery_lag(_order_messages(spark, source_dir), "orders")
    )


def order_transition_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Status changes in bronze that break the order lifecycle."""
    return order_ops.transition_anomalies(_bronze_orders(spark, source_dir))
