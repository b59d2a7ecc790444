"""Order fold: a sparse change log of order events into one row per order.

An order's ``placed`` event carries user, amount and items; later events
carry only order id, status and time, and any of them may arrive late or
twice. Events are ordered by event time (NULL first), then status rank.
Each attribute comes from the earliest event where it is not NULL, the
status from the latest, and the first event time is unknown (NULL) as soon
as one event's time is.

The fold is written as a *mergeable state*: every event becomes a partial
state, and states combine with min, max and or, which are associative,
commutative and idempotent. Hence

* the batch fold is one ``groupBy(order_id)`` whose map-side partial step
  shrinks hot orders (even a flood of NULL order ids) before the shuffle;
* folding new events into stored state gives the same rows as refolding
  everything, and applying the same events twice changes nothing;
* a streaming aggregation over the same expressions yields the same state.

Ties that remain after (time, rank) are broken by the value itself, so the
result never depends on delivery order or partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporia.functions.messages import with_items_array
from emporia.functions.ordering import status_rank

STATE = "_fold"

# Fields of the partial state, in order.
_PICKS = ["user_pick", "amount_pick", "items_pick", "status_pick"]


def _pick(value: Column, name: str) -> Column:
    order_key = [F.col("event_time").alias("t"), status_rank("status").alias("rank")]
    return F.when(value.isNotNull(), F.struct(*order_key, value.alias("v"))).alias(name)


def event_states(events: DataFrame) -> DataFrame:
    """Each event as a partial state keyed by ``order_id``.

    ``items`` may be an array or its stored JSON text; it is parsed later,
    once per order, rather than once per event.
    """
    return events.select(
        "order_id",
        _pick(F.col("user_id"), "user_pick"),
        _pick(F.col("amount"), "amount_pick"),
        _pick(F.col("items"), "items_pick"),
        _pick(F.col("status"), "status_pick"),
        F.col("event_time").isNull().alias("has_null_time"),
        F.col("event_time").alias("min_time"),
        F.col("event_time").alias("max_time"),
    )


def merge_aggregates() -> list[Column]:
    """Aggregates that combine partial states into one state per order."""
    return [
        F.min("user_pick").alias("user_pick"),
        F.min("amount_pick").alias("amount_pick"),
        F.min("items_pick").alias("items_pick"),
        F.max("status_pick").alias("status_pick"),
        F.bool_or("has_null_time").alias("has_null_time"),
        F.min("min_time").alias("min_time"),
        F.max("max_time").alias("max_time"),
    ]


def merge_states(states: DataFrame) -> DataFrame:
    """Combine partial states (from events or stored rows) per order."""
    return states.groupBy("order_id").agg(*merge_aggregates())


def finalize(states: DataFrame, keep_state: bool = False) -> DataFrame:
    """Merged states to silver order rows.

    With ``keep_state`` the state is kept as a ``_fold`` struct beside the
    row, which is what an incremental merge needs later.
    """
    out = [
        F.col("order_id"),
        F.col("user_pick.v").alias("user_id"),
        F.col("status_pick.v").alias("current_status"),
        F.col("amount_pick.v").alias("amount"),
        F.col("items_pick.v").alias("items"),
        F.when(~F.col("has_null_time"), F.col("min_time")).alias("first_event_time"),
        F.col("max_time").alias("last_event_time"),
    ]
    if keep_state:
        states = array_items_state(states)
        out.append(F.struct(*_PICKS, "has_null_time", "min_time", "max_time").alias(STATE))
    return with_items_array(states.select(*out))


def fold_orders(events: DataFrame, keep_state: bool = False) -> DataFrame:
    """Silver order state: one row per order id (NULL ids form one order)."""
    return finalize(merge_states(event_states(events)), keep_state=keep_state)


def stored_states(silver_with_state: DataFrame) -> DataFrame:
    """Partial states recovered from silver rows written with ``keep_state``."""
    return silver_with_state.select("order_id", f"{STATE}.*")


def array_items_state(states: DataFrame) -> DataFrame:
    """Give ``items_pick`` an array value, parsing stored JSON text.

    Bronze keeps items as JSON text and the fold compares that text; stored
    and streamed state always holds the parsed array.
    """
    if not isinstance(states.schema["items_pick"].dataType["v"].dataType, T.StringType):
        return states
    parsed = F.when(
        F.col("items_pick").isNotNull(),
        F.struct(
            F.col("items_pick.t").alias("t"),
            F.col("items_pick.rank").alias("rank"),
            F.from_json(F.col("items_pick.v"), "array<string>").alias("v"),
        ),
    )
    return states.withColumn("items_pick", parsed)


def merge_events_into(silver_with_state: DataFrame, events: DataFrame) -> DataFrame:
    """Fold new events into existing order state.

    Equals ``fold_orders`` over all old and new events together: untouched
    orders keep their rows, touched orders are refolded from their state
    and their new events only.
    """
    old = array_items_state(stored_states(silver_with_state))
    new = array_items_state(event_states(events))
    return finalize(merge_states(old.unionByName(new)), keep_state=True)


def order_timespan(events: DataFrame) -> DataFrame:
    """First and last event time and event count per order.

    The first time is NULL when any event's time is unknown; the last is the
    latest known time.
    """
    return events.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.when(~F.bool_or(F.col("event_time").isNull()), F.min("event_time")).alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
    )


def current_status(events: DataFrame) -> DataFrame:
    """Status of each order's latest event that carries one, unvalidated."""
    states = event_states(events).groupBy("order_id").agg(F.max("status_pick").alias("status_pick"))
    return states.select("order_id", F.col("status_pick.v").alias("current_status"))


def placed_attributes(events: DataFrame) -> DataFrame:
    """User, amount and items per order, each from its earliest carrier."""
    states = event_states(events).groupBy("order_id").agg(
        F.min("user_pick").alias("user_pick"),
        F.min("amount_pick").alias("amount_pick"),
        F.min("items_pick").alias("items_pick"),
    )
    return with_items_array(
        states.select(
            "order_id",
            F.col("user_pick.v").alias("user_id"),
            F.col("amount_pick.v").alias("amount"),
            F.col("items_pick.v").alias("items"),
        )
    )


def orphan_orders(events: DataFrame) -> DataFrame:
    """Orders whose placed details never arrived: folded user is NULL.

    One aggregation computes the fold together with the event count and
    whether any event says exactly ``placed``.
    """
    states = event_states(events).withColumn("is_placed", F.col("status_pick.v") == F.lit("placed"))
    folded = states.groupBy("order_id").agg(
        F.min("user_pick").alias("user_pick"),
        F.max("status_pick").alias("status_pick"),
        F.count(F.lit(1)).alias("n_events"),
        F.coalesce(F.bool_or("is_placed"), F.lit(False)).alias("has_placed"),
    )
    return folded.filter(F.col("order_id").isNotNull() & F.col("user_pick").isNull()).select(
        "order_id", F.col("status_pick.v").alias("current_status"), "n_events", "has_placed"
    )


# Status changes an order may make; any other change between two different
# statuses breaks the lifecycle.
ALLOWED_TRANSITIONS = [
    ("placed", "paid"),
    ("paid", "shipped"),
    ("shipped", "delivered"),
    ("placed", "cancelled"),
    ("paid", "cancelled"),
    ("shipped", "cancelled"),
]


def transition_anomalies(events: DataFrame) -> DataFrame:
    """Consecutive status changes of an order that break the lifecycle.

    Events without a known time are left out, since their place among the
    others is unknown. A repeated status (a re-sent event) is not a change.
    Orders without an id are not orders and are left out.
    """
    from pyspark.sql import Window

    from emporia.functions.ordering import event_order

    known = events.where("order_id IS NOT NULL AND status IS NOT NULL AND event_time IS NOT NULL")
    in_order = Window.partitionBy("order_id").orderBy(*event_order())
    pairs = known.select(
        "order_id",
        F.row_number().over(in_order).alias("seq"),
        F.lag("status").over(in_order).alias("from_status"),
        F.col("status").alias("to_status"),
        F.lag("event_time").over(in_order).alias("from_time"),
        F.col("event_time").alias("to_time"),
    )
    allowed = F.lit(False)
    for a, b in ALLOWED_TRANSITIONS:
        allowed = allowed | ((F.col("from_status") == F.lit(a)) & (F.col("to_status") == F.lit(b)))
    return pairs.where((F.col("from_status") != F.col("to_status")) & ~allowed)
