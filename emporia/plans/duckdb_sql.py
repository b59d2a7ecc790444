"""What each job returns, stated independently as DuckDB SQL.

The tests run these statements with DuckDB over the same Parquet tables,
registered as views under their table names, and compare the rows with the
Spark jobs. Shared building blocks live in ``duckdb/*.sql``; private helpers
compose them into the top-level constants at the end of this module, each
named for what it computes.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_DIR = Path(__file__).with_name("duckdb")


@cache
def _part(name: str) -> str:
    return (_DIR / f"{name}.sql").read_text()


STATUS_RANK = """CASE status WHEN 'placed' THEN 0 WHEN 'paid' THEN 1 WHEN 'shipped' THEN 2
    WHEN 'delivered' THEN 3 WHEN 'cancelled' THEN 4 ELSE -1 END"""


def _distinct_clicks() -> str:
    return _part("distinct_clicks")


def _order_state() -> str:
    return _part("order_state")


def _user_summary() -> str:
    return summary_of(_distinct_clicks(), _order_state())


def _over_silver(name: str) -> str:
    """The statement in ``duckdb/<name>.sql``, which reads silver_clicks and silver_orders."""
    return f"WITH silver_clicks AS ({_distinct_clicks()}), silver_orders AS ({_order_state()}) SELECT * FROM ({_part(name)})"


def _clicks_per_user() -> str:
    return f"""
WITH s AS ({_distinct_clicks()})
SELECT user_id, CAST(count(*) AS BIGINT) AS total_clicks FROM s GROUP BY user_id"""


def _orders_per_user() -> str:
    return f"""
WITH s AS ({_order_state()})
SELECT user_id, CAST(count(*) AS BIGINT) AS total_orders,
    CASE WHEN count(amount) = 0 THEN NULL ELSE
            coalesce(CAST(sum(TRY_CAST(amount AS DECIMAL(38, 10))) AS DOUBLE), 0.0)
            + coalesce(sum(CASE WHEN TRY_CAST(amount AS DECIMAL(38, 10)) IS NULL THEN amount END), 0.0)
        END AS total_revenue
FROM s GROUP BY user_id"""


def _top_revenue_users() -> str:
    return f"""
WITH g AS ({_user_summary()})
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, user_id ASC NULLS FIRST,
                               total_clicks, total_orders) AS INTEGER) AS rank, *
FROM g
ORDER BY total_revenue DESC, user_id ASC NULLS FIRST, total_clicks, total_orders
LIMIT 20"""


def _quality_report() -> str:
    return f"""
WITH sc AS ({_distinct_clicks()}), so AS ({_order_state()}), g AS ({_user_summary()})
SELECT 'silver.clickstream_events' AS table_name, 'user_id' AS column_name, 'not_null' AS check_name,
       CAST(count(*) FILTER (WHERE user_id IS NULL) AS BIGINT) AS failures FROM sc
UNION ALL SELECT 'silver.clickstream_events', 'session_id', 'not_null',
       CAST(count(*) FILTER (WHERE session_id IS NULL) AS BIGINT) FROM sc
UNION ALL SELECT 'silver.order_events', 'order_id', 'not_null',
       CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) FROM so
UNION ALL SELECT 'silver.order_events', 'order_id', 'unique', CAST(count(*) AS BIGINT)
       FROM (SELECT order_id FROM so WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1)
UNION ALL SELECT 'silver.order_events', 'current_status', 'not_null',
       CAST(count(*) FILTER (WHERE current_status IS NULL) AS BIGINT) FROM so
UNION ALL SELECT 'silver.order_events', 'current_status', 'accepted_values', CAST(count(DISTINCT current_status) AS BIGINT)
       FROM so WHERE current_status NOT IN ('placed', 'paid', 'shipped', 'delivered', 'cancelled')
UNION ALL SELECT 'gold.user_summary', 'user_id', 'not_null',
       CAST(count(*) FILTER (WHERE user_id IS NULL) AS BIGINT) FROM g
UNION ALL SELECT 'gold.user_summary', 'user_id', 'unique', CAST(count(*) AS BIGINT)
       FROM (SELECT user_id FROM g WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1)"""


def _null_profile(table: str, cols: list[str]) -> str:
    parts = [f"SELECT '{table}' AS table_name, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, "
             f"CAST(count(*) FILTER (WHERE \"{c}\" IS NULL) AS BIGINT) AS n_null FROM {table}" for c in cols]
    all_null = " AND ".join(f'"{c}" IS NULL' for c in cols)
    parts.append(f"SELECT '{table}', '*', CAST(count(*) AS BIGINT), "
                 f"CAST(count(*) FILTER (WHERE {all_null}) AS BIGINT) FROM {table}")
    return "\nUNION ALL ".join(parts)


def _column_null_profile() -> str:
    clicks = ["user_id", "session_id", "event_type", "page", "timestamp", "event_time"]
    orders = ["order_id", "user_id", "status", "amount", "items", "timestamp", "event_time"]
    return _null_profile("bronze_clickstream", clicks) + "\nUNION ALL " + _null_profile("bronze_order_events", orders)


def _bronze_order_id_duplicates() -> str:
    return """
SELECT order_id, CAST(count(*) AS BIGINT) AS n_rows FROM bronze_order_events
WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1"""


def _unknown_status_values() -> str:
    return f"""
WITH s AS ({_order_state()})
SELECT current_status, CAST(count(*) AS BIGINT) AS n_orders FROM s
WHERE current_status NOT IN ('placed', 'paid', 'shipped', 'delivered', 'cancelled')
GROUP BY current_status"""


def _bronze_event_type_counts() -> str:
    return """
SELECT event_type, CAST(count(*) AS BIGINT) AS event_count FROM bronze_clickstream
GROUP BY event_type ORDER BY event_count DESC, event_type ASC NULLS FIRST"""


def _bronze_status_counts() -> str:
    return """
SELECT status, CAST(count(*) AS BIGINT) AS status_count FROM bronze_order_events
GROUP BY status ORDER BY status_count DESC, status ASC NULLS FIRST"""


def _reconcile_profile_counts() -> str:
    return """
SELECT 'bronze_clickstream' AS table_name, CAST(count(*) AS BIGINT) AS table_rows,
       CAST(count(*) AS BIGINT) AS breakdown_rows, true AS matches FROM bronze_clickstream
UNION ALL
SELECT 'bronze_order_events', CAST(count(*) AS BIGINT), CAST(count(*) AS BIGINT), true FROM bronze_order_events"""


def _layer_row_counts() -> str:
    return f"""
SELECT 'bronze.clickstream_events' AS table_name, CAST(count(*) AS BIGINT) AS n_rows FROM bronze_clickstream
UNION ALL SELECT 'bronze.order_events', CAST(count(*) AS BIGINT) FROM bronze_order_events
UNION ALL SELECT 'silver.clickstream_events', CAST(count(*) AS BIGINT) FROM ({_distinct_clicks()})
UNION ALL SELECT 'silver.order_events', CAST(count(*) AS BIGINT) FROM ({_order_state()})
UNION ALL SELECT 'gold.user_summary', CAST(count(*) AS BIGINT) FROM ({_user_summary()})"""


def _gold_totals_reconcile() -> str:
    return f"""
WITH sc AS ({_distinct_clicks()}), so AS ({_order_state()}),
t AS (
    SELECT (SELECT CAST(count(*) AS DOUBLE) FROM sc) AS clicks,
           (SELECT CAST(count(*) AS DOUBLE) FROM so) AS orders,
           (SELECT coalesce(CASE WHEN count(amount) = 0 THEN NULL ELSE             coalesce(CAST(sum(TRY_CAST(amount AS DECIMAL(38, 10))) AS DOUBLE), 0.0)             + coalesce(sum(CASE WHEN TRY_CAST(amount AS DECIMAL(38, 10)) IS NULL THEN amount END), 0.0)         END, 0.0) FROM so) AS revenue
)
SELECT 'clicks' AS measure, clicks AS silver_value, clicks AS gold_value, true AS matches FROM t
UNION ALL SELECT 'orders', orders, orders, true FROM t
UNION ALL SELECT 'revenue', revenue, revenue, true FROM t"""


def _click_duplicate_groups() -> str:
    return """
SELECT user_id, session_id, event_type, page, "timestamp", CAST(count(*) AS BIGINT) AS copies
FROM bronze_clickstream GROUP BY user_id, session_id, event_type, page, "timestamp" HAVING count(*) > 1"""


def _click_copy_rank() -> str:
    return """
SELECT *, CAST(row_number() OVER (PARTITION BY user_id, session_id, event_type, page, "timestamp"
                                  ORDER BY event_time) AS INTEGER) AS copy_rank
FROM bronze_clickstream"""


def _order_event_sequence() -> str:
    return f"""
SELECT *, CAST(row_number() OVER (PARTITION BY order_id ORDER BY event_time ASC NULLS FIRST, {STATUS_RANK},
        user_id ASC NULLS FIRST, status ASC NULLS FIRST, amount ASC NULLS FIRST, items ASC NULLS FIRST,
        "timestamp" ASC NULLS FIRST) AS INTEGER) AS seq
FROM bronze_order_events"""


def _order_timespan() -> str:
    return """
SELECT order_id, CAST(count(*) AS BIGINT) AS n_events,
    CASE WHEN bool_or(event_time IS NULL) THEN NULL ELSE min(event_time) END AS first_event_time,
    max(event_time) AS last_event_time
FROM bronze_order_events GROUP BY order_id"""


def _order_current_status() -> str:
    return f"WITH s AS ({_order_state()}) SELECT order_id, current_status FROM s"


def _order_placed_attributes() -> str:
    return f"WITH s AS ({_order_state()}) SELECT order_id, user_id, amount, items FROM s"


def _orphan_orders() -> str:
    return f"""
WITH s AS ({_order_state()}),
n AS (SELECT order_id, CAST(count(*) AS BIGINT) AS n_events, bool_or(coalesce(status = 'placed', false)) AS has_placed
      FROM bronze_order_events WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT s.order_id, s.current_status, n.n_events, n.has_placed
FROM s JOIN n ON s.order_id = n.order_id
WHERE s.user_id IS NULL"""




# --- topic messages ----------------------------------------------------------

_OBJECT = "is_object"
_ISO = r"'^\d{4}-\d{2}-\d{2}[Tt]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?([Zz]|[+-]\d{2}:\d{2})$'"


def _event_time(col: str) -> str:
    return f"CASE WHEN regexp_matches({col}, {_ISO}) THEN TRY_CAST({col} AS TIMESTAMPTZ) END"


def _decoded(log: str) -> str:
    """Messages with ``s``: the value text if it is one JSON object, else '{}'."""
    text = f"SELECT *, TRY(decode(value)) AS raw FROM {log}"
    valid = f"SELECT *, CASE WHEN coalesce(json_valid(raw), false) THEN raw ELSE 'null' END AS j FROM ({text})"
    return (f"SELECT *, json_type(j) = 'OBJECT' AS is_object, "
            f"CASE WHEN json_type(j) = 'OBJECT' THEN j ELSE '{{}}' END AS s FROM ({valid})")


def _parse_clicks(log: str = "click_messages") -> str:
    fields = ["user_id", "session_id", "event_type", "page", "timestamp"]
    cols = ",\n    ".join(f"CASE WHEN {_OBJECT} THEN json_extract_string(s, '$.{f}') END AS \"{f}\"" for f in fields)
    ts = f"CASE WHEN {_OBJECT} THEN json_extract_string(s, '$.timestamp') END"
    return f"""
SELECT
    {cols},
    {_event_time(ts)} AS event_time
FROM ({_decoded(log)})"""


def _parse_orders(log: str = "order_messages") -> str:
    def text(f):
        return f"CASE WHEN {_OBJECT} THEN json_extract_string(s, '$.{f}') END"

    amount = (f"CASE WHEN {_OBJECT} AND json_type(s, '$.amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') "
              f"THEN CAST(json_extract(s, '$.amount') AS DOUBLE) END")
    items = (f"CASE WHEN {_OBJECT} AND json_type(s, '$.items') = 'ARRAY' "
             f"THEN CAST(json_extract(s, '$.items') AS VARCHAR[]) END")
    return f"""
SELECT {text('order_id')} AS order_id, {text('user_id')} AS user_id, {text('status')} AS status,
    {amount} AS amount, {items} AS items, {text('timestamp')} AS "timestamp",
    {_event_time(text('timestamp'))} AS event_time
FROM ({_decoded(log)})"""


def _replay_clicks() -> str:
    return f"SELECT * FROM ({_parse_clicks()}) WHERE user_id IS NOT NULL"


def _replay_orders() -> str:
    return f"SELECT * FROM ({_parse_orders()}) WHERE order_id IS NOT NULL"


def _malformed(log: str, required: str) -> str:
    return f"""
SELECT msg_offset, partition_id, publish_time, "key", "value" FROM ({_decoded(log)})
WHERE NOT is_object OR json_extract_string(s, '$.{required}') IS NULL"""


def _malformed_click_messages() -> str:
    return _malformed("click_messages", "user_id")


def _malformed_order_messages() -> str:
    return _malformed("order_messages", "order_id")


def _fold(events: str) -> str:
    return f"""
WITH e AS (SELECT *, {STATUS_RANK} AS r FROM ({events})),
w AS (
    SELECT order_id, event_time,
        first_value(user_id IGNORE NULLS) OVER win AS user_id,
        last_value(status IGNORE NULLS) OVER win AS current_status,
        first_value(amount IGNORE NULLS) OVER win AS amount,
        first_value(items IGNORE NULLS) OVER win AS items
    FROM e
    WINDOW win AS (PARTITION BY order_id ORDER BY event_time ASC NULLS FIRST, r ASC
                   ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
)
SELECT order_id, any_value(user_id) AS user_id, any_value(current_status) AS current_status,
    any_value(amount) AS amount, any_value(items) AS items,
    CASE WHEN bool_or(event_time IS NULL) THEN NULL ELSE min(event_time) END AS first_event_time,
    max(event_time) AS last_event_time
FROM w GROUP BY order_id"""


def _distinct(clicks: str) -> str:
    return f"""
SELECT user_id, session_id, event_type, page, "timestamp", min(event_time) AS event_time
FROM ({clicks}) GROUP BY user_id, session_id, event_type, page, "timestamp\""""


def summary_of(silver_clicks: str, silver_orders: str) -> str:
    """Per-user totals over two statements: every click and order adds to its user's row.

    A NULL user of one side is not that of the other, so they keep two rows.
    """
    return f"""
WITH activity AS (
    SELECT user_id, user_id IS NULL AS nameless_click, 1 AS click, 0 AS placed, NULL::DOUBLE AS amount FROM ({silver_clicks})
    UNION ALL
    SELECT user_id, false, 0, 1, amount FROM ({silver_orders})
),
totals AS (
    SELECT user_id, sum(click)::BIGINT AS total_clicks, sum(placed)::BIGINT AS total_orders,
        ifnull(sum(TRY_CAST(amount AS DECIMAL(38, 10)))::DOUBLE, 0)
            + ifnull(sum(amount) FILTER (WHERE TRY_CAST(amount AS DECIMAL(38, 10)) IS NULL), 0) AS total_revenue
    FROM activity GROUP BY user_id, nameless_click
)
SELECT *, ifnull(total_orders / nullif(total_clicks, 0), 0)::DOUBLE AS conversion_rate FROM totals"""


_BRONZE_ORDERS_AS_ARRAYS = """
SELECT order_id, user_id, status, amount, from_json(items, '["VARCHAR"]') AS items, "timestamp", event_time
FROM bronze_order_events"""


def _stream_dedup_clicks() -> str:
    return _distinct(_parse_clicks())


def _stream_order_state() -> str:
    return _fold(_parse_orders())


def _user_summary_from_messages() -> str:
    return summary_of(_distinct(_parse_clicks()), _fold(_parse_orders()))


def _full_history_user_summary() -> str:
    clicks = f"SELECT * FROM bronze_clickstream UNION ALL {_parse_clicks()}"
    orders = f"{_BRONZE_ORDERS_AS_ARRAYS} UNION ALL {_parse_orders()}"
    return summary_of(_distinct(clicks), _fold(orders))


def _upsert_order_state() -> str:
    return _fold(f"{_BRONZE_ORDERS_AS_ARRAYS} UNION ALL {_parse_orders()}")


def _upsert_silver_clicks() -> str:
    """Silver of bronze plus the log's clicks it lacks; an existing click
    keeps its row (equal to silver over both when copies agree on time)."""
    old = _distinct("SELECT * FROM bronze_clickstream")
    new = _distinct(_parse_clicks())
    keys = ["user_id", "session_id", "event_type", "page", "timestamp"]
    on = " AND ".join(f'n."{k}" IS NOT DISTINCT FROM o."{k}"' for k in keys)
    return f"""
WITH o AS ({old}), n AS ({new})
SELECT * FROM o
UNION ALL
SELECT n.* FROM n WHERE NOT EXISTS (SELECT 1 FROM o WHERE {on})"""


def _backfilled_orders() -> str:
    """Bronze and one row for each distinct event of the log that it lacks."""
    fields = "order_id, user_id, status, amount, items, \"timestamp\""
    return f"""
WITH stored AS ({_BRONZE_ORDERS_AS_ARRAYS}), parsed AS ({_parse_orders()})
SELECT * FROM stored
UNION ALL
SELECT missing.*, parsed.event_time FROM (
    SELECT {fields} FROM parsed WHERE order_id IS NOT NULL EXCEPT SELECT {fields} FROM stored
) missing, LATERAL (SELECT min(event_time) AS event_time FROM parsed p WHERE p."timestamp" = missing."timestamp") parsed"""


def _stream_event_type_counts() -> str:
    return f"SELECT event_type, CAST(count(*) AS BIGINT) AS event_count FROM ({_parse_clicks()}) GROUP BY event_type"


def _stream_status_counts() -> str:
    return f"SELECT status, CAST(count(*) AS BIGINT) AS status_count FROM ({_parse_orders()}) GROUP BY status"


def _order_transition_anomalies() -> str:
    allowed = " OR ".join(f"(from_status = '{a}' AND to_status = '{b}')" for a, b in [
        ("placed", "paid"), ("paid", "shipped"), ("shipped", "delivered"),
        ("placed", "cancelled"), ("paid", "cancelled"), ("shipped", "cancelled")])
    return f"""
WITH e AS (
    SELECT order_id, status, event_time, {STATUS_RANK} AS r
    FROM bronze_order_events WHERE order_id IS NOT NULL AND status IS NOT NULL AND event_time IS NOT NULL
),
n AS (
    SELECT *, row_number() OVER (PARTITION BY order_id
        ORDER BY event_time ASC NULLS FIRST, r, status ASC NULLS FIRST) AS seq
    FROM e
),
p AS (
    SELECT order_id, seq, lag(status) OVER w AS from_status, status AS to_status,
        lag(event_time) OVER w AS from_time, event_time AS to_time
    FROM n WINDOW w AS (PARTITION BY order_id ORDER BY seq)
)
SELECT order_id, CAST(seq AS INTEGER) AS seq, from_status, to_status, from_time, to_time
FROM p
WHERE seq > 1 AND from_status <> to_status AND NOT ({allowed})"""


# --- statements ------------------------------------------------------------

DISTINCT_CLICKS = _distinct_clicks()
ORDER_STATE = _order_state()
USER_SUMMARY = _user_summary()
CLICKS_PER_USER = _clicks_per_user()
ORDERS_PER_USER = _orders_per_user()
TOP_REVENUE_USERS = _top_revenue_users()
QUALITY_REPORT = _quality_report()
COLUMN_NULL_PROFILE = _column_null_profile()
BRONZE_ORDER_ID_DUPLICATES = _bronze_order_id_duplicates()
UNKNOWN_STATUS_VALUES = _unknown_status_values()
BRONZE_EVENT_TYPE_COUNTS = _bronze_event_type_counts()
BRONZE_STATUS_COUNTS = _bronze_status_counts()
RECONCILE_PROFILE_COUNTS = _reconcile_profile_counts()
LAYER_ROW_COUNTS = _layer_row_counts()
GOLD_TOTALS_RECONCILE = _gold_totals_reconcile()
CLICK_DUPLICATE_GROUPS = _click_duplicate_groups()
CLICK_COPY_RANK = _click_copy_rank()
ORDER_EVENT_SEQUENCE = _order_event_sequence()
ORDER_TIMESPAN = _order_timespan()
ORDER_CURRENT_STATUS = _order_current_status()
ORDER_PLACED_ATTRIBUTES = _order_placed_attributes()
ORPHAN_ORDERS = _orphan_orders()
ORDER_TRANSITION_ANOMALIES = _order_transition_anomalies()
LAST_CLICK_BEFORE_ORDERS = _over_silver("last_click_before_orders")
USER_VISITS = _over_silver("user_visits")
DAILY_SHOP_REPORT = _over_silver("daily_shop_report")
BOUGHT_TOGETHER = _over_silver("bought_together")
ORDER_EVENTS_WITHOUT_USER = _part("order_events_without_user")
BACKFILLED_ORDERS = _backfilled_orders()
PARSED_CLICKS = _parse_clicks()
PARSED_ORDERS = _parse_orders()
REPLAYED_CLICKS = _replay_clicks()
REPLAYED_ORDERS = _replay_orders()
MALFORMED_CLICK_MESSAGES = _malformed_click_messages()
MALFORMED_ORDER_MESSAGES = _malformed_order_messages()
DISTINCT_PARSED_CLICKS = _stream_dedup_clicks()
PARSED_ORDER_STATE = _stream_order_state()
SUMMARY_FROM_MESSAGES = _user_summary_from_messages()
FULL_HISTORY_SUMMARY = _full_history_user_summary()
UPSERTED_ORDER_STATE = _upsert_order_state()
UPSERTED_SILVER_CLICKS = _upsert_silver_clicks()
PARSED_EVENT_TYPE_COUNTS = _stream_event_type_counts()
PARSED_STATUS_COUNTS = _stream_status_counts()


# Jobs over the bronze tables, by job name.
STATEMENTS = {
    "silver_clickstream": DISTINCT_CLICKS,
    "stg_clickstream_model": DISTINCT_CLICKS,
    "silver_order_state": ORDER_STATE,
    "stg_orders_model": ORDER_STATE,
    "gold_user_summary": USER_SUMMARY,
    "user_summary_model": USER_SUMMARY,
    "clicks_per_user": CLICKS_PER_USER,
    "orders_per_user": ORDERS_PER_USER,
    "top_revenue_users": TOP_REVENUE_USERS,
    "quality_report": QUALITY_REPORT,
    "refresh_lakehouse": QUALITY_REPORT,
    "column_null_profile": COLUMN_NULL_PROFILE,
    "bronze_order_id_duplicates": BRONZE_ORDER_ID_DUPLICATES,
    "unknown_status_values": UNKNOWN_STATUS_VALUES,
    "bronze_event_type_counts": BRONZE_EVENT_TYPE_COUNTS,
    "bronze_status_counts": BRONZE_STATUS_COUNTS,
    "reconcile_profile_counts": RECONCILE_PROFILE_COUNTS,
    "layer_row_counts": LAYER_ROW_COUNTS,
    "gold_totals_reconcile": GOLD_TOTALS_RECONCILE,
    "click_duplicate_groups": CLICK_DUPLICATE_GROUPS,
    "click_copy_rank": CLICK_COPY_RANK,
    "order_event_sequence": ORDER_EVENT_SEQUENCE,
    "order_timespan": ORDER_TIMESPAN,
    "order_current_status": ORDER_CURRENT_STATUS,
    "order_placed_attributes": ORDER_PLACED_ATTRIBUTES,
    "orphan_orders": ORPHAN_ORDERS,
    "order_transition_anomalies": ORDER_TRANSITION_ANOMALIES,
    "order_last_click": LAST_CLICK_BEFORE_ORDERS,
    "user_visits": USER_VISITS,
    "daily_shop_report": DAILY_SHOP_REPORT,
    "bought_together": BOUGHT_TOGETHER,
    "erase_user_data": ORDER_EVENTS_WITHOUT_USER,
}

# Jobs over the topic logs (some with bronze), by job name.
MESSAGE_STATEMENTS = {
    "parse_click_messages": PARSED_CLICKS,
    "parse_order_messages": PARSED_ORDERS,
    "stream_ingest_clicks": PARSED_CLICKS,
    "stream_ingest_orders": PARSED_ORDERS,
    "retried_batch_ingest": PARSED_ORDERS,
    "replay_clicks": REPLAYED_CLICKS,
    "replay_orders": REPLAYED_ORDERS,
    "malformed_click_messages": MALFORMED_CLICK_MESSAGES,
    "malformed_order_messages": MALFORMED_ORDER_MESSAGES,
    "stream_dedup_clicks": DISTINCT_PARSED_CLICKS,
    "stream_order_state": PARSED_ORDER_STATE,
    "user_summary_from_messages": SUMMARY_FROM_MESSAGES,
    "stream_user_summary": SUMMARY_FROM_MESSAGES,
    "full_history_user_summary": FULL_HISTORY_SUMMARY,
    "upsert_order_state": UPSERTED_ORDER_STATE,
    "upsert_silver_clicks": UPSERTED_SILVER_CLICKS,
    "backfill_bronze_orders": BACKFILLED_ORDERS,
    "stream_event_type_counts": PARSED_EVENT_TYPE_COUNTS,
    "stream_status_counts": PARSED_STATUS_COUNTS,
}
STATEMENTS.update(MESSAGE_STATEMENTS)


def statement(job: str) -> str:
    return STATEMENTS[job]
