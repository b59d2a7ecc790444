-- Silver orders as a SQL model: fold each order's events into its current
-- state in one aggregation. Events order by event time (NULL first), then
-- by status rank; each pick keeps (time, rank, value) so that min / max
-- select the earliest or latest carrier and break remaining ties by value.
-- items arrive as JSON array text and are parsed once per order.
WITH events AS (
    SELECT
        order_id,
        user_id,
        status,
        amount,
        items,
        event_time,
        CASE status
            WHEN 'placed' THEN 0
            WHEN 'paid' THEN 1
            WHEN 'shipped' THEN 2
            WHEN 'delivered' THEN 3
            WHEN 'cancelled' THEN 4
            ELSE -1
        END AS status_rank
    FROM {bronze_orders}
),
folded AS (
    SELECT
        order_id,
        min(CASE WHEN user_id IS NOT NULL THEN named_struct('t', event_time, 'rank', status_rank, 'v', user_id) END) AS user_pick,
        max(CASE WHEN status IS NOT NULL THEN named_struct('t', event_time, 'rank', status_rank, 'v', status) END) AS status_pick,
        min(CASE WHEN amount IS NOT NULL THEN named_struct('t', event_time, 'rank', status_rank, 'v', amount) END) AS amount_pick,
        min(CASE WHEN items IS NOT NULL THEN named_struct('t', event_time, 'rank', status_rank, 'v', items) END) AS items_pick,
        bool_or(event_time IS NULL) AS has_null_time,
        min(event_time) AS min_time,
        max(event_time) AS max_time
    FROM events
    GROUP BY order_id
)
SELECT
    order_id,
    user_pick.v AS user_id,
    status_pick.v AS current_status,
    amount_pick.v AS amount,
    from_json(items_pick.v, 'array<string>') AS items,
    CASE WHEN has_null_time THEN NULL ELSE min_time END AS first_event_time,
    max_time AS last_event_time
FROM folded
