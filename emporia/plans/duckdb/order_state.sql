-- Current state per order: events ordered by time (NULL first) then status
-- rank; first non-NULL user, amount, items; last non-NULL status.
WITH e AS (
    SELECT *,
        CASE status WHEN 'placed' THEN 0 WHEN 'paid' THEN 1 WHEN 'shipped' THEN 2
                    WHEN 'delivered' THEN 3 WHEN 'cancelled' THEN 4 ELSE -1 END AS r
    FROM bronze_order_events
),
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
SELECT order_id,
    any_value(user_id) AS user_id,
    any_value(current_status) AS current_status,
    any_value(amount) AS amount,
    from_json(any_value(items), '["VARCHAR"]') AS items,
    CASE WHEN bool_or(event_time IS NULL) THEN NULL ELSE min(event_time) END AS first_event_time,
    max(event_time) AS last_event_time
FROM w
GROUP BY order_id
