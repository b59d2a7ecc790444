SELECT o.order_id, o.user_id, o.amount, o.first_event_time AS order_time,
    c.event_time AS click_time, c.session_id, c.event_type, c.page
FROM silver_orders o LEFT JOIN LATERAL (
    SELECT * FROM silver_clicks k
    WHERE k.user_id = o.user_id AND k.event_time <= o.first_event_time
    ORDER BY event_time DESC, session_id DESC NULLS LAST, event_type DESC NULLS LAST, page DESC NULLS LAST,
        "timestamp" DESC NULLS LAST
    LIMIT 1
) c ON true
