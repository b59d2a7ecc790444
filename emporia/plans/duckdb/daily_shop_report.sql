WITH c AS (
    SELECT event_time::DATE AS day, count(*) AS total_clicks, count(DISTINCT user_id) AS visitors FROM silver_clicks GROUP BY 1
),
o AS (
    SELECT first_event_time::DATE AS day, count(*) AS total_orders, count(DISTINCT user_id) AS buyers,
        count(*) FILTER (WHERE current_status = 'cancelled') AS cancelled_orders,
        coalesce(sum(amount::DECIMAL(38, 10))::DOUBLE, 0.0) AS total_revenue
    FROM silver_orders GROUP BY 1
)
SELECT coalesce(c.day, o.day) AS day, coalesce(total_clicks, 0) AS total_clicks, coalesce(visitors, 0) AS visitors,
    coalesce(total_orders, 0) AS total_orders, coalesce(buyers, 0) AS buyers, coalesce(cancelled_orders, 0) AS cancelled_orders,
    coalesce(total_revenue, 0.0) AS total_revenue, coalesce(total_orders / nullif(total_clicks, 0), 0.0) AS conversion_rate
FROM c FULL JOIN o ON c.day IS NOT DISTINCT FROM o.day
