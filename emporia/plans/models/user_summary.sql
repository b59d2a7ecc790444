-- Gold user summary as a SQL model. Each click and each order is one line of
-- activity, and a user's row adds up their lines, so one aggregation does all.
-- Clicks without a user and orders without one are kept in separate rows.
-- Amounts are summed as exact decimals, those too large for one as doubles.
WITH activity AS (
    SELECT user_id, user_id IS NULL AS nameless_click, 1 AS click, 0 AS placed, CAST(NULL AS DOUBLE) AS amount
    FROM {silver_clicks}
    UNION ALL
    SELECT user_id, false, 0, 1, amount
    FROM {silver_orders}
),
totals AS (
    SELECT
        user_id,
        sum(click) AS total_clicks,
        sum(placed) AS total_orders,
        ifnull(CAST(sum(TRY_CAST(amount AS DECIMAL(38, 10))) AS DOUBLE), 0D)
            + ifnull(sum(amount) FILTER (WHERE TRY_CAST(amount AS DECIMAL(38, 10)) IS NULL), 0D) AS total_revenue
    FROM activity
    GROUP BY user_id, nameless_click
)
SELECT user_id, total_clicks, total_orders, total_revenue, ifnull(try_divide(total_orders, total_clicks), 0D) AS conversion_rate
FROM totals
