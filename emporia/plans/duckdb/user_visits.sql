WITH known AS (SELECT * FROM silver_clicks WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
pauses AS (
    SELECT *, coalesce(event_time - lag(event_time) OVER w > INTERVAL 30 MINUTE, true) AS begins
    FROM known WINDOW w AS (PARTITION BY user_id ORDER BY event_time)
),
numbered AS (
    SELECT *, sum(begins::INT) OVER (PARTITION BY user_id ORDER BY event_time) AS visit FROM pauses
)
SELECT user_id, min(event_time) AS visit_start, max(event_time) AS visit_end, count(*) AS n_clicks,
    count(*) FILTER (WHERE event_type = 'checkout') > 0 AS reached_checkout
FROM numbered GROUP BY user_id, visit
