-- Silver clicks as a SQL model: rank the copies of each click (same five
-- text fields, NULL equal to NULL) by event time and keep the first.
-- A lone row_number() = 1 filter plans as a window group limit, applied
-- before the shuffle too, so a click with many copies moves one row per task.
WITH ranked AS (
    SELECT
        user_id,
        session_id,
        event_type,
        page,
        timestamp,
        event_time,
        row_number() OVER (
            PARTITION BY user_id, session_id, event_type, page, timestamp
            ORDER BY event_time NULLS FIRST
        ) AS copy_rank
    FROM {bronze_clicks}
)
SELECT user_id, session_id, event_type, page, timestamp, event_time
FROM ranked
WHERE copy_rank = 1
