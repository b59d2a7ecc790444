-- Distinct clicks of bronze on the five text fields, NULL equal to NULL.
SELECT user_id, session_id, event_type, page, "timestamp", min(event_time) AS event_time
FROM bronze_clickstream
GROUP BY user_id, session_id, event_type, page, "timestamp"
