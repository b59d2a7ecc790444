-- Order events left after erasing user 1000 with all events of that user's orders.
SELECT * FROM bronze_order_events
WHERE user_id IS DISTINCT FROM '1000' AND (order_id IS NULL OR order_id NOT IN (
    SELECT order_id FROM bronze_order_events WHERE user_id = '1000' AND order_id IS NOT NULL
))
