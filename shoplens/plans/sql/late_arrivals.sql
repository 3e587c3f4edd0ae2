-- Rows behind the greatest event time of earlier-arrived rows, per log.
WITH a AS (
    SELECT 'login_events' AS source, seq, event_time FROM login_events
    UNION ALL SELECT 'order_events', seq, event_time FROM order_events
    UNION ALL SELECT 'receipt_events', seq, event_time FROM receipt_events
), m AS (
    SELECT *, max(event_time) OVER (PARTITION BY source ORDER BY seq
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before
    FROM a
)
SELECT source, seq, event_time, max_before, max_before - event_time AS lag_seconds
FROM m WHERE event_time < max_before
