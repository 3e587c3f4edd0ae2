-- Creates paid within 15 s (success) or timed out; interrupted ones dropped.
WITH o AS (
    SELECT order_id, event_type, event_time, seq,
           lead(event_type) OVER w AS next_type, lead(event_time) OVER w AS next_time,
           lead(seq) OVER w AS next_seq
    FROM order_events WINDOW w AS (PARTITION BY order_id ORDER BY event_time, seq)
)
SELECT order_id, seq, event_time,
       CASE WHEN next_seq IS NULL OR next_time >= event_time + 15 THEN 'timeout'
            ELSE 'success' END AS status
FROM o
WHERE event_type = 'create'
  AND (next_seq IS NULL OR next_time >= event_time + 15 OR next_type = 'pay')
