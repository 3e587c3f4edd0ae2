-- Outcome of every create row by the order's next row.
WITH o AS (
    SELECT order_id, event_type, event_time, seq,
           lead(event_type) OVER w AS next_type, lead(event_time) OVER w AS next_time,
           lead(seq) OVER w AS next_seq
    FROM order_events WINDOW w AS (PARTITION BY order_id ORDER BY event_time, seq)
), s AS (
    SELECT *, CASE WHEN next_seq IS NULL OR next_time >= event_time + 15 THEN 'timeout'
                   WHEN next_type = 'pay' THEN 'success' ELSE 'interrupted' END AS status
    FROM o WHERE event_type = 'create'
)
SELECT order_id, seq, event_time, status, next_seq,
       CASE WHEN status = 'success' THEN next_time - event_time END AS delay_seconds
FROM s
