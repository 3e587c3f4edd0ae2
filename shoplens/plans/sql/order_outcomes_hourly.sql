-- Creates per hour of creation by outcome.
WITH o AS (
    SELECT order_id, event_type, event_time, seq,
           lead(event_type) OVER w AS next_type, lead(event_time) OVER w AS next_time,
           lead(seq) OVER w AS next_seq
    FROM order_events WINDOW w AS (PARTITION BY order_id ORDER BY event_time, seq)
), s AS (
    SELECT event_time,
           CASE WHEN next_seq IS NULL OR next_time >= event_time + 15 THEN 'timeout'
                WHEN next_type = 'pay' THEN 'success' ELSE 'interrupted' END AS status
    FROM o WHERE event_type = 'create'
)
SELECT make_timestamp((event_time - event_time % 3600 + 3600) * 1000000) AS window_end,
       count(*) FILTER (WHERE status = 'success') AS success,
       count(*) FILTER (WHERE status = 'timeout') AS timeout,
       count(*) FILTER (WHERE status = 'interrupted') AS interrupted
FROM s GROUP BY 1
