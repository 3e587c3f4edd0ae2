-- Failures whose directly preceding row of the account is a failure less
-- than 2 s earlier.
WITH o AS (
    SELECT user_id, ip, event_type, event_time, seq,
           lag(event_type) OVER w AS prev_type, lag(event_time) OVER w AS prev_time,
           lag(seq) OVER w AS prev_seq
    FROM login_events WINDOW w AS (PARTITION BY user_id ORDER BY event_time, seq)
)
SELECT user_id, ip, event_time, seq, prev_seq FROM o
WHERE event_type = 'fail' AND prev_type = 'fail' AND event_time - prev_time < 2
