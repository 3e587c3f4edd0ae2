-- Greedy failure bursts per account, walked row by row with a recursive CTE:
-- a failure joins the open burst when it is at most 2 s after the burst's
-- first failure, otherwise it opens a new burst.
WITH RECURSIVE f AS (
    SELECT user_id, ip, event_time, seq,
           row_number() OVER (PARTITION BY user_id ORDER BY event_time, seq) AS rn
    FROM login_events WHERE event_type = 'fail'
), walk(user_id, rn, anchor_rn, anchor_time) AS (
    SELECT user_id, rn, rn, event_time FROM f WHERE rn = 1
    UNION ALL
    SELECT f.user_id, f.rn,
           CASE WHEN f.event_time <= walk.anchor_time + 2 THEN walk.anchor_rn ELSE f.rn END,
           CASE WHEN f.event_time <= walk.anchor_time + 2 THEN walk.anchor_time ELSE f.event_time END
    FROM walk JOIN f ON f.user_id = walk.user_id AND f.rn = walk.rn + 1
), bursts AS (
    SELECT user_id, anchor_rn, count(*) AS fail_count FROM walk
    GROUP BY user_id, anchor_rn HAVING count(*) >= 2
)
SELECT f.user_id, f.ip, f.event_time, f.seq, b.fail_count
FROM bursts b JOIN f ON f.user_id = b.user_id AND f.rn = b.anchor_rn
