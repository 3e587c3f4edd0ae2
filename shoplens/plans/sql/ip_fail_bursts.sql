-- Greedy failure bursts per address (non-null ip), with distinct accounts.
WITH RECURSIVE f AS (
    SELECT ip, user_id, event_time, seq,
           row_number() OVER (PARTITION BY ip ORDER BY event_time, seq) AS rn
    FROM login_events WHERE event_type = 'fail' AND ip IS NOT NULL
), walk(ip, rn, anchor_rn, anchor_time) AS (
    SELECT ip, rn, rn, event_time FROM f WHERE rn = 1
    UNION ALL
    SELECT f.ip, f.rn,
           CASE WHEN f.event_time <= walk.anchor_time + 2 THEN walk.anchor_rn ELSE f.rn END,
           CASE WHEN f.event_time <= walk.anchor_time + 2 THEN walk.anchor_time ELSE f.event_time END
    FROM walk JOIN f ON f.ip = walk.ip AND f.rn = walk.rn + 1
), bursts AS (
    SELECT walk.ip, walk.anchor_rn, count(*) AS fail_count, count(DISTINCT f.user_id) AS accounts
    FROM walk JOIN f ON f.ip = walk.ip AND f.rn = walk.rn
    GROUP BY walk.ip, walk.anchor_rn HAVING count(*) >= 2
)
SELECT f.ip, f.event_time, f.seq, b.fail_count, b.accounts
FROM bursts b JOIN f ON f.ip = b.ip AND f.rn = b.anchor_rn
