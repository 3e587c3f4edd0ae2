-- Failure bursts as in login_fail_bursts, each with the first success within
-- 60 s of its last failure from an address the account never succeeded from.
WITH RECURSIVE f AS (
    SELECT user_id, event_time, seq,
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
    SELECT user_id, anchor_rn, max(rn) AS last_rn, count(*) AS fail_count FROM walk
    GROUP BY user_id, anchor_rn HAVING count(*) >= 2
), ok AS (
    SELECT user_id, event_time, seq, ip FROM login_events
    WHERE event_type = 'success' AND ip IS NOT NULL
), fresh AS (
    SELECT s.*, (SELECT count(DISTINCT p.ip) FROM ok p WHERE p.user_id = s.user_id
                 AND (p.event_time, p.seq) < (s.event_time, s.seq)) AS known_ips
    FROM ok s
    WHERE NOT EXISTS (SELECT 1 FROM ok p WHERE p.user_id = s.user_id AND p.ip = s.ip
                      AND (p.event_time, p.seq) < (s.event_time, s.seq))
)
SELECT o.seq AS burst_seq, o.user_id, o.event_time AS burst_time, b.fail_count,
       s.seq AS success_seq, s.event_time AS success_time, s.ip, s.known_ips
FROM bursts b
JOIN f o ON o.user_id = b.user_id AND o.rn = b.anchor_rn
JOIN f l ON l.user_id = b.user_id AND l.rn = b.last_rn
JOIN fresh s ON s.user_id = b.user_id AND (s.event_time, s.seq) > (l.event_time, l.seq)
            AND s.event_time <= l.event_time + 60
QUALIFY row_number() OVER (PARTITION BY o.seq ORDER BY s.event_time, s.seq) = 1
