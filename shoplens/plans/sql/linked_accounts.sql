-- Accounts reachable from one another over shared login addresses.
WITH RECURSIVE p AS (
    SELECT DISTINCT user_id, ip FROM login_events WHERE event_type = 'success' AND ip <> ''
), l AS (
    SELECT DISTINCT a.user_id AS a, b.user_id AS b FROM p a JOIN p b USING (ip)
), r AS (
    SELECT a, b FROM l
    UNION
    SELECT r.a, l.b FROM r JOIN l ON l.a = r.b
), g AS (
    SELECT a AS user_id, min(b) AS group_id, count(*) AS accounts FROM r GROUP BY a
)
SELECT user_id, group_id, accounts, addresses
FROM g JOIN (SELECT group_id, count(DISTINCT ip) AS addresses FROM g JOIN p USING (user_id)
             GROUP BY group_id) USING (group_id)
