-- Visits of each shopper, ended by more than 30 minutes of inactivity.
WITH g AS (
    SELECT *, CASE WHEN "timestamp" - lag("timestamp") OVER w <= 1800 THEN 0 ELSE 1 END AS opens
    FROM user_behavior WINDOW w AS (PARTITION BY user_id ORDER BY "timestamp")
), v AS (
    SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY "timestamp") AS visit FROM g
)
SELECT user_id, make_timestamp(min("timestamp") * 1000000) AS session_start,
       make_timestamp(max("timestamp") * 1000000) AS session_end, count(*) AS events,
       count(DISTINCT item_id) AS items, count(*) FILTER (behavior = 'pv') AS pv,
       count(*) FILTER (behavior = 'cart') AS cart, count(*) FILTER (behavior = 'fav') AS fav,
       count(*) FILTER (behavior = 'buy') AS buy
FROM v GROUP BY user_id, visit
