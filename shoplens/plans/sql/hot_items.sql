-- Top 3 items by page views per 1-hour window sliding by 5 minutes.
WITH pv AS (
    SELECT item_id, "timestamp" AS t FROM user_behavior WHERE behavior = 'pv'
), w AS (
    SELECT item_id, t - t % 300 - k * 300 AS s FROM pv, range(0, 12) r(k)
), c AS (
    SELECT s, item_id, count(*) AS c FROM w GROUP BY s, item_id
), r AS (
    SELECT s, item_id, c, row_number() OVER (PARTITION BY s ORDER BY c DESC, item_id) AS rk FROM c
)
SELECT make_timestamp((s + 3600) * 1000000) AS window_end, rk::INTEGER AS rank, item_id,
       c AS view_count
FROM r WHERE rk <= 3
