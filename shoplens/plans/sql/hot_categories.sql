-- Top 3 categories by page views per 1-hour window sliding by 5 minutes.
WITH pv AS (
    SELECT category_id, "timestamp" AS t FROM user_behavior
    WHERE behavior = 'pv' AND category_id IS NOT NULL
), w AS (
    SELECT category_id, t - t % 300 - k * 300 AS s FROM pv, range(0, 12) r(k)
), c AS (
    SELECT s, category_id, count(*) AS c FROM w GROUP BY s, category_id
), r AS (
    SELECT s, category_id, c,
           row_number() OVER (PARTITION BY s ORDER BY c DESC, category_id) AS rk FROM c
)
SELECT make_timestamp((s + 3600) * 1000000) AS window_end, rk::INTEGER AS rank, category_id,
       c AS view_count
FROM r WHERE rk <= 3
