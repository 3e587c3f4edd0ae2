-- Page views per item in every 1-hour window sliding by 5 minutes, by
-- copying each page view into the 12 windows that contain it.
WITH pv AS (
    SELECT item_id, "timestamp" AS t FROM user_behavior WHERE behavior = 'pv'
), w AS (
    SELECT item_id, t - t % 300 - k * 300 AS s FROM pv, range(0, 12) r(k)
)
SELECT make_timestamp((s + 3600) * 1000000) AS window_end, item_id, count(*) AS view_count
FROM w GROUP BY s, item_id
