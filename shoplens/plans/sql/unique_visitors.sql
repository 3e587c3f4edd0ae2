-- Exact distinct page-view users per hour.
SELECT make_timestamp(("timestamp" - "timestamp" % 3600 + 3600) * 1000000) AS window_end,
       count(DISTINCT user_id) AS uv
FROM user_behavior WHERE behavior = 'pv' GROUP BY 1
