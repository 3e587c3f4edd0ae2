-- Page views per hour.
SELECT make_timestamp(("timestamp" - "timestamp" % 3600 + 3600) * 1000000) AS window_end,
       count(*) AS pv
FROM user_behavior WHERE behavior = 'pv' GROUP BY 1
