-- Rows and distinct users per hour and behaviour value as stored.
SELECT make_timestamp(("timestamp" - "timestamp" % 3600 + 3600) * 1000000) AS window_end,
       behavior, count(*) AS events, count(DISTINCT user_id) AS users
FROM user_behavior GROUP BY 1, 2
