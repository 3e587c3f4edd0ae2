-- Distinct users and rows per UTC day, channel and behaviour.
SELECT make_timestamp("timestamp" * 1000)::DATE AS day, channel, behavior,
       count(DISTINCT user_id) AS users, count(*) AS events
FROM marketing_events GROUP BY 1, 2, 3
