-- Installs per channel and day, and those the user undid within 7 days.
WITH i AS (
    SELECT channel, CAST(make_timestamp("timestamp" * 1000) AS DATE) AS day,
           EXISTS (FROM marketing_history u
                   WHERE u.behavior = 'uninstall' AND u.user_id = m.user_id
                     AND u."timestamp" > m."timestamp"
                     AND u."timestamp" <= m."timestamp" + 604800000) AS lost
    FROM marketing_history m WHERE behavior = 'install'
)
SELECT channel, day, count(*) AS installs, count(*) FILTER (lost) AS lost,
       (count(*) - count(*) FILTER (lost)) / count(*) AS retention_rate
FROM i GROUP BY channel, day
