-- Marketing events per channel and behaviour in 1-day windows sliding by
-- 5 seconds, each event copied into its 17,280 windows.
WITH e AS (
    SELECT channel, behavior, "timestamp" AS t FROM marketing_events
    WHERE behavior IS DISTINCT FROM 'uninstall'
), w AS (
    SELECT channel, behavior, t - t % 5000 - k * 5000 AS s FROM e, range(0, 17280) r(k)
)
SELECT make_timestamp(s * 1000) AS window_start, make_timestamp((s + 86400000) * 1000) AS window_end,
       channel, behavior, count(*) AS count
FROM w GROUP BY s, channel, behavior
