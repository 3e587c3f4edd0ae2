-- Users per channel with a view, a later download and a still later install.
WITH u AS (
    SELECT DISTINCT channel, user_id FROM marketing_history WHERE behavior = 'view'
), s AS (
    SELECT u.channel,
           EXISTS (FROM marketing_history v JOIN marketing_history d
                   ON v.user_id = d.user_id AND v.channel IS NOT DISTINCT FROM d.channel
                      AND v."timestamp" < d."timestamp"
                   WHERE v.behavior = 'view' AND d.behavior = 'download'
                     AND v.user_id = u.user_id AND v.channel IS NOT DISTINCT FROM u.channel) AS d,
           EXISTS (FROM marketing_history v JOIN marketing_history d
                   ON v.user_id = d.user_id AND v.channel IS NOT DISTINCT FROM d.channel
                      AND v."timestamp" < d."timestamp"
                   JOIN marketing_history i
                   ON i.user_id = d.user_id AND i.channel IS NOT DISTINCT FROM d.channel
                      AND d."timestamp" < i."timestamp"
                   WHERE v.behavior = 'view' AND d.behavior = 'download' AND i.behavior = 'install'
                     AND v.user_id = u.user_id AND v.channel IS NOT DISTINCT FROM u.channel) AS i
    FROM u
)
SELECT channel, count(*) AS viewers, count(*) FILTER (d) AS downloaders,
       count(*) FILTER (i) AS installers, count(*) FILTER (i) / count(*) AS install_rate
FROM s GROUP BY channel
