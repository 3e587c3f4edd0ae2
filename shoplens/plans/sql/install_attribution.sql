-- Installs credited to the channels viewed before, one correlated look-up per credit.
WITH i AS (
    SELECT row_number() OVER () AS id, user_id, "timestamp" AS t
    FROM marketing_history WHERE behavior = 'install'
), v AS (
    SELECT i.id, m.channel, m."timestamp" AS t
    FROM i LEFT JOIN marketing_history m
      ON m.user_id = i.user_id AND m.behavior = 'view' AND m.channel IS NOT NULL AND m."timestamp" < i.t
), credits AS (
    SELECT id, (list(channel ORDER BY t, channel))[1] AS channel, 1 AS first, 0 AS last, 0.0::DOUBLE AS part
    FROM v GROUP BY id
    UNION ALL
    SELECT id, (list(channel ORDER BY t DESC, channel))[1], 0, 1, 0 FROM v GROUP BY id
    UNION ALL
    SELECT id, channel, 0, 0, 1.0::DOUBLE / count(*) OVER (PARTITION BY id)
    FROM (SELECT DISTINCT id, channel FROM v)
)
SELECT channel, CAST(sum(first) AS BIGINT) AS first_touch, CAST(sum(last) AS BIGINT) AS last_touch,
       sum(part) AS even_split
FROM credits GROUP BY channel
