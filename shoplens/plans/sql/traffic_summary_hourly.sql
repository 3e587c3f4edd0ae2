-- Hourly traffic line over the behaviour log.
SELECT make_timestamp(("timestamp" - "timestamp" % 3600 + 3600) * 1000000) AS window_end,
       count(*) FILTER (WHERE behavior = 'pv') AS pv,
       count(DISTINCT user_id) FILTER (WHERE behavior = 'pv') AS uv,
       CASE WHEN count(DISTINCT user_id) FILTER (WHERE behavior = 'pv') > 0
            THEN (count(*) FILTER (WHERE behavior = 'pv'))::DOUBLE
                 / count(DISTINCT user_id) FILTER (WHERE behavior = 'pv') END
           AS views_per_visitor,
       count(*) FILTER (WHERE behavior = 'cart') AS cart,
       count(*) FILTER (WHERE behavior = 'fav') AS fav,
       count(*) FILTER (WHERE behavior = 'buy') AS buy
FROM user_behavior GROUP BY 1
