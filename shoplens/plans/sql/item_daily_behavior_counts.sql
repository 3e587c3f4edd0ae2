-- Per item and UTC day: rows of each known behaviour and distinct buyers.
SELECT item_id, make_timestamp("timestamp" * 1000000)::DATE AS day,
       count(*) FILTER (WHERE behavior = 'pv') AS pv,
       count(*) FILTER (WHERE behavior = 'cart') AS cart,
       count(*) FILTER (WHERE behavior = 'fav') AS fav,
       count(*) FILTER (WHERE behavior = 'buy') AS buy,
       count(DISTINCT user_id) FILTER (WHERE behavior = 'buy') AS buyers
FROM user_behavior WHERE behavior IN ('pv', 'cart', 'fav', 'buy') GROUP BY 1, 2
