-- Views, carts and purchases per item and day, and viewers who bought later.
WITH r AS (
    SELECT *, CAST(make_timestamp("timestamp" * 1000000) AS DATE) AS day
    FROM user_behavior WHERE behavior IN ('pv', 'cart', 'buy')
), v AS (
    SELECT item_id, day, user_id, min("timestamp") AS t FROM r WHERE behavior = 'pv' GROUP BY ALL
), w AS (
    SELECT item_id, day, count(*) AS viewers, count(*) FILTER (WHERE EXISTS (
        SELECT 1 FROM r b WHERE b.behavior = 'buy' AND b.item_id = v.item_id
        AND b.user_id = v.user_id AND b."timestamp" > v.t)) AS converted
    FROM v GROUP BY ALL
)
SELECT r.item_id, r.day, count(*) FILTER (WHERE behavior = 'pv') AS pv,
       count(*) FILTER (WHERE behavior = 'cart') AS cart,
       count(*) FILTER (WHERE behavior = 'buy') AS buy,
       coalesce(any_value(viewers), 0) AS viewers, coalesce(any_value(converted), 0) AS converted,
       any_value(converted) / any_value(viewers) AS conversion_rate
FROM r LEFT JOIN w USING (item_id, day) GROUP BY ALL
