-- Buyers scored 1 to 5 by the share of buyers below them.
WITH b AS (
    SELECT user_id, max("timestamp") AS last_time, count(*) AS purchases
    FROM user_behavior WHERE behavior = 'buy' GROUP BY user_id
)
SELECT user_id, last_time, purchases,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_time) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY purchases) - 1) // count(*) OVER () AS INTEGER) AS frequency_score
FROM b
