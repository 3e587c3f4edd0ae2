-- Percentiles of the time from an order's creation to its first payment.
WITH c AS (
    SELECT order_id, min(event_time) AS t FROM order_events WHERE event_type = 'create' GROUP BY 1
), d AS (
    SELECT c.t, (SELECT min(p.event_time) FROM order_events p WHERE p.order_id = c.order_id
                 AND p.event_type = 'pay' AND p.event_time >= c.t) - c.t AS delay
    FROM c
)
SELECT make_timestamp((t - t % 3600 + 3600) * 1000000) AS window_end, count(*) AS orders,
       count(delay) AS paid, quantile_disc(delay, 0.5) AS p50, quantile_disc(delay, 0.9) AS p90,
       quantile_disc(delay, 0.95) AS p95, quantile_disc(delay, 0.99) AS p99
FROM d GROUP BY 1
