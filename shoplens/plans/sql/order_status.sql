-- State of every order, with its first confirming receipt.
WITH p AS (
    SELECT * FROM order_events WHERE tx_id <> ''
), c AS (
    SELECT p.order_id, r.event_time AS receipt_time, r.pay_channel,
           row_number() OVER (PARTITION BY p.order_id ORDER BY r.event_time, r.seq) AS place
    FROM p JOIN receipt_events r
      ON p.tx_id = r.tx_id AND r.event_time BETWEEN p.event_time - 3 AND p.event_time + 5
)
SELECT o.order_id,
       CASE WHEN any_value(c.order_id) IS NOT NULL THEN 'confirmed'
            WHEN count(*) FILTER (o.tx_id <> '') > 0 THEN 'paid' ELSE 'open' END AS status,
       min(o.event_time) FILTER (o.event_type = 'create') AS created_time,
       min(o.event_time) FILTER (o.tx_id <> '') AS paid_time,
       any_value(c.receipt_time) AS receipt_time, any_value(c.pay_channel) AS pay_channel
FROM order_events o LEFT JOIN c ON c.order_id = o.order_id AND c.place = 1
GROUP BY o.order_id
