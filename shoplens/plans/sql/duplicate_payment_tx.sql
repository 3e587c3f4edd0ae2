-- Transaction ids carried by two or more payment rows.
SELECT tx_id, count(*) AS payment_count, count(DISTINCT order_id) AS order_count,
       min(event_time) AS first_time, max(event_time) AS last_time
FROM order_events WHERE tx_id IS NOT NULL AND tx_id <> ''
GROUP BY tx_id HAVING count(*) >= 2
