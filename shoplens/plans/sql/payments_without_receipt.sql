-- Payments with no receipt of the transaction from 3 s before to 5 s after.
SELECT p.tx_id, p.order_id, p.event_time, p.seq
FROM order_events p
WHERE p.tx_id IS NOT NULL AND p.tx_id <> ''
  AND NOT EXISTS (SELECT 1 FROM receipt_events r WHERE r.tx_id = p.tx_id
                  AND r.event_time BETWEEN p.event_time - 3 AND p.event_time + 5)
