-- Payments whose order has no create row at any time.
SELECT order_id, tx_id, event_time, seq FROM order_events p
WHERE tx_id IS NOT NULL AND tx_id <> ''
  AND NOT EXISTS (SELECT 1 FROM order_events c
                  WHERE c.order_id = p.order_id AND c.event_type = 'create')
