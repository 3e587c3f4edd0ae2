-- Receipts with no payment of the transaction from 5 s before to 3 s after.
SELECT r.tx_id, r.pay_channel, r.event_time, r.seq
FROM receipt_events r
WHERE NOT EXISTS (SELECT 1 FROM order_events p
                  WHERE p.tx_id IS NOT NULL AND p.tx_id <> '' AND p.tx_id = r.tx_id
                  AND p.event_time BETWEEN r.event_time - 5 AND r.event_time + 3)
