-- Every payment/receipt pair of a transaction with the receipt from 3 s
-- before to 5 s after the payment.
SELECT p.tx_id, p.order_id, p.event_time AS pay_time, p.seq AS pay_seq,
       r.event_time AS receipt_time, r.seq AS receipt_seq, r.pay_channel
FROM order_events p JOIN receipt_events r
  ON p.tx_id = r.tx_id AND r.event_time BETWEEN p.event_time - 3 AND p.event_time + 5
WHERE p.tx_id IS NOT NULL AND p.tx_id <> ''
