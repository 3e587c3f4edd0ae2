-- Receipts and distinct transactions per hour and payment channel.
SELECT make_timestamp((event_time - event_time % 3600 + 3600) * 1000000) AS window_end,
       pay_channel, count(*) AS receipts, count(DISTINCT tx_id) AS transactions
FROM receipt_events GROUP BY 1, 2
