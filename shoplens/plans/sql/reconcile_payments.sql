-- One-to-one reconciliation walked row by row per transaction with a
-- recursive CTE holding the waiting row.
WITH RECURSIVE u AS (
    SELECT tx_id, 0 AS side, event_time AS t, seq AS s, order_id, NULL::VARCHAR AS pay_channel
    FROM order_events WHERE tx_id IS NOT NULL AND tx_id <> ''
    UNION ALL
    SELECT tx_id, 1, event_time, seq, NULL::BIGINT, pay_channel FROM receipt_events
), o AS (
    SELECT *, row_number() OVER (PARTITION BY tx_id ORDER BY t, side, s) AS rn FROM u
), walk(tx_id, rn, w_rn, w_side, w_t, partner) AS (
    SELECT tx_id, rn, rn, side, t, NULL::BIGINT FROM o WHERE rn = 1
    UNION ALL
    SELECT o.tx_id, o.rn,
           CASE WHEN walk.w_rn IS NOT NULL AND walk.w_side <> o.side
                     AND o.t <= walk.w_t + CASE WHEN walk.w_side = 0 THEN 5 ELSE 3 END
                THEN NULL ELSE o.rn END,
           CASE WHEN walk.w_rn IS NOT NULL AND walk.w_side <> o.side
                     AND o.t <= walk.w_t + CASE WHEN walk.w_side = 0 THEN 5 ELSE 3 END
                THEN NULL ELSE o.side END,
           CASE WHEN walk.w_rn IS NOT NULL AND walk.w_side <> o.side
                     AND o.t <= walk.w_t + CASE WHEN walk.w_side = 0 THEN 5 ELSE 3 END
                THEN NULL ELSE o.t END,
           CASE WHEN walk.w_rn IS NOT NULL AND walk.w_side <> o.side
                     AND o.t <= walk.w_t + CASE WHEN walk.w_side = 0 THEN 5 ELSE 3 END
                THEN walk.w_rn END
    FROM walk JOIN o ON o.tx_id = walk.tx_id AND o.rn = walk.rn + 1
), pairs AS (
    SELECT w.tx_id, w.rn AS rn_b, w.partner AS rn_a FROM walk w WHERE w.partner IS NOT NULL
), matched AS (
    SELECT a.tx_id, 'matched' AS status,
           CASE WHEN a.side = 0 THEN a.order_id ELSE b.order_id END AS order_id,
           CASE WHEN a.side = 0 THEN a.t ELSE b.t END AS pay_time,
           CASE WHEN a.side = 0 THEN a.s ELSE b.s END AS pay_seq,
           CASE WHEN a.side = 1 THEN a.t ELSE b.t END AS receipt_time,
           CASE WHEN a.side = 1 THEN a.s ELSE b.s END AS receipt_seq,
           CASE WHEN a.side = 1 THEN a.pay_channel ELSE b.pay_channel END AS pay_channel
    FROM pairs p
    JOIN o a ON a.tx_id = p.tx_id AND a.rn = p.rn_a
    JOIN o b ON b.tx_id = p.tx_id AND b.rn = p.rn_b
), single AS (
    SELECT o.* FROM o
    WHERE NOT EXISTS (SELECT 1 FROM pairs p WHERE p.tx_id = o.tx_id
                      AND (p.rn_a = o.rn OR p.rn_b = o.rn))
)
SELECT * FROM matched
UNION ALL
SELECT tx_id, CASE WHEN side = 0 THEN 'pay_only' ELSE 'receipt_only' END,
       order_id,
       CASE WHEN side = 0 THEN t END, CASE WHEN side = 0 THEN s END,
       CASE WHEN side = 1 THEN t END, CASE WHEN side = 1 THEN s END,
       pay_channel
FROM single
