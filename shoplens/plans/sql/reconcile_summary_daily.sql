-- Daily counts of reconciliation statuses over the reconciliation query,
-- which the loader substitutes for the placeholder below.
WITH rec AS ({reconcile_payments}), d AS (
    SELECT make_timestamp(CASE WHEN status = 'receipt_only' THEN receipt_time
                               ELSE pay_time END * 1000000)::DATE AS day, status
    FROM rec
), c AS (
    SELECT day, count(*) FILTER (WHERE status = 'matched') AS matched,
           count(*) FILTER (WHERE status = 'pay_only') AS pay_only,
           count(*) FILTER (WHERE status = 'receipt_only') AS receipt_only
    FROM d GROUP BY day
)
SELECT day, matched, pay_only, receipt_only,
       CASE WHEN matched + pay_only > 0 THEN matched::DOUBLE / (matched + pay_only) END
           AS match_rate
FROM c
