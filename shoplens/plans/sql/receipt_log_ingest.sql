-- Valid receipt-log lines: 3 fields, field 3 BIGINT; empty text is null.
WITH l AS (
    SELECT file_name, line_no, string_split(line, ',') AS f FROM raw_log_lines
    WHERE starts_with(file_name, 'receipts/')
), t AS (
    SELECT file_name, line_no, len(f) AS n, NULLIF(f[1], '') AS tx_id,
           NULLIF(f[2], '') AS pay_channel,
           CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]{1,19}') THEN TRY_CAST(f[3] AS BIGINT) END AS event_time
    FROM l
)
SELECT file_name, line_no, tx_id, pay_channel, event_time FROM t
WHERE n = 3 AND event_time IS NOT NULL
