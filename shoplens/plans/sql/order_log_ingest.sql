-- Valid order-log lines: 4 fields, fields 1 and 4 BIGINT; empty tx_id is null.
WITH l AS (
    SELECT file_name, line_no, string_split(line, ',') AS f FROM raw_log_lines
    WHERE starts_with(file_name, 'orders/')
), t AS (
    SELECT file_name, line_no, len(f) AS n,
           CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]{1,19}') THEN TRY_CAST(f[1] AS BIGINT) END AS order_id,
           f[2] AS event_type, NULLIF(f[3], '') AS tx_id,
           CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]{1,19}') THEN TRY_CAST(f[4] AS BIGINT) END AS event_time
    FROM l
)
SELECT file_name, line_no, order_id, event_type, tx_id, event_time FROM t
WHERE n = 4 AND order_id IS NOT NULL AND event_time IS NOT NULL
