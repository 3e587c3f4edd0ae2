-- Raw lines failing decoding, with kind and reason.
WITH l AS (
    SELECT file_name, line_no, line, string_split(line, ',') AS f,
           CASE WHEN strpos(file_name, '/') > 0
                 AND split_part(file_name, '/', 1) IN ('behavior', 'orders', 'receipts')
                THEN split_part(file_name, '/', 1) ELSE 'unknown' END AS kind
    FROM raw_log_lines
), t AS (
    SELECT *, len(f) AS n,
           CASE kind
             WHEN 'behavior' THEN (regexp_full_match(f[1], '[+-]?[0-9]{1,19}') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL)
                              AND (regexp_full_match(f[2], '[+-]?[0-9]{1,19}') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL)
                              AND (regexp_full_match(f[3], '[+-]?[0-9]{1,19}') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL)
                              AND (regexp_full_match(f[5], '[+-]?[0-9]{1,19}') AND TRY_CAST(f[5] AS BIGINT) IS NOT NULL)
             WHEN 'orders' THEN (regexp_full_match(f[1], '[+-]?[0-9]{1,19}') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL)
                            AND (regexp_full_match(f[4], '[+-]?[0-9]{1,19}') AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL)
             WHEN 'receipts' THEN (regexp_full_match(f[3], '[+-]?[0-9]{1,19}') AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL)
           END AS numbers_ok,
           CASE kind WHEN 'behavior' THEN 5 WHEN 'orders' THEN 4 WHEN 'receipts' THEN 3 END AS expected
    FROM l
), r AS (
    SELECT *, CASE WHEN kind = 'unknown' THEN 'unknown_file'
                   WHEN n <> expected THEN 'field_count'
                   WHEN NOT numbers_ok THEN 'bad_number' END AS reason
    FROM t
)
SELECT file_name, line_no, kind, reason, line FROM r WHERE reason IS NOT NULL
