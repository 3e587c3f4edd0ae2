-- Valid behaviour-log lines: 5 fields, fields 1, 2, 5 BIGINT and 3 INT.
WITH l AS (
    SELECT file_name, line_no, string_split(line, ',') AS f FROM raw_log_lines
    WHERE starts_with(file_name, 'behavior/')
), t AS (
    SELECT file_name, line_no, len(f) AS n,
           CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]{1,19}') THEN TRY_CAST(f[1] AS BIGINT) END AS user_id,
           CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]{1,19}') THEN TRY_CAST(f[2] AS BIGINT) END AS item_id,
           CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]{1,19}') THEN TRY_CAST(f[3] AS INTEGER) END AS category_id,
           f[4] AS behavior,
           CASE WHEN regexp_full_match(f[5], '[+-]?[0-9]{1,19}') THEN TRY_CAST(f[5] AS BIGINT) END AS "timestamp"
    FROM l
)
SELECT file_name, line_no, user_id, item_id, category_id, behavior, "timestamp" FROM t
WHERE n = 5 AND user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL
  AND "timestamp" IS NOT NULL
