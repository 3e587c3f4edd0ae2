-- Hourly counts of the raw log lines that decode and lie in 2000 to 2099.
WITH bad AS ({raw_log_rejects}), l AS (
    SELECT split_part(file_name, '/', 1) AS kind, string_split(line, ',') AS f
    FROM raw_log_lines ANTI JOIN bad USING (file_name, line_no)
), t AS (
    SELECT *, CAST(f[-1] AS BIGINT) AS t FROM l
)
SELECT make_timestamp((t // 3600 + 1) * 3600000000) AS window_end,
       count(*) FILTER (kind = 'behavior' AND f[4] = 'pv') AS pv,
       count(DISTINCT TRY_CAST(f[1] AS BIGINT)) FILTER (kind = 'behavior' AND f[4] = 'pv') AS uv,
       count(*) FILTER (kind = 'orders' AND f[2] = 'create') AS created,
       count(*) FILTER (kind = 'orders' AND f[3] <> '') AS payments,
       count(*) FILTER (kind = 'receipts') AS receipts
FROM t WHERE t >= 946684800 AND t < 4102444800 GROUP BY t // 3600
