-- Lines of every file by outcome, from the rejected lines' own statement.
WITH rejects AS (SELECT file_name, line_no FROM ({raw_log_rejects}))
SELECT l.file_name,
       CASE WHEN regexp_matches(l.file_name, '^(behavior|orders|receipts)/')
            THEN split_part(l.file_name, '/', 1) ELSE 'unknown' END AS kind,
       count(*) AS lines, count(*) - count(r.file_name) AS loaded, count(r.file_name) AS rejected
FROM raw_log_lines l
LEFT JOIN (SELECT DISTINCT file_name, line_no FROM rejects) r
  ON r.file_name = l.file_name AND r.line_no = l.line_no
GROUP BY ALL
