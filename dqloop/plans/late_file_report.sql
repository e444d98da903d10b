-- Files that landed after the date in their path.
WITH files AS (
    SELECT file_name, target_table, min(landed_at) AS landed_at, count(*) AS lines,
           count(*) FILTER (WHERE line_number > 1) AS data_lines,
           string_agg(line, chr(10) ORDER BY line_number) AS content,
           strptime(regexp_extract(file_name, '/([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1), '%Y-%m-%d')::DATE AS path_date
    FROM landed_lines GROUP BY file_name, target_table
)
SELECT file_name, target_table, path_date, landed_at::DATE AS landing_day,
       date_diff('day', path_date, landed_at::DATE) AS days_late, data_lines
FROM files WHERE landed_at::DATE > path_date
