-- Files whose content equals an earlier-landed file of the same target.
WITH files AS (
    SELECT file_name, target_table, min(landed_at) AS landed_at, count(*) AS lines,
           count(*) FILTER (WHERE line_number > 1) AS data_lines,
           string_agg(line, chr(10) ORDER BY line_number) AS content,
           strptime(regexp_extract(file_name, '/([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1), '%Y-%m-%d')::DATE AS path_date
    FROM landed_lines GROUP BY file_name, target_table
)
SELECT f.file_name,
       (SELECT o.file_name FROM files o WHERE o.target_table = f.target_table AND o.content = f.content
          AND o.lines = f.lines AND o.landed_at < f.landed_at ORDER BY o.landed_at, o.file_name LIMIT 1) AS original_file_name,
       f.target_table, f.lines
FROM files f
WHERE EXISTS (SELECT 1 FROM files o WHERE o.target_table = f.target_table AND o.content = f.content
                AND o.lines = f.lines AND o.landed_at < f.landed_at)
