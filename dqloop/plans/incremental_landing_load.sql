-- Files landed on or after 2026-01-01 that are not repeats, parsed; repeats skipped per target.
WITH files AS (
    SELECT file_name, target_table, min(landed_at) AS landed_at, count(*) AS lines,
           string_agg(line, chr(10) ORDER BY line_number) AS content
    FROM landed_lines GROUP BY file_name, target_table
),
repeats AS (
    SELECT f.file_name FROM files f
    WHERE EXISTS (SELECT 1 FROM files o WHERE o.target_table = f.target_table AND o.content = f.content
                    AND o.lines = f.lines AND o.landed_at < f.landed_at)
),
todo AS (
    SELECT f.file_name, f.target_table, f.file_name IN (SELECT file_name FROM repeats) AS is_repeat
    FROM files f WHERE f.landed_at >= TIMESTAMP '2026-01-01 00:00:00'
),
cols(target_table, n) AS (
    VALUES ('raw_customers', 7), ('raw_orders', 5), ('raw_products', 5), ('raw_payments', 6), ('raw_inventory', 6)
),
parsed AS (
    SELECT l.target_table, regexp_full_match(l.line, '( *"([^"]|"")*" *|[^,"]*)(,( *"([^"]|"")*" *|[^,"]*))*')
             AND length(regexp_replace(l.line, '"([^"]|"")*"', '', 'g'))
                 - length(replace(regexp_replace(l.line, '"([^"]|"")*"', '', 'g'), ',', '')) + 1 = c.n AS well_formed
    FROM landed_lines l LEFT JOIN cols c USING (target_table)
    JOIN todo t ON t.file_name = l.file_name AND NOT t.is_repeat
    WHERE l.line_number > 1
),
loaded AS (
    SELECT target_table, count(*) FILTER (WHERE well_formed) AS rows_loaded,
           count(*) FILTER (WHERE NOT coalesce(well_formed, false)) AS rows_malformed
    FROM parsed GROUP BY target_table
)
SELECT t.target_table, count(*) FILTER (WHERE NOT t.is_repeat) AS new_files,
       coalesce(any_value(l.rows_loaded), 0) AS rows_loaded, coalesce(any_value(l.rows_malformed), 0) AS rows_malformed,
       count(*) FILTER (WHERE t.is_repeat) AS repeats_skipped
FROM todo t LEFT JOIN loaded l USING (target_table)
GROUP BY t.target_table
