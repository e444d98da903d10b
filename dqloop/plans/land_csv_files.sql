-- Per target: files, data lines, well-formed and malformed lines.
WITH cols(target_table, n) AS (
    VALUES ('raw_customers', 7), ('raw_orders', 5), ('raw_products', 5), ('raw_payments', 6), ('raw_inventory', 6)
),
parsed AS (
    SELECT l.*, regexp_full_match(l.line, '( *"([^"]|"")*" *|[^,"]*)(,( *"([^"]|"")*" *|[^,"]*))*')
             AND length(regexp_replace(l.line, '"([^"]|"")*"', '', 'g'))
                 - length(replace(regexp_replace(l.line, '"([^"]|"")*"', '', 'g'), ',', '')) + 1 = c.n AS well_formed
    FROM landed_lines l LEFT JOIN cols c USING (target_table)
    WHERE l.line_number > 1
)
, files AS (SELECT target_table, count(DISTINCT file_name) AS files FROM landed_lines GROUP BY ALL)
SELECT f.target_table, f.files, count(p.line) AS data_lines,
       count(*) FILTER (WHERE p.well_formed) AS rows_loaded,
       count(*) FILTER (WHERE p.line IS NOT NULL AND NOT coalesce(p.well_formed, false)) AS rows_malformed
FROM files f LEFT JOIN parsed p USING (target_table) GROUP BY ALL
