-- Row-local rule failures over every well-formed landed record.
WITH cols(target_table, n) AS (
    VALUES ('raw_customers', 7), ('raw_orders', 5), ('raw_products', 5), ('raw_payments', 6), ('raw_inventory', 6)
),
positions(source_table, source_column, pos) AS (
    VALUES ('raw_customers', 'customer_id', 1), ('raw_customers', 'customer_name', 2), ('raw_customers', 'email', 3),
           ('raw_customers', 'phone', 4), ('raw_customers', 'state', 5), ('raw_customers', 'created_date', 6),
           ('raw_customers', 'source_system', 7),
           ('raw_orders', 'order_id', 1), ('raw_orders', 'customer_id', 2), ('raw_orders', 'order_date', 3),
           ('raw_orders', 'order_amount', 4), ('raw_orders', 'order_status', 5),
           ('raw_products', 'product_id', 1), ('raw_products', 'product_name', 2), ('raw_products', 'category', 3),
           ('raw_products', 'price', 4), ('raw_products', 'active_flag', 5),
           ('raw_payments', 'payment_id', 1), ('raw_payments', 'order_id', 2), ('raw_payments', 'payment_date', 3),
           ('raw_payments', 'payment_amount', 4), ('raw_payments', 'payment_method', 5), ('raw_payments', 'payment_status', 6),
           ('raw_inventory', 'inventory_id', 1), ('raw_inventory', 'product_id', 2), ('raw_inventory', 'stock_qty', 3),
           ('raw_inventory', 'reorder_level', 4), ('raw_inventory', 'warehouse', 5), ('raw_inventory', 'last_updated', 6)
),
parsed AS (
    SELECT l.*, regexp_full_match(l.line, '( *"([^"]|"")*" *|[^,"]*)(,( *"([^"]|"")*" *|[^,"]*))*')
             AND length(regexp_replace(l.line, '"([^"]|"")*"', '', 'g'))
                 - length(replace(regexp_replace(l.line, '"([^"]|"")*"', '', 'g'), ',', '')) + 1 = c.n AS well_formed,
           regexp_extract_all(',' || l.line, ',( *"(?:[^"]|"")*" *|[^,"]*)', 1) AS raw_fields
    FROM landed_lines l LEFT JOIN cols c USING (target_table)
    WHERE l.line_number > 1
),
records AS (
    SELECT line_id, target_table, landed_at, raw_fields FROM parsed WHERE well_formed
),
cells AS (
    SELECT r.line_id, r.target_table, r.landed_at, q.rule_id, q.check_kind, q.pattern, q.allowed_values, q.fix_kind,
           CASE WHEN trim(f, ' ') IN ('', 'NULL', 'null') THEN NULL ELSE trim(f, ' ') END AS v
    FROM records r
    JOIN dq_rules q ON q.source_table = r.target_table
    JOIN positions p ON p.source_table = q.source_table AND p.source_column = q.source_column,
    LATERAL (SELECT CASE WHEN regexp_full_match(r.raw_fields[p.pos], ' *"(.*)" *')
                         THEN replace(regexp_extract(r.raw_fields[p.pos], ' *"(.*)" *', 1), '""', '"')
                         ELSE r.raw_fields[p.pos] END AS f)
    WHERE q.check_kind IN ('NOT_NULL', 'PATTERN', 'IN_SET', 'NON_NEGATIVE', 'NOT_FUTURE')
),
fails AS (
    SELECT * FROM cells
    WHERE (check_kind = 'NOT_NULL' AND v IS NULL)
       OR (check_kind = 'PATTERN' AND v IS NOT NULL AND NOT regexp_full_match(v, pattern))
       OR (check_kind = 'IN_SET' AND (v IS NULL OR NOT list_contains(allowed_values, v)))
       OR (check_kind = 'NON_NEGATIVE' AND regexp_full_match(v, '[+-]?[0-9]+(\.[0-9]+)?')
           AND round(TRY_CAST(v AS DECIMAL(38, 10)), 0) < 0)
       OR (check_kind = 'NOT_FUTURE' AND regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           AND try_strptime(v, '%Y-%m-%d')::DATE > DATE '2026-08-01')
)
, per_table AS (SELECT target_table, count(*) AS records FROM records GROUP BY ALL)
SELECT f.rule_id, q.issue_type, count(*) AS affected_rows, any_value(t.records) AS records
FROM fails f JOIN dq_rules q USING (rule_id) JOIN per_table t ON t.target_table = f.target_table
GROUP BY f.rule_id, q.issue_type
