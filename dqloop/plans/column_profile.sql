-- Nulls, distinct values, lengths, numbers and dates per raw column.
-- Every raw value in long form (one row per table row and column), normalized:
-- U+0020 trimmed, then '', 'NULL' and 'null' read as NULL.
WITH long AS (
    SELECT 'raw_customers' AS source_table, rid, name, val
    FROM (SELECT row_number() OVER () AS rid, * FROM raw_customers)
    UNPIVOT INCLUDE NULLS (val FOR name IN (customer_id, customer_name, email, phone, state, created_date, source_system))
    UNION ALL
    SELECT 'raw_orders', rid, name, val
    FROM (SELECT row_number() OVER () AS rid, * FROM raw_orders)
    UNPIVOT INCLUDE NULLS (val FOR name IN (order_id, customer_id, order_date, order_amount, order_status))
    UNION ALL
    SELECT 'raw_products', rid, name, val
    FROM (SELECT row_number() OVER () AS rid, * FROM raw_products)
    UNPIVOT INCLUDE NULLS (val FOR name IN (product_id, product_name, category, price, active_flag))
    UNION ALL
    SELECT 'raw_payments', rid, name, val
    FROM (SELECT row_number() OVER () AS rid, * FROM raw_payments)
    UNPIVOT INCLUDE NULLS (val FOR name IN (payment_id, order_id, payment_date, payment_amount, payment_method, payment_status))
    UNION ALL
    SELECT 'raw_inventory', rid, name, val
    FROM (SELECT row_number() OVER () AS rid, * FROM raw_inventory)
    UNPIVOT INCLUDE NULLS (val FOR name IN (inventory_id, product_id, stock_qty, reorder_level, warehouse, last_updated))
),
norm AS (
    SELECT source_table, rid, name,
           CASE WHEN trim(val, ' ') IN ('', 'NULL', 'null') THEN NULL ELSE trim(val, ' ') END AS v
    FROM long
)
SELECT source_table AS table_name, name AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE v IS NULL) AS nulls, count(DISTINCT v) AS distinct_values,
       min(length(v)) AS min_length, max(length(v)) AS max_length,
       count(*) FILTER (WHERE regexp_full_match(v, '[+-]?[0-9]+(\.[0-9]+)?')) AS numbers,
       count(*) FILTER (WHERE regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(v, '%Y-%m-%d') IS NOT NULL) AS dates
FROM norm GROUP BY ALL
