-- Values changed by trimming and null tokens turned into NULL, per raw column.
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
)
SELECT source_table AS table_name, name AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE val IS NOT NULL AND trim(val, ' ') <> val) AS trimmed,
       count(*) FILTER (WHERE trim(val, ' ') IN ('', 'NULL', 'null')) AS tokens_nulled,
       count(*) FILTER (WHERE val IS NULL OR trim(val, ' ') IN ('', 'NULL', 'null')) AS nulls_after
FROM long GROUP BY ALL
