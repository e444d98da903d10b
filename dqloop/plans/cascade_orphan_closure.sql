-- Rows left after orphan removal down the customer, order, payment chain (one removing pass, walked parents first).
WITH cu_in AS (
    SELECT row_number() OVER () AS rid,
           CASE WHEN trim(customer_id, ' ') IN ('', 'NULL', 'null') THEN NULL ELSE trim(customer_id, ' ') END AS customer_id,
           CASE WHEN trim(customer_name, ' ') IN ('', 'NULL', 'null') THEN NULL ELSE trim(customer_name, ' ') END AS customer_name,
           CASE WHEN trim(email, ' ') IN ('', 'NULL', 'null') THEN NULL ELSE trim(email, ' ') END AS email,
           CASE WHEN trim(phone, ' ') IN ('', 'NULL', 'null') THEN NULL ELSE trim(phone, ' ') END AS phone,
           CASE WHEN trim(state, ' ') IN ('', 'NULL', 'null') THEN NULL ELSE trim(state, ' ') END AS state,
           CASE WHEN trim(created_date, ' ') IN ('', 'NULL', 'null') THEN NULL ELSE trim(created_date, ' ') END AS created_date,
           CASE WHEN trim(source_system, ' ') IN ('', 'NULL', 'null') THEN NULL ELSE trim(source_system, ' ') END AS source_system
    FROM raw_customers
),
od_in AS (
    SELECT row_number() OVER () AS rid,
           CASE WHEN trim(order_id, ' ') IN ('', 'NULL', 'null') THEN NULL ELSE trim(order_id, ' ') END AS order_id,
           CASE WHEN trim(customer_id, ' ') IN ('', 'NULL', 'null') THEN NULL ELSE trim(customer_id, ' ') END AS customer_id,
           CASE WHEN trim(order_date, ' ') IN ('', 'NULL', 'null') THEN NULL ELSE trim(order_date, ' ') END AS order_date,
           CASE WHEN trim(order_amount, ' ') IN ('', 'NULL', 'null') THEN NULL ELSE trim(order_amount, ' ') END AS order_amount,
           CASE WHEN trim(order_status, ' ') IN ('', 'NULL', 'null') THEN NULL ELSE trim(order_status, ' ') END AS order_status
    FROM raw_orders
),
pr_in AS (
    SELECT row_number() OVER () AS rid,
           CASE WHEN trim(product_id, ' ') IN ('', 'NULL', 'null') THEN NULL ELSE trim(product_id, ' ') END AS product_id,
           CASE WHEN trim(product_name, ' ') IN ('', 'NULL', 'null') THEN NULL ELSE trim(product_name, ' ') END AS product_name,
           CASE WHEN trim(category, ' ') IN ('', 'NULL', 'null') THEN NULL ELSE trim(category, ' ') END AS category,
           CASE WHEN trim(price, ' ') IN ('', 'NULL', 'null') THEN NULL ELSE trim(price, ' ') END AS price,
           CASE WHEN trim(active_flag, ' ') IN ('', 'NULL', 'null') THEN NULL ELSE trim(active_flag, ' ') END AS active_flag
    FROM raw_products
),
pa_in AS (
    SELECT row_number() OVER () AS rid,
           CASE WHEN trim(payment_id, ' ') IN ('', 'NULL', 'null') THEN NULL ELSE trim(payment_id, ' ') END AS payment_id,
           CASE WHEN trim(order_id, ' ') IN ('', 'NULL', 'null') THEN NULL ELSE trim(order_id, ' ') END AS order_id,
           CASE WHEN trim(payment_date, ' ') IN ('', 'NULL', 'null') THEN NULL ELSE trim(payment_date, ' ') END AS payment_date,
           CASE WHEN trim(payment_amount, ' ') IN ('', 'NULL', 'null') THEN NULL ELSE trim(payment_amount, ' ') END AS payment_amount,
           CASE WHEN trim(payment_method, ' ') IN ('', 'NULL', 'null') THEN NULL ELSE trim(payment_method, ' ') END AS payment_method,
           CASE WHEN trim(payment_status, ' ') IN ('', 'NULL', 'null') THEN NULL ELSE trim(payment_status, ' ') END AS payment_status
    FROM raw_payments
),
iv_in AS (
    SELECT row_number() OVER () AS rid,
           CASE WHEN trim(inventory_id, ' ') IN ('', 'NULL', 'null') THEN NULL ELSE trim(inventory_id, ' ') END AS inventory_id,
           CASE WHEN trim(product_id, ' ') IN ('', 'NULL', 'null') THEN NULL ELSE trim(product_id, ' ') END AS product_id,
           CASE WHEN trim(stock_qty, ' ') IN ('', 'NULL', 'null') THEN NULL ELSE trim(stock_qty, ' ') END AS stock_qty,
           CASE WHEN trim(reorder_level, ' ') IN ('', 'NULL', 'null') THEN NULL ELSE trim(reorder_level, ' ') END AS reorder_level,
           CASE WHEN trim(warehouse, ' ') IN ('', 'NULL', 'null') THEN NULL ELSE trim(warehouse, ' ') END AS warehouse,
           CASE WHEN trim(last_updated, ' ') IN ('', 'NULL', 'null') THEN NULL ELSE trim(last_updated, ' ') END AS last_updated
    FROM raw_inventory
),
cu_left AS (
    SELECT * FROM cu_in
    WHERE NOT coalesce(email IS NULL
                       OR (email IS NOT NULL AND NOT regexp_full_match(email, (SELECT pattern FROM dq_rules WHERE rule_id = 'R02')))
                       OR customer_id IS NULL, false)
)
, od_keep AS (SELECT * FROM od_in WHERE customer_id IN (SELECT customer_id FROM cu_left WHERE customer_id IS NOT NULL)),
pa_keep AS (SELECT * FROM pa_in WHERE order_id IN (SELECT order_id FROM od_keep WHERE order_id IS NOT NULL)),
counts AS (
    SELECT 'CUSTOMERS' AS table_name, (SELECT count(*) FROM cu_in) AS rows_in, (SELECT count(*) FROM cu_left) AS rows_remaining
    UNION ALL SELECT 'ORDERS', (SELECT count(*) FROM od_in), (SELECT count(*) FROM od_keep)
    UNION ALL SELECT 'PAYMENTS', (SELECT count(*) FROM pa_in), (SELECT count(*) FROM pa_keep)
)
SELECT table_name, rows_in, rows_remaining, rows_in - rows_remaining AS rows_removed,
       (SELECT CASE WHEN sum(rows_in - rows_remaining) FILTER (WHERE table_name <> 'CUSTOMERS') > 0 THEN 1 ELSE 0 END FROM counts)::BIGINT AS passes
FROM counts
