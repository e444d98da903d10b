-- Rows of every monitored raw table.
SELECT 'CUSTOMERS' AS table_name, count(*) AS total_rows FROM raw_customers
UNION ALL SELECT 'ORDERS', count(*) FROM raw_orders
UNION ALL SELECT 'PRODUCTS', count(*) FROM raw_products
UNION ALL SELECT 'PAYMENTS', count(*) FROM raw_payments
UNION ALL SELECT 'INVENTORY', count(*) FROM raw_inventory
