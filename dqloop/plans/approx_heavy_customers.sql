-- Customers (NULL included) with at least 1% of order rows, counted exactly.
WITH o AS (
    SELECT CASE WHEN trim(customer_id, ' ') IN ('', 'NULL', 'null') THEN NULL ELSE trim(customer_id, ' ') END AS customer_id
    FROM raw_orders
), c AS (SELECT customer_id, count(*) AS n FROM o GROUP BY ALL), t AS (SELECT count(*) AS total FROM o)
SELECT customer_id, n::DOUBLE AS approx_orders, (n / total)::DOUBLE AS approx_share FROM c, t WHERE n >= 0.01 * total
