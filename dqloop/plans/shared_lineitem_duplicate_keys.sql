-- Repeated (l_orderkey, l_linenumber) pairs.
SELECT l_orderkey, l_linenumber, count(*) AS group_size FROM lineitem GROUP BY ALL HAVING count(*) > 1
