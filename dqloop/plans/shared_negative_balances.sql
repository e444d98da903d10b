-- Customers with a negative account balance.
SELECT c_custkey, c_acctbal FROM customer WHERE c_acctbal < 0
