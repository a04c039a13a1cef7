-- A stored copy of the order table loaded twice: every row twice.
SELECT * FROM user_orders
UNION ALL
SELECT * FROM user_orders
