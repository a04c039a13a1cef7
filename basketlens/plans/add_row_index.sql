-- The order table numbered 1..N by order_id (copies of a row are identical,
-- so their relative order does not matter).
SELECT *, row_number() OVER (ORDER BY order_id) AS index FROM user_orders
