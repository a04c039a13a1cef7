-- uses: history_views
SELECT order_id, product_id, user_id, order_number,
       right('00' || user_id::VARCHAR, 6) || '-' || right('0000' || product_id::VARCHAR, 6) AS up_pair
FROM prior_lines
