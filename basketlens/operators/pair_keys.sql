-- uses: history_views
SELECT DISTINCT o.user_id, l.product_id,
       right('00' || o.user_id::VARCHAR, 6) || '-' || right('0000' || l.product_id::VARCHAR, 6) AS up_pair
FROM order_products__prior l JOIN clean_orders o ON o.order_id = l.order_id
