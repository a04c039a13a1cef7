-- uses: history_views recency_stats
SELECT user_id, product_id, oldest::INTEGER AS max_order_number_rev FROM recency
