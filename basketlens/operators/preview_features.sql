-- uses: history_views feature_table
SELECT * FROM features ORDER BY user_id, product_id LIMIT 5
