-- uses: history_views feature_table
SELECT *, row_number() OVER (ORDER BY user_id, product_id) AS position FROM features
