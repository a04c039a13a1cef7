-- uses: history_views feature_table
SELECT user_id, product_id, useritem_order_days_max_n5 FROM features
