-- uses: history_views feature_table
SELECT user_id, product_id, useritem_order_days_min_n5 FROM features
