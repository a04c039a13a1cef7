-- uses: history_views feature_table
SELECT user_id, product_id, useritem_order_days_max_n5, useritem_order_days_min_n5,
       ln(1 + useritem_order_days_max_n5) AS useritem_order_days_max_n5_log1p,
       ln(1 + useritem_order_days_min_n5) AS useritem_order_days_min_n5_log1p
FROM features
