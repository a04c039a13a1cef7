-- uses: history_views feature_table
SELECT user_id, product_id, up_pair, y, total_buy_n5, order_ratio_by_chance_n5,
       useritem_order_days_max_n5, useritem_order_days_min_n5
FROM features
