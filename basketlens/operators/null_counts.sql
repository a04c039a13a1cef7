-- uses: history_views feature_table
SELECT 'user_id' AS column_name, count(*) FILTER (WHERE user_id IS NULL)::BIGINT AS n_null FROM features
UNION ALL SELECT 'product_id', count(*) FILTER (WHERE product_id IS NULL) FROM features
UNION ALL SELECT 'up_pair', count(*) FILTER (WHERE up_pair IS NULL) FROM features
UNION ALL SELECT 'y', count(*) FILTER (WHERE y IS NULL) FROM features
UNION ALL SELECT 'total_buy_n5', count(*) FILTER (WHERE total_buy_n5 IS NULL) FROM features
UNION ALL SELECT 'total_buy_ratio_n5',
    count(*) FILTER (WHERE total_buy_ratio_n5 IS NULL OR isnan(total_buy_ratio_n5)) FROM features
UNION ALL SELECT 'order_ratio_by_chance_n5',
    count(*) FILTER (WHERE order_ratio_by_chance_n5 IS NULL OR isnan(order_ratio_by_chance_n5)) FROM features
UNION ALL SELECT 'useritem_order_days_max_n5',
    count(*) FILTER (WHERE useritem_order_days_max_n5 IS NULL OR isnan(useritem_order_days_max_n5)) FROM features
UNION ALL SELECT 'useritem_order_days_min_n5',
    count(*) FILTER (WHERE useritem_order_days_min_n5 IS NULL OR isnan(useritem_order_days_min_n5)) FROM features
