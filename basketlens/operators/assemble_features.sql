-- uses: history_views feature_table
SELECT user_id, product_id, y AS label,
       [total_buy_n5::DOUBLE, order_ratio_by_chance_n5, useritem_order_days_max_n5,
        coalesce(useritem_order_days_min_n5, 'NaN'::DOUBLE)] AS features
FROM features
