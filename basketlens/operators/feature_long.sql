, feature_long AS (
    SELECT 'y' AS column_name, y::DOUBLE AS value FROM features
    UNION ALL SELECT 'total_buy_n5', total_buy_n5::DOUBLE FROM features
    UNION ALL SELECT 'total_buy_ratio_n5', total_buy_ratio_n5 FROM features
    UNION ALL SELECT 'order_ratio_by_chance_n5', order_ratio_by_chance_n5 FROM features
    UNION ALL SELECT 'useritem_order_days_max_n5', useritem_order_days_max_n5 FROM features
    UNION ALL SELECT 'useritem_order_days_min_n5', useritem_order_days_min_n5 FROM features
)
