-- uses: history_views feature_table
, long AS (
    SELECT 'total_buy_n5' AS feature, total_buy_n5::DOUBLE AS value, y FROM features
    UNION ALL SELECT 'order_ratio_by_chance_n5', order_ratio_by_chance_n5, y FROM features
    UNION ALL SELECT 'useritem_order_days_max_n5', useritem_order_days_max_n5, y FROM features
    UNION ALL SELECT 'useritem_order_days_min_n5', useritem_order_days_min_n5, y FROM features
)
SELECT feature, value,
       count(*) FILTER (WHERE y = 0) AS n_0, count(*) FILTER (WHERE y = 1) AS n_1,
       coalesce(count(*) FILTER (WHERE y = 0) / nullif(count(*) FILTER (WHERE y IN (0, 1)), 0), 0.0)::DOUBLE AS rate_0,
       coalesce(count(*) FILTER (WHERE y = 1) / nullif(count(*) FILTER (WHERE y IN (0, 1)), 0), 0.0)::DOUBLE AS rate_1
FROM long WHERE value IS NOT NULL GROUP BY feature, value
