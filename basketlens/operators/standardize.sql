-- uses: history_views feature_table
, m AS (
    SELECT avg(total_buy_n5) AS m1, stddev_pop(total_buy_n5) AS s1,
           avg(order_ratio_by_chance_n5) AS m2, stddev_pop(order_ratio_by_chance_n5) AS s2,
           avg(useritem_order_days_max_n5) AS m3, stddev_pop(useritem_order_days_max_n5) AS s3,
           avg(useritem_order_days_min_n5) AS m4, stddev_pop(useritem_order_days_min_n5) AS s4
    FROM features
)
SELECT user_id, product_id,
       CASE WHEN total_buy_n5 IS NULL THEN NULL WHEN s1 = 0 THEN 0.0 ELSE (total_buy_n5 - m1) / s1 END AS z_total_buy_n5,
       CASE WHEN order_ratio_by_chance_n5 IS NULL THEN NULL WHEN s2 = 0 THEN 0.0 ELSE (order_ratio_by_chance_n5 - m2) / s2 END AS z_order_ratio_by_chance_n5,
       CASE WHEN useritem_order_days_max_n5 IS NULL THEN NULL WHEN s3 = 0 THEN 0.0 ELSE (useritem_order_days_max_n5 - m3) / s3 END AS z_useritem_order_days_max_n5,
       CASE WHEN useritem_order_days_min_n5 IS NULL THEN NULL WHEN s4 = 0 THEN 0.0 ELSE (useritem_order_days_min_n5 - m4) / s4 END AS z_useritem_order_days_min_n5
FROM features, m
