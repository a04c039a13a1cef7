-- uses: history_views feature_table holdout_features
, ranked AS (
    SELECT *, row_number() OVER (PARTITION BY y ORDER BY
            ('0x' || substr(md5('42:undersample:' || user_id::VARCHAR || ':' || product_id::VARCHAR), 1, 8))::BIGINT,
            user_id, product_id) AS rk
    FROM training
),
keep AS (
    SELECT least(count(*) FILTER (WHERE y = 0), count(*) FILTER (WHERE y = 1)) AS k FROM training
)
SELECT user_id, product_id, up_pair, y, total_buy_n5, total_buy_ratio_n5, order_ratio_by_chance_n5,
       useritem_order_days_max_n5, useritem_order_days_min_n5
FROM ranked, keep WHERE y IN (0, 1) AND rk <= k
