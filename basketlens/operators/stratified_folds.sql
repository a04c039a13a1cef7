-- uses: history_views feature_table holdout_features
SELECT user_id, product_id, y,
       ((row_number() OVER (PARTITION BY y ORDER BY
            ('0x' || substr(md5('42:folds:' || user_id::VARCHAR || ':' || product_id::VARCHAR), 1, 8))::BIGINT,
            user_id, product_id) - 1) % 5)::INTEGER AS fold
FROM training
