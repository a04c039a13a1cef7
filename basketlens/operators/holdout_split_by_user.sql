-- uses: history_views feature_table
SELECT user_id, product_id,
       CASE WHEN ('0x' || substr(md5('42:holdout:user_id:' || user_id::VARCHAR), 1, 8))::BIGINT
                 < 1288490189 THEN 'test' ELSE 'train' END AS split
FROM features
