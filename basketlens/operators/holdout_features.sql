, split_features AS (
    SELECT *, CASE WHEN ('0x' || substr(md5('42:holdout:user_id,product_id:' || user_id::VARCHAR
                                             || ':' || product_id::VARCHAR), 1, 8))::BIGINT
                        < 1288490189 THEN 'test' ELSE 'train' END AS split
    FROM features
),
training AS (SELECT * EXCLUDE (split) FROM split_features WHERE split = 'train'),
holdout AS (SELECT * EXCLUDE (split) FROM split_features WHERE split = 'test')
