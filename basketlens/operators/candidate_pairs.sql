-- uses: history_views
SELECT user_id, product_id,
       right('00' || user_id::VARCHAR, 6) || '-' || right('0000' || product_id::VARCHAR, 6) AS up_pair
FROM history_pairs
