-- uses: history_views
SELECT user_id, product_id,
       max(CASE WHEN slot = 1 THEN 1 ELSE 0 END)::INTEGER AS bought_n1,
       max(CASE WHEN slot = 2 THEN 1 ELSE 0 END)::INTEGER AS bought_n2,
       max(CASE WHEN slot = 3 THEN 1 ELSE 0 END)::INTEGER AS bought_n3,
       max(CASE WHEN slot = 4 THEN 1 ELSE 0 END)::INTEGER AS bought_n4,
       max(CASE WHEN slot = 5 THEN 1 ELSE 0 END)::INTEGER AS bought_n5
FROM line_slots GROUP BY user_id, product_id
