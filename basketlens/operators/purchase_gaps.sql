-- uses: history_views feature_table
SELECT user_id, product_id,
       max(v) FILTER (WHERE e = 1) AS order_days_n1,
       max(v) FILTER (WHERE e = 2) AS order_days_n2,
       max(v) FILTER (WHERE e = 3) AS order_days_n3,
       max(v) FILTER (WHERE e = 4) AS order_days_n4
FROM run_values GROUP BY user_id, product_id
