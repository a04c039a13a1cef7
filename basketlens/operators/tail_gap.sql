-- uses: history_views feature_table
SELECT user_id, product_id, v AS order_days_n5 FROM run_values WHERE e = 5
