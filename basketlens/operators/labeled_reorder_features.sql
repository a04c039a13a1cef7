-- uses: history_views feature_table
SELECT * FROM features
WHERE user_id IN (SELECT user_id FROM clean_orders WHERE eval_set = 'train')
