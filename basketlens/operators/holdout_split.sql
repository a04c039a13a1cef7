-- uses: history_views feature_table holdout_features
SELECT user_id, product_id, split FROM split_features
