-- uses: history_views feature_table
SELECT * FROM features
