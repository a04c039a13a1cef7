-- uses: history_views feature_table feature_long
SELECT column_name, count(DISTINCT value)::BIGINT AS n_distinct
FROM feature_long WHERE value IS NOT NULL GROUP BY column_name
