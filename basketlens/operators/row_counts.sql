-- uses: history_views
SELECT 'all' AS split_name, count(*)::BIGINT AS n FROM clean_orders
UNION ALL
SELECT eval_set, count(*)::BIGINT FROM clean_orders GROUP BY eval_set
