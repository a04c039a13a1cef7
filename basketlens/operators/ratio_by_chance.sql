-- uses: history_views recency_stats
SELECT user_id, product_id, recent::DOUBLE / least(oldest, 5) AS order_ratio_by_chance_n5
FROM recency
