-- uses: history_views recency_stats
SELECT user_id, product_id, recent::DOUBLE / 5 AS total_buy_ratio_n5 FROM recency
