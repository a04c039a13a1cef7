-- uses: history_views recency_stats
SELECT user_id, product_id, recent::BIGINT AS total_buy_n5 FROM recency
