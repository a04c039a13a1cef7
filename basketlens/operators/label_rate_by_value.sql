-- uses: history_views feature_table
SELECT total_buy_n5 AS value,
       count(*) FILTER (WHERE y = 0) AS n_0, count(*) FILTER (WHERE y = 1) AS n_1,
       coalesce(count(*) FILTER (WHERE y = 0) / nullif(count(*) FILTER (WHERE y IN (0, 1)), 0), 0.0)::DOUBLE AS rate_0,
       coalesce(count(*) FILTER (WHERE y = 1) / nullif(count(*) FILTER (WHERE y IN (0, 1)), 0), 0.0)::DOUBLE AS rate_1
FROM features WHERE total_buy_n5 IS NOT NULL GROUP BY total_buy_n5
