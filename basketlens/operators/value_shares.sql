-- uses: history_views feature_table
SELECT y, count(*)::BIGINT AS n, count(*) / sum(count(*)) OVER () AS share
FROM features WHERE y IS NOT NULL GROUP BY y
