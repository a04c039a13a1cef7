-- uses: history_views feature_table score_counts
SELECT s::DOUBLE AS threshold, CASE WHEN n > 0 THEN cn / n END AS fpr,
       CASE WHEN p > 0 THEN cp / p END AS tpr
FROM score_cum, score_totals
UNION ALL SELECT NULL, 0.0, 0.0
