-- uses: history_views feature_table score_counts
SELECT CASE WHEN max(t.p) > 0 AND max(t.n) > 0
            THEN coalesce(sum(c.pos * ((t.n - c.cn) + c.neg / 2.0)), 0) / (max(t.p) * max(t.n)) END AS auc,
       max(t.p)::BIGINT AS n_pos, max(t.n)::BIGINT AS n_neg
FROM score_totals t LEFT JOIN score_cum c ON TRUE
