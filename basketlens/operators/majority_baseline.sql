-- uses: history_views feature_table holdout_features
, maj AS (
    SELECT (CASE WHEN count(*) FILTER (WHERE y = 1) > count(*) FILTER (WHERE y = 0) THEN 1 ELSE 0 END)::INTEGER AS majority_class
    FROM training
)
SELECT majority_class, majority_class::DOUBLE AS positive_probability,
       (SELECT CASE WHEN count(*) FILTER (WHERE y = 1) > 0 AND count(*) FILTER (WHERE y <> 1) > 0
                    THEN 0.5 END FROM holdout) AS auc_test
FROM maj
