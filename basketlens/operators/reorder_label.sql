-- uses: history_views
SELECT h.user_id, h.product_id,
       (CASE WHEN EXISTS (SELECT 1 FROM train_lines t
                          WHERE t.user_id = h.user_id AND t.product_id = h.product_id)
             THEN 1 ELSE 0 END)::INTEGER AS y
FROM history_pairs h
