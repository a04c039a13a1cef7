-- uses: history_views slot_pivot
SELECT h.user_id, h.product_id,
       s.order_id_n1, s.order_id_n2, s.order_id_n3, s.order_id_n4, s.order_id_n5,
       s.days_since_prior_order_n1, s.days_since_prior_order_n2, s.days_since_prior_order_n3,
       s.days_since_prior_order_n4, s.days_since_prior_order_n5
FROM history_pairs h JOIN slot_wide s ON s.user_id = h.user_id
