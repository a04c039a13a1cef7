, slot_wide AS (
    SELECT user_id,
           max(order_id) FILTER (WHERE k = 1) AS order_id_n1,
           max(order_id) FILTER (WHERE k = 2) AS order_id_n2,
           max(order_id) FILTER (WHERE k = 3) AS order_id_n3,
           max(order_id) FILTER (WHERE k = 4) AS order_id_n4,
           max(order_id) FILTER (WHERE k = 5) AS order_id_n5,
           max(gap) FILTER (WHERE k = 1) AS days_since_prior_order_n1,
           max(gap) FILTER (WHERE k = 2) AS days_since_prior_order_n2,
           max(gap) FILTER (WHERE k = 3) AS days_since_prior_order_n3,
           max(gap) FILTER (WHERE k = 4) AS days_since_prior_order_n4,
           max(gap) FILTER (WHERE k = 5) AS days_since_prior_order_n5
    FROM slot_gaps GROUP BY user_id
)
