-- uses: history_views
SELECT user_id,
       m::INTEGER AS order_number_n1,
       (CASE WHEN m - 1 >= 1 THEN m - 1 END)::INTEGER AS order_number_n2,
       (CASE WHEN m - 2 >= 1 THEN m - 2 END)::INTEGER AS order_number_n3,
       (CASE WHEN m - 3 >= 1 THEN m - 3 END)::INTEGER AS order_number_n4,
       (CASE WHEN m - 4 >= 1 THEN m - 4 END)::INTEGER AS order_number_n5
FROM order_anchor
