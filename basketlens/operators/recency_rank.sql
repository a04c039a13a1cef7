-- uses: history_views
SELECT p.user_id, p.product_id, p.order_id, p.order_number,
       a.mm::INTEGER AS max_order_number, (1 + a.mm - p.order_number)::INTEGER AS order_number_rev
FROM prior_lines p JOIN line_anchor a ON a.user_id = p.user_id
