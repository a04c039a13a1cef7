-- uses: history_views
SELECT user_id, mm::INTEGER AS max_order_number FROM line_anchor
