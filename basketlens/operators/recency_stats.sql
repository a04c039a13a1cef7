, recency AS (
    SELECT p.user_id, p.product_id,
           count(*) FILTER (WHERE 1 + a.mm - p.order_number <= 5) AS recent,
           max(1 + a.mm - p.order_number) AS oldest
    FROM prior_lines p JOIN line_anchor a ON a.user_id = p.user_id
    GROUP BY p.user_id, p.product_id
)
