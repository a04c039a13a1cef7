-- uses: history_views
, bought AS (SELECT DISTINCT user_id, product_id, order_id, order_number FROM prior_lines),
latest AS (SELECT user_id, max(order_number) AS last FROM clean_orders GROUP BY user_id),
stretch AS (
  SELECT *, lead(order_number) OVER (PARTITION BY user_id, product_id ORDER BY order_number, order_id) AS next
  FROM bought JOIN latest USING (user_id)
),
measured AS (
  SELECT s.user_id, s.product_id, s.order_id, next IS NULL AS is_last,
    CASE WHEN count(o.order_id) = count(o.gap) AND count(DISTINCT o.order_number) = coalesce(next, last) - s.order_number
      THEN coalesce(sum(o.gap), 0) END AS days
  FROM stretch s LEFT JOIN clean_orders o
    ON o.user_id = s.user_id AND o.order_number > s.order_number AND o.order_number <= coalesce(next, last)
  GROUP BY s.user_id, s.product_id, s.order_id, s.order_number, next, last
),
product AS (SELECT product_id, median(days) FILTER (NOT is_last) AS product_cycle FROM measured GROUP BY product_id),
pair AS (
  SELECT user_id, product_id, count(*) AS n, max(days) FILTER (is_last) AS since, median(days) FILTER (NOT is_last) AS user_cycle
  FROM measured GROUP BY user_id, product_id
)
SELECT user_id, product_id, n, since, user_cycle, product_cycle, since >= coalesce(user_cycle, product_cycle)
FROM pair JOIN product USING (product_id)
