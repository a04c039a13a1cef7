-- uses: history_views
, o AS (SELECT order_id, user_id, order_number, gap FROM clean_orders WHERE eval_set = 'prior'),
b AS (SELECT DISTINCT user_id, product_id, order_id, order_number FROM prior_lines),
u AS (SELECT user_id, count(*) AS orders, avg(gap) AS gap FROM o GROUP BY user_id),
basket AS (SELECT user_id, count(*) / count(DISTINCT order_id) AS size FROM b GROUP BY user_id),
pair AS (
  SELECT user_id, product_id, count(*) AS n, min(order_number) AS first, max(order_number) AS last
  FROM b GROUP BY user_id, product_id
),
product AS (SELECT product_id, count(*) AS buyers, avg((n > 1)::INT) AS share FROM pair GROUP BY product_id),
chances AS (
  SELECT p.user_id, p.product_id, count(*) FILTER (o.order_number > last) AS since,
    count(*) FILTER (o.order_number >= first) AS possible
  FROM pair p JOIN o USING (user_id) GROUP BY ALL
)
SELECT user_id, product_id, u.orders, u.gap, size, buyers, share, n, since, n / possible
FROM pair JOIN chances USING (user_id, product_id) JOIN product USING (product_id)
JOIN u USING (user_id) JOIN basket USING (user_id)
