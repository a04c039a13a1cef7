-- uses: history_views
-- Each target order takes the place of a user whose history ends before it.
, targets AS (
  SELECT order_id AS target, user_id, order_number AS number FROM clean_orders
  WHERE eval_set = 'train' OR order_id IN (SELECT order_id FROM prior_lines)
),
ends AS (
  SELECT target, user_id, max(o.order_number) AS m FROM targets t JOIN clean_orders o USING (user_id)
  WHERE o.eval_set = 'prior' AND o.order_number < number GROUP BY target, user_id
),
own_lines AS (SELECT order_id, product_id FROM prior_lines UNION SELECT order_id, product_id FROM train_lines),
past_slots AS (
  SELECT target AS user_id, product_id, m - order_number + 1 AS slot
  FROM ends JOIN prior_lines USING (user_id) WHERE order_number <= m
),
past_gaps AS (
  SELECT e.target AS user_id, s.k, max(o.gap) AS gap FROM ends e CROSS JOIN range(1, 6) s(k)
  LEFT JOIN clean_orders o ON o.user_id = e.user_id AND o.eval_set = 'prior' AND o.order_number = e.m - s.k + 1
  GROUP BY e.target, s.k
)
SELECT t.user_id, t.target, t.number, f.product_id, f.y, f.total_buy_n5, f.order_ratio_by_chance_n5,
  f.useritem_order_days_max_n5, f.useritem_order_days_min_n5
FROM targets t JOIN (
  WITH line_slots AS (SELECT * FROM past_slots), slot_gaps AS (SELECT * FROM past_gaps),
  train_lines AS (SELECT order_id AS user_id, product_id FROM own_lines)
-- include: feature_table
  SELECT * FROM features
) f ON f.user_id = t.target
