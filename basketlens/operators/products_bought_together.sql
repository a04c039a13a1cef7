WITH o AS (
  SELECT order_id, any_value(lower(trim(eval_set))) AS e FROM user_orders GROUP BY order_id
), l AS (
  SELECT DISTINCT order_id, product_id FROM (
    SELECT order_id, product_id, 'prior' AS e FROM order_products__prior
    UNION ALL SELECT order_id, product_id, 'train' FROM order_products__train
  ) JOIN o USING (order_id, e)
), n AS (SELECT count(DISTINCT order_id) AS n FROM l),
one AS (SELECT product_id, count(*) AS c FROM l GROUP BY product_id),
together AS (
  SELECT x.product_id AS a, y.product_id AS b, count(*) AS c
  FROM l x JOIN l y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY ALL
)
SELECT a AS product_a, b AS product_b, p.c AS n_a, q.c AS n_b, t.c AS n_both, t.c / n AS support,
  t.c / p.c AS confidence_ab, t.c / q.c AS confidence_ba, t.c * n / (p.c * q.c) AS lift
FROM together t JOIN one p ON a = p.product_id JOIN one q ON b = q.product_id, n
WHERE t.c * 1000 >= n
