-- Rule counts of the delivered order and line tables.
WITH norm AS (
    SELECT order_id, user_id, lower(trim(eval_set)) AS eval_set, order_number, order_dow,
           order_hour_of_day, days_since_prior_order
    FROM user_orders
),
lines AS (
    SELECT 'prior' AS source, order_id, product_id FROM order_products__prior
    UNION ALL SELECT 'train', order_id, product_id FROM order_products__train
),
counts AS (
    SELECT 'duplicate_order_row' AS rule,
           (SELECT count(*) FROM user_orders) - (SELECT count(*) FROM (SELECT DISTINCT * FROM user_orders)) AS n
    UNION ALL SELECT 'conflicting_order_id',
           (SELECT count(*) FROM (SELECT order_id FROM (SELECT DISTINCT * FROM norm) GROUP BY order_id HAVING count(*) > 1))
    UNION ALL SELECT 'bad_eval_set',
           (SELECT count(*) FROM user_orders WHERE eval_set IS NULL OR eval_set NOT IN ('prior', 'train', 'test'))
    UNION ALL SELECT 'order_number_hole',
           (SELECT count(*) FROM (SELECT user_id FROM user_orders GROUP BY user_id
                                  HAVING min(order_number) <> 1 OR count(DISTINCT order_number) <> max(order_number)))
    UNION ALL SELECT 'missing_gap',
           (SELECT count(DISTINCT order_id) FROM user_orders
            WHERE order_number > 1 AND (days_since_prior_order IS NULL OR isnan(days_since_prior_order)))
    UNION ALL SELECT 'orphan_line',
           (SELECT count(*) FROM lines l WHERE NOT EXISTS (SELECT 1 FROM user_orders o WHERE o.order_id = l.order_id))
    UNION ALL SELECT 'unknown_product',
           (SELECT count(*) FROM lines l WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = l.product_id))
    UNION ALL SELECT 'repeated_line',
           (SELECT count(*) FROM lines) - (SELECT count(*) FROM (SELECT DISTINCT source, order_id, product_id FROM lines))
    UNION ALL SELECT 'empty_prior_order',
           (SELECT count(DISTINCT order_id) FROM norm n WHERE eval_set = 'prior'
              AND NOT EXISTS (SELECT 1 FROM order_products__prior l WHERE l.order_id = n.order_id))
    UNION ALL SELECT 'misfiled_line',
           (SELECT count(*) FROM lines l
            WHERE EXISTS (SELECT 1 FROM norm o WHERE o.order_id = l.order_id)
              AND NOT EXISTS (SELECT 1 FROM norm o WHERE o.order_id = l.order_id AND o.eval_set = l.source))
)
SELECT rule, n::BIGINT AS n_rows FROM counts
