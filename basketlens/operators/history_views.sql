-- Cleaned history shared by the DuckDB reference queries, written in long
-- form (one row per slot or per run) rather than the Spark operators' wide
-- form. One row per order id, eval_set trimmed and lower-cased, NaN gaps
-- as NULL; a line counts only when its order has its table's eval set.
WITH clean_orders AS (
    SELECT DISTINCT order_id, user_id, lower(trim(eval_set)) AS eval_set, order_number,
           order_dow, order_hour_of_day,
           CASE WHEN isnan(days_since_prior_order) THEN NULL
                ELSE days_since_prior_order END AS gap
    FROM user_orders
),
prior_lines AS (
    SELECT o.user_id, l.product_id, l.order_id, o.order_number
    FROM order_products__prior l
    JOIN clean_orders o ON l.order_id = o.order_id AND o.eval_set = 'prior'
),
train_lines AS (
    SELECT o.user_id, l.product_id, l.order_id, o.order_number
    FROM order_products__train l
    JOIN clean_orders o ON l.order_id = o.order_id AND o.eval_set = 'train'
),
order_anchor AS (
    SELECT user_id, max(order_number) AS m
    FROM clean_orders WHERE eval_set = 'prior' GROUP BY user_id
),
line_anchor AS (
    SELECT user_id, max(order_number) AS mm FROM prior_lines GROUP BY user_id
),
slot_gaps AS (
    SELECT a.user_id, s.k, max(o.order_id) AS order_id, max(o.gap) AS gap
    FROM order_anchor a CROSS JOIN range(1, 6) s(k)
    LEFT JOIN clean_orders o ON o.user_id = a.user_id AND o.order_number = a.m - s.k + 1
    GROUP BY a.user_id, s.k
),
line_slots AS (
    SELECT p.user_id, p.product_id, a.m - p.order_number + 1 AS slot
    FROM prior_lines p JOIN order_anchor a ON a.user_id = p.user_id
),
history_pairs AS (
    SELECT DISTINCT user_id, product_id FROM prior_lines
)
