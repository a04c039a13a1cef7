-- The feature table in long form: run ends are the distinct bought slots
-- below 5 plus 5; each run starts after the previous end.
, run_ends AS (
    SELECT DISTINCT user_id, product_id, slot AS e FROM line_slots WHERE slot < 5
    UNION
    SELECT DISTINCT user_id, product_id, 5 AS e FROM line_slots
),
runs AS (
    SELECT user_id, product_id, e,
           coalesce(lag(e) OVER (PARTITION BY user_id, product_id ORDER BY e), 0) AS s
    FROM run_ends
),
run_values AS (
    SELECT r.user_id, r.product_id, r.e,
           CASE WHEN count(*) FILTER (WHERE g.gap IS NULL AND g.k < 5) > 0 THEN NULL
                ELSE sum(coalesce(g.gap, 0)) END AS v
    FROM runs r JOIN slot_gaps g ON g.user_id = r.user_id AND g.k > r.s AND g.k <= r.e
    GROUP BY r.user_id, r.product_id, r.e
),
pair_stats AS (
    SELECT user_id, product_id,
           count(*) FILTER (WHERE slot <= 5) AS total, max(slot) AS oldest
    FROM line_slots GROUP BY user_id, product_id
),
gap_stats AS (
    SELECT user_id, product_id,
           coalesce(max(v), 0) AS mx,
           min(v) FILTER (WHERE e < 5) AS min_head,
           max(v) FILTER (WHERE e = 5) AS tail,
           min(v) AS min_all
    FROM run_values GROUP BY user_id, product_id
),
features AS (
    SELECT p.user_id, p.product_id,
           right('00' || p.user_id::VARCHAR, 6) || '-' || right('0000' || p.product_id::VARCHAR, 6)
               AS up_pair,
           (CASE WHEN t.user_id IS NULL THEN 0 ELSE 1 END)::INTEGER AS y,
           p.total::BIGINT AS total_buy_n5,
           p.total::DOUBLE / 5 AS total_buy_ratio_n5,
           p.total::DOUBLE / least(p.oldest, 5) AS order_ratio_by_chance_n5,
           g.mx::DOUBLE AS useritem_order_days_max_n5,
           (CASE WHEN d5.gap IS NULL THEN coalesce(g.min_head, g.mx)
                 WHEN g.tail IS NULL THEN NULL
                 ELSE g.min_all END)::DOUBLE AS useritem_order_days_min_n5
    FROM pair_stats p
    JOIN gap_stats g ON g.user_id = p.user_id AND g.product_id = p.product_id
    JOIN slot_gaps d5 ON d5.user_id = p.user_id AND d5.k = 5
    LEFT JOIN (SELECT DISTINCT user_id, product_id FROM train_lines) t
        ON t.user_id = p.user_id AND t.product_id = p.product_id
)
