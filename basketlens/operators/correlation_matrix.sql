-- uses: history_views feature_table
, cols AS (
    SELECT * FROM (VALUES ('y'), ('total_buy_n5'), ('total_buy_ratio_n5'),
        ('order_ratio_by_chance_n5'), ('useritem_order_days_max_n5'),
        ('useritem_order_days_min_n5')) AS t(name)
),
wide AS (
    SELECT row_number() OVER () AS rid, y::DOUBLE AS y, total_buy_n5::DOUBLE AS total_buy_n5,
           total_buy_ratio_n5, order_ratio_by_chance_n5, useritem_order_days_max_n5,
           useritem_order_days_min_n5
    FROM features
),
long AS (
    UNPIVOT wide ON y, total_buy_n5, total_buy_ratio_n5, order_ratio_by_chance_n5,
        useritem_order_days_max_n5, useritem_order_days_min_n5
    INTO NAME name VALUE v
),
stats AS (
    SELECT a.name AS col_a, b.name AS col_b, count(*) AS n,
           regr_sxy(b.v, a.v) AS sxy, regr_sxx(b.v, a.v) AS sxx, regr_syy(b.v, a.v) AS syy
    FROM long a JOIN long b ON a.rid = b.rid
    GROUP BY a.name, b.name
)
SELECT c1.name AS col_a, c2.name AS col_b,
       CASE WHEN s.n >= 2 AND s.sxx > 0 AND s.syy > 0 THEN s.sxy / sqrt(s.sxx * s.syy) END AS r
FROM cols c1 CROSS JOIN cols c2
LEFT JOIN stats s ON s.col_a = c1.name AND s.col_b = c2.name
