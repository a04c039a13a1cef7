, score_counts AS (
    SELECT order_ratio_by_chance_n5 AS s,
           count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y <> 1) AS neg
    FROM features WHERE order_ratio_by_chance_n5 IS NOT NULL AND y IS NOT NULL
    GROUP BY order_ratio_by_chance_n5
),
score_totals AS (
    SELECT coalesce(sum(pos), 0)::DOUBLE AS p, coalesce(sum(neg), 0)::DOUBLE AS n FROM score_counts
),
score_cum AS (
    SELECT s, pos, neg,
           sum(pos) OVER (ORDER BY s DESC)::DOUBLE AS cp, sum(neg) OVER (ORDER BY s DESC)::DOUBLE AS cn
    FROM score_counts
)
