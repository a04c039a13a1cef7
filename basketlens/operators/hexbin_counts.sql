-- uses: history_views feature_table
, pts AS (
    SELECT y, useritem_order_days_max_n5 AS x, order_ratio_by_chance_n5 AS yv FROM features
    WHERE useritem_order_days_max_n5 IS NOT NULL AND order_ratio_by_chance_n5 IS NOT NULL
      AND y IS NOT NULL
),
rng AS (
    SELECT y,
           CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS xl,
           CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS xh,
           CASE WHEN min(yv) = max(yv) THEN min(yv) - 0.5 ELSE min(yv) END AS yl,
           CASE WHEN min(yv) = max(yv) THEN max(yv) + 0.5 ELSE max(yv) END AS yh
    FROM pts GROUP BY y
),
uv AS (
    SELECT p.y, (p.x - r.xl) * 50.0 / (r.xh - r.xl) AS u, (p.yv - r.yl) * 28.0 / (r.yh - r.yl) AS v
    FROM pts p JOIN rng r ON r.y = p.y
),
cand AS (
    SELECT y, u, v, round(u) AS au, round(v) AS av, floor(u) + 0.5 AS bu, floor(v) + 0.5 AS bv FROM uv
)
SELECT y,
       (CASE WHEN (u - au) ^ 2 + 3 * (v - av) ^ 2 < (u - bu) ^ 2 + 3 * (v - bv) ^ 2 THEN au ELSE bu END)::DOUBLE AS cx,
       (CASE WHEN (u - au) ^ 2 + 3 * (v - av) ^ 2 < (u - bu) ^ 2 + 3 * (v - bv) ^ 2 THEN av ELSE bv END)::DOUBLE AS cy,
       count(*)::BIGINT AS n
FROM cand GROUP BY ALL
