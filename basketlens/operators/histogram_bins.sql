-- Equal-width bins of the value x per class g over the class's own range;
-- expects a CTE hist_input(g, x) defined before it.
, hist_range AS (
    SELECT g,
           CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
           CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi,
           count(*) AS cnt
    FROM hist_input WHERE x IS NOT NULL GROUP BY g
),
hist_width AS (
    SELECT g, lo, hi, cnt, (hi - lo) / nbins.b AS w, nbins.b AS b FROM hist_range, nbins
),
hist_counts AS (
    SELECT i.g, least(floor((i.x - r.lo) / r.w), r.b - 1)::INTEGER AS bin, count(*) AS n
    FROM hist_input i JOIN hist_width r ON r.g IS NOT DISTINCT FROM i.g
    WHERE i.x IS NOT NULL GROUP BY ALL
),
hist AS (
    SELECT r.g, s.bin::INTEGER AS bin, r.lo + s.bin * r.w AS bin_lo, r.lo + s.bin * r.w + r.w AS bin_hi,
           coalesce(c.n, 0)::BIGINT AS n, r.cnt, r.w
    FROM hist_width r CROSS JOIN range(0, (SELECT b FROM nbins)) s(bin)
    LEFT JOIN hist_counts c ON c.g IS NOT DISTINCT FROM r.g AND c.bin = s.bin
)
