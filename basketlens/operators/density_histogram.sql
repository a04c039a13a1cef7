-- uses: history_views feature_table
, nbins AS (SELECT 20 AS b),
hist_input AS (SELECT 0 AS g, order_ratio_by_chance_n5 AS x FROM features)
-- include: histogram_bins
SELECT bin, bin_lo, bin_hi, n, n / (cnt * w) AS density FROM hist
