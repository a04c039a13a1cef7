-- uses: history_views feature_table
, nbins AS (SELECT 50 AS b),
hist_input AS (SELECT y AS g, useritem_order_days_min_n5 AS x FROM features)
-- include: histogram_bins
SELECT g AS y, bin, bin_lo, bin_hi, n FROM hist
