-- uses: history_views feature_table
, nbins AS (SELECT 20 AS b),
hist_input AS (SELECT 0 AS g, useritem_order_days_max_n5 AS x FROM features)
-- include: histogram_bins
SELECT bin, bin_lo, bin_hi, n FROM hist
