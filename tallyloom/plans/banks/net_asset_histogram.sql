WITH observed AS (
    SELECT group_code, net_asset AS x FROM bank_quarters WHERE group_code IS NOT NULL AND isfinite(net_asset)
), layout AS (
    SELECT group_code, count(*) AS n, min(x) AS low, max(x) - min(x) AS span,
           quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr,
           if(span = 0, 1, greatest(ceil(log2(n) + 1), ceil(span * cbrt(n) / nullif(2 * iqr, 0))))::BIGINT AS n_bins
    FROM observed GROUP BY group_code
), counted AS (
    SELECT group_code, least(floor((x - low) * n_bins / nullif(span, 0)), n_bins - 1)::BIGINT AS bin_no,
           count(*) AS n_values
    FROM observed JOIN layout USING (group_code) GROUP BY ALL
)
SELECT group_code, bin_no, n_bins, low + bin_no * (span / n_bins) AS bin_start, span / n_bins AS bin_width, n_values,
       n_values / nullif(n * bin_width, 0) AS density
FROM counted JOIN layout USING (group_code)
