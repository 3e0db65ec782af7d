WITH extremes AS (
    SELECT filing_id, count(*) AS n
    FROM (SELECT filing_id FROM {{measure_values}}
          QUALIFY abs(x - avg(x) OVER (PARTITION BY slot)) > 3 * nullif(stddev_pop(x) OVER (PARTITION BY slot), 0))
    GROUP BY filing_id
), bounded AS (
    SELECT *, quantile_cont(value_change, [0.25, 0.75]) FILTER (isfinite(value_change)) OVER () AS q,
           quantile_cont(net_asset, 0.995) FILTER (isfinite(net_asset)) OVER (PARTITION BY group_code) AS cut
    FROM bank_quarters
)
SELECT filing_id,
       coalesce(value_change > q[1] - 1.5 * (q[2] - q[1]) + 1e-9
                AND value_change < q[2] + 1.5 * (q[2] - q[1]) - 1e-9, false) AS inside_fences,
       coalesce(n, 0)::INT AS n_extreme,
       coalesce(group_code IS NOT NULL AND net_asset > 0 AND net_asset < cut - 1e-6, false) AS inside_trim,
       inside_fences AND inside_trim AND n_extreme = 0 AS keep
FROM bounded LEFT JOIN extremes USING (filing_id)
