WITH long AS (
    SELECT group_code, measure, if(isfinite(v), v, NULL) AS x
    FROM bank_quarters UNPIVOT INCLUDE NULLS (v FOR measure IN (asset, liability, net_asset))
)
SELECT group_code, measure, count(x) AS n, count(*) - count(x) AS n_missing, avg(x) AS mean, stddev_samp(x) AS std,
       min(x) AS minimum, quantile_cont(x, 0.25) AS q1, median(x) AS median, quantile_cont(x, 0.75) AS q3,
       max(x) AS maximum, if(minimum < maximum, skewness(x), NULL) AS skew,
       if(minimum < maximum, kurtosis(x), NULL) AS kurtosis
FROM long GROUP BY group_code, measure
