WITH deviations AS (
    SELECT manufacturer, row_number() OVER (whole ORDER BY week_start) AS t, count(*) OVER whole AS n,
           least(ceil(12 * (n / 100) ** 0.25), n - 1)::INT AS lags, ordered - avg(ordered) OVER whole AS e
    FROM {{weekly_sales_rollup}} WINDOW whole AS (PARTITION BY manufacturer)
    QUALIFY min(ordered) OVER whole < max(ordered) OVER whole
), long_run AS (
    SELECT a.manufacturer, sum(a.e * b.e * (1 - abs(a.t - b.t) / (a.lags + 1)) / a.n) AS variance
    FROM deviations a JOIN deviations b ON a.manufacturer = b.manufacturer AND abs(a.t - b.t) <= a.lags
    GROUP BY a.manufacturer
), tested AS (
    SELECT manufacturer, lags, sum(walk * walk / n / n / variance) AS statistic
    FROM (SELECT *, sum(e) OVER (PARTITION BY manufacturer ORDER BY t) AS walk FROM deviations)
    JOIN long_run USING (manufacturer) GROUP BY manufacturer, lags
)
SELECT *, CASE WHEN statistic < 0.347 THEN 0.1
               WHEN statistic < 0.463 THEN 0.1 - 0.05 * (statistic - 0.347) / 0.116
               WHEN statistic < 0.574 THEN 0.05 - 0.025 * (statistic - 0.463) / 0.111
               WHEN statistic < 0.739 THEN 0.025 - 0.015 * (statistic - 0.574) / 0.165
               ELSE 0.01 END AS p_value,
       p_value >= 0.05 AS stationary
FROM tested
