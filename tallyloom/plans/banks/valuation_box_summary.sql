WITH changes AS (
    SELECT report_date, value_change AS x, quantile_cont(x, 0.25) OVER same_date AS q1,
           median(x) OVER same_date AS median, quantile_cont(x, 0.75) OVER same_date AS q3,
           x BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS inside
    FROM {{last_amendments}} WHERE value_change BETWEEN -0.25 AND 0.25
    WINDOW same_date AS (PARTITION BY report_date)
)
SELECT report_date, count(*) AS n, q1, median, q3, min(x) FILTER (inside) AS whisker_low,
       max(x) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS n_outliers
FROM changes GROUP BY report_date, q1, median, q3
