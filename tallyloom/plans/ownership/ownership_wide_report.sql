WITH months AS (
    SELECT * FROM (SELECT * EXCLUDE (fund_shares) FROM {{monthly_ownership_shares}})
    PIVOT (sum(shares) AS shares, sum(share) AS pct FOR year_month IN (
        '2020_12' AS py_dec, '2021_01' AS jan, '2021_02' AS feb, '2021_03' AS mar, '2021_04' AS apr,
        '2021_05' AS may, '2021_06' AS jun, '2021_07' AS jul, '2021_08' AS aug, '2021_09' AS sep,
        '2021_10' AS oct, '2021_11' AS nov, '2021_12' AS "dec"))
)
SELECT fund, account, account_name, batch,
       coalesce(COLUMNS('^(.*)_shares$'), 0) AS "shares_\1", coalesce(COLUMNS('^(.*)_pct$'), 0) AS "pct_\1",
       flag_pooled, flag_threshold, flag_prior, tracked
FROM {{ownership_monitoring_cycle}}
JOIN months USING (fund, account)
JOIN (SELECT fund, account, min(name1) AS account_name FROM {{monitored_holdings}} GROUP BY ALL) USING (fund, account)
JOIN {{fund_export_batches}} USING (fund)
