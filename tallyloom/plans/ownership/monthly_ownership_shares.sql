WITH held AS {{monitored_holdings}}, monthly AS (
    SELECT fund, account, year_month, coalesce(fsum(shares), 0) AS shares
    FROM (SELECT fund, account, unnest((SELECT list(DISTINCT year_month) FROM held)) AS year_month
          FROM (SELECT DISTINCT fund, account FROM held))
    LEFT JOIN held USING (fund, account, year_month)
    GROUP BY ALL
)
SELECT *, fsum(shares) OVER (PARTITION BY fund, year_month) AS fund_shares,
       coalesce(shares / nullif(fund_shares, 0), 0) AS share
FROM monthly
