WITH held AS {{monitored_holdings}}, last_year AS (
    SELECT DISTINCT fund FROM lookup_lists
    WHERE list_name = 'roster' AND fund IS NOT NULL
      AND date_diff('month', as_of, (SELECT max(price_date) FROM held)) = 12
), changed AS (
    SELECT fund, if(fund_type IS NULL, 'Discontinued', 'New') AS status, fund_type,
           (SELECT max(price_date) FROM held) AS cycle_date
    FROM (SELECT fund, min(fund_type) AS fund_type FROM held GROUP BY fund) d FULL JOIN last_year USING (fund)
    WHERE d.fund IS NULL OR last_year.fund IS NULL
)
SELECT *, strftime(cycle_date - INTERVAL 1 YEAR, '%Y.%m') AS prior_period FROM changed
