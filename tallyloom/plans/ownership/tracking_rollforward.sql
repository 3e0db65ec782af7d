SELECT fund, account, cycle_date AS as_of, strftime(cycle_date + INTERVAL 1 YEAR, '%Y.%m') AS for_period,
       coalesce(string_agg(DISTINCT name1, ',' ORDER BY name1), '') AS names, sum(shares) AS shares
FROM {{monitored_holdings}} JOIN {{ownership_monitoring_cycle}} USING (fund, account, cycle_date)
WHERE tracked = 1
GROUP BY fund, account, cycle_date
