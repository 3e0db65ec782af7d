WITH held AS {{monitored_holdings}}, roster AS (
    SELECT DISTINCT fund FROM lookup_lists
    WHERE list_name = 'roster' AND fund IS NOT NULL
      AND date_diff('month', as_of, (SELECT max(price_date) FROM held)) = 0
), compared AS (
    SELECT fund, (SELECT max(price_date) FROM held) AS cycle_date,
           CASE WHEN d.fund IS NULL THEN 'roster_only' WHEN roster.fund IS NULL THEN 'data_only'
                ELSE 'both' END AS status,
           fund_type, coalesce(n, 0) AS n_rows, total_shares
    FROM (SELECT fund, min(fund_type) AS fund_type, count(*) AS n, sum(shares) AS total_shares
          FROM held GROUP BY fund) d
    FULL JOIN roster USING (fund)
)
SELECT *, bool_and(status <> 'roster_only') OVER () AS gate_passed FROM compared
