WITH RECURSIVE funds AS (
    SELECT *, row_number() OVER (ORDER BY fund_type, fund) AS place
    FROM (SELECT fund, min(fund_type) AS fund_type, count(DISTINCT account) AS n_accounts
          FROM {{monitored_holdings}} GROUP BY fund)
), packed AS (
    SELECT *, 1 AS batch, n_accounts AS running_accounts, 1 AS running_funds FROM funds WHERE place = 1
    UNION ALL
    SELECT fund, fund_type, n_accounts, place, batch + opens::INT,
           if(opens, 0, running_accounts) + n_accounts, if(opens, 0, running_funds) + 1
    FROM (SELECT f.*, batch, running_accounts, running_funds,
                 f.fund_type <> p.fund_type OR running_funds = 20 OR running_accounts + f.n_accounts >= 60000 AS opens
          FROM packed p JOIN funds f ON f.place = p.place + 1)
)
SELECT * EXCLUDE (place) FROM packed
