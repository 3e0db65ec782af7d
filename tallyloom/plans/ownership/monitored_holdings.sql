-- The holdings in scope, with retired fund numbers replaced.
SELECT CASE h.fund WHEN 1901 THEN 1001 WHEN 1902 THEN 1002 WHEN 2901 THEN 2001 ELSE h.fund END AS fund,
       account, price_date, strftime(price_date, '%Y_%m') AS year_month, fund_type, holder_code, name1,
       if(isfinite(h.shares), h.shares, 0) AS shares, max(price_date) OVER () AS cycle_date
FROM holdings h
WHERE h.fund IS NOT NULL AND account IS NOT NULL AND price_date IS NOT NULL
  AND (fund_type IN ('EQUITY', 'VARIABLE') OR (fund_type = 'INTERVAL' AND h.fund = 3001))
