WITH flags AS (
    SELECT fund, account, cycle_date, max_share, flag_pooled, (max_share >= 0.05)::INT AS flag_threshold,
           (EXISTS (FROM lookup_lists l WHERE list_name = 'tracked' AND l.fund = a.fund AND l.account = a.account
                    AND date_diff('month', as_of, cycle_date) = 12))::INT AS flag_prior
    FROM (SELECT fund, account, cycle_date, bool_and(coalesce(holder_code, 0) IN (9, 995))::INT AS flag_pooled
          FROM {{monitored_holdings}} GROUP BY ALL) a
    JOIN (SELECT fund, account, max(share) AS max_share FROM {{monthly_ownership_shares}} GROUP BY ALL)
         USING (fund, account)
)
SELECT *, (flag_pooled = 0 AND flag_threshold + flag_prior > 0)::INT AS tracked FROM flags
