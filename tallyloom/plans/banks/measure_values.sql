-- The finite values of the 32 measures, one per row, numbered in table order.
SELECT * FROM (
    SELECT filing_id, generate_subscripts(measures, 1) AS slot, unnest(measures) AS x
    FROM (SELECT filing_id, [
              asset, liability, deposits, core_deposits, loans, loss_reserve, goodwill, intangibles, premises,
              surplus, tier1_capital, money_market, employees, offices, efficiency, return_on_equity,
              operating_margin, loan_ratio, interest_margin, charge_off_rate, asset_growth, past_due_rate, fee_share,
              liquidity, county_gdp_growth, labor_force_change, unemployment, income_change, population_growth,
              education_growth, home_price_change, vacancy_rate] AS measures
          FROM bank_quarters))
WHERE isfinite(x)
