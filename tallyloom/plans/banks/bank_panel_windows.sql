WITH usable AS (
    SELECT cert, report_date, value_change,
           [return_on_equity, operating_margin, asset, tier1_capital, core_deposits, loan_ratio, county_gdp_growth,
            labor_force_change, unemployment, income_change, population_growth, education_growth] AS vector
    FROM {{last_amendments}}
    WHERE year(report_date) BETWEEN 2012 AND 2018 AND value_change BETWEEN -0.25 AND 0.25
      AND len(list_filter(vector, lambda x: isfinite(x))) = 12
), panel AS (
    SELECT * FROM usable QUALIFY count(*) OVER (PARTITION BY cert) = count(DISTINCT report_date) OVER ()
)
SELECT cert, report_date AS end_date,
       list(vector) OVER (PARTITION BY cert ORDER BY report_date ROWS 3 PRECEDING) AS features, value_change AS label
FROM panel QUALIFY len(features) = 4
