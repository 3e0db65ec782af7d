-- All columns of the last filing of each bank and readable date.
SELECT *, count(*) OVER (PARTITION BY cert, report_date) AS n_versions
FROM (SELECT * REPLACE (try_strptime(translate(report_date, '/-', ''), '%Y%m%d')::DATE AS report_date)
      FROM bank_quarters WHERE regexp_full_match(report_date, '\d{8}|\d{4}/\d\d/\d\d|\d{4}-\d\d-\d\d'))
WHERE report_date IS NOT NULL
QUALIFY filing_id = max(filing_id) OVER (PARTITION BY cert, report_date)
