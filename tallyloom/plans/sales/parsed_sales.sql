-- The dated sales records with their week and their five amounts as numbers.
SELECT coalesce(manufacturer, 'UNKNOWN') AS manufacturer, coalesce(product_group, 'UNKNOWN') AS product_group,
       date_trunc('week', record_day)::DATE AS week_start,
       list_transform([ordered, shipped, refunded, ordered_units, shipped_units], lambda amount: coalesce(try_cast(
           regexp_extract(regexp_replace(translate(trim(amount, ' '), '$,', ''), '^\((.*)\)$', '-\1'),
                          '^-?[0-9]+(\.[0-9]+)?$') AS DECIMAL(24, 2)), 0)) AS amounts
FROM daily_sales WHERE record_day IS NOT NULL
