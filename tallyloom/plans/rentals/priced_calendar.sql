-- The calendar without repeated rows, with numeric prices.
SELECT DISTINCT listing_id, stay_date, available,
       try_cast(regexp_extract(translate(price, '$,', ''), '^-?[0-9]+(\.[0-9]+)?$') AS DECIMAL(28, 6)) AS night_price
FROM listing_days
