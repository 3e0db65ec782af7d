WITH homes AS (SELECT listing_id, host_id, trim(zipcode, ' ') AS zipcode FROM listings)
SELECT zipcode, (row_number() OVER (ORDER BY mean_price DESC, zipcode))::INT AS rank_no, mean_price, n_active, n_hosts
FROM (SELECT zipcode, avg(night_price) AS mean_price, count(DISTINCT listing_id) AS n_active
      FROM {{priced_calendar}} JOIN homes USING (listing_id)
      WHERE available = 't' AND stay_date BETWEEN '2020-01-01' AND '2020-02-01' GROUP BY zipcode)
JOIN (SELECT zipcode, count(DISTINCT host_id) AS n_hosts FROM homes GROUP BY zipcode) USING (zipcode)
WHERE n_active >= 30 AND mean_price IS NOT NULL
QUALIFY rank_no <= 5
