SELECT zipcode, (row_number() OVER (ORDER BY gap DESC, zipcode))::INT AS rank_no,
       n_listings, weekend_price, weekday_price, gap
FROM (SELECT trim(l.zipcode, ' ') AS zipcode, count(DISTINCT listing_id) AS n_listings,
             avg(night_price) FILTER (isodow(stay_date) > 5) AS weekend_price,
             avg(night_price) FILTER (isodow(stay_date) <= 5) AS weekday_price,
             abs(weekend_price - weekday_price) AS gap
      FROM {{priced_calendar}} JOIN listings l USING (listing_id)
      WHERE stay_date BETWEEN '2020-01-01' AND '2020-04-01' GROUP BY 1)
WHERE zipcode IS NOT NULL AND n_listings >= 30 AND gap IS NOT NULL
QUALIFY rank_no <= 5
