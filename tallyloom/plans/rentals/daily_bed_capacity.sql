SELECT *, avg(capacity) OVER () AS capacity_mean, stddev_samp(capacity) OVER () AS capacity_std,
       avg(price_per_bed) OVER () AS price_mean, stddev_samp(price_per_bed) OVER () AS price_std
FROM (SELECT stay_date, sum(beds) AS capacity, avg(night_price / beds) AS price_per_bed
      FROM {{priced_calendar}} JOIN listings USING (listing_id)
      WHERE available = 't' AND stay_date BETWEEN '2020-01-01' AND '2020-04-01' AND isfinite(beds) AND beds > 0
      GROUP BY stay_date)
