SELECT neighbourhood, count(*) AS n_listings, count(DISTINCT host_id) AS n_hosts,
       avg(try_cast(regexp_extract(translate(price, '$,', ''), '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE)) AS mean_price,
       avg(square_feet) FILTER (isfinite(square_feet)) AS mean_square_feet,
       count(DISTINCT description) AS n_descriptions,
       count(DISTINCT reviews_per_month) FILTER (isfinite(reviews_per_month)) AS n_review_rates
FROM listings WHERE neighbourhood IS NOT NULL GROUP BY neighbourhood
