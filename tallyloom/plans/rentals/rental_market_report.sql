WITH days AS {{priced_calendar}}, hosts AS (
    SELECT count(*) AS n, nullif(count(*) FILTER (is_superhost = 't'), 0) AS n_super,
           nullif(count(*) FILTER (is_superhost = 'f'), 0) AS n_regular
    FROM listings GROUP BY host_id
), by_listing AS (
    SELECT avg(night_price) AS price FROM days
    WHERE available = 't' AND stay_date BETWEEN '2020-01-01' AND '2020-03-01' GROUP BY listing_id
), by_day AS (
    SELECT stay_date, avg(night_price) AS price FROM days GROUP BY stay_date
), january AS (
    SELECT price FROM by_day WHERE stay_date BETWEEN '2020-01-01' AND '2020-01-31'
)
SELECT coalesce(sum(n), 0)::BIGINT AS n_listings, count(*) AS n_hosts, avg(n) AS per_host_mean,
       stddev_samp(n) AS per_host_std, median(n) AS per_host_median, min(n) AS per_host_min, max(n) AS per_host_max,
       avg(n_super) AS super_mean, stddev_samp(n_super) AS super_std,
       avg(n_regular) AS regular_mean, stddev_samp(n_regular) AS regular_std,
       (SELECT avg(price) FROM by_listing) AS price_mean, (SELECT stddev_pop(price) FROM by_listing) AS price_std,
       (SELECT stay_date FROM by_day WHERE price IS NOT NULL AND stay_date BETWEEN '2019-11-23' AND '2019-12-01'
        ORDER BY price DESC, stay_date LIMIT 1) AS peak_date,
       (SELECT avg(price) FROM january) AS january_mean, (SELECT stddev_samp(price) FROM january) AS january_std
FROM hosts
