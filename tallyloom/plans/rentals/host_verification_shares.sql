WITH hosts AS (
    SELECT host_id, verifications FROM listings QUALIFY listing_id = min(listing_id) OVER (PARTITION BY host_id)
), held AS (
    SELECT host_id, trim(unnest(string_split(verifications, ',')), ' []''') AS verification FROM hosts
), counted AS (
    SELECT verification, count(DISTINCT host_id) AS n_hosts FROM held
    WHERE verification NOT IN ('', 'None') GROUP BY verification
)
SELECT *, n_hosts / (SELECT count(*) FROM hosts) AS share,
       (row_number() OVER (ORDER BY n_hosts DESC, verification))::INT AS rank_no, rank_no <= 5 AS top_five
FROM counted
