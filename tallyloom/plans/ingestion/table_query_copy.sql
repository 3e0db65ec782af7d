SELECT column_name, n_filled > 0 AS kept, n_filled, n_rows
FROM (SELECT count(*) AS n_rows, count(COLUMNS(*)) FROM reviews WHERE category = 'stay')
UNPIVOT (n_filled FOR column_name IN (review_id, category, reviewer, product, review_date, rating, review_text))
