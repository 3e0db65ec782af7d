WITH words AS (
    SELECT strftime(review_date, '%Y_%m') AS year_month,
           regexp_replace(unnest(regexp_split_to_array(lower(review_text), '[[:space:]]')), '[[:punct:]0-9]', '', 'g')
           AS word
    FROM reviews WHERE category = 'stay' AND review_date IS NOT NULL
)
SELECT year_month, (row_number() OVER (PARTITION BY year_month ORDER BY count(*) DESC, word))::INT AS rank_no,
       word, count(*) AS n
FROM words ANTI JOIN lookup_lists ON list_name = 'stopword' AND term = word
WHERE word <> '' GROUP BY year_month, word QUALIFY rank_no <= 10
