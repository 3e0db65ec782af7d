WITH texts AS (
    SELECT review_id, regexp_extract_all(replace(lower(review_text), '’', ''''), '[a-z'']+') AS tokens
    FROM reviews WHERE review_text IS NOT NULL
), lexicon AS (
    SELECT term, bool_or(list_name = 'booster') AS boosts, bool_or(list_name = 'negation') AS negates,
           max(try_cast(detail AS DOUBLE)) FILTER (list_name = 'valence' AND isfinite(try_cast(detail AS DOUBLE))) AS v
    FROM lookup_lists GROUP BY term
), hits AS (
    SELECT review_id, (v + if(lag(boosts) OVER in_text, 0.293 * sign(v), 0))
           * if(bool_or(negates) OVER (in_text ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING), -0.74, 1) AS worth
    FROM (SELECT review_id, generate_subscripts(tokens, 1) AS place, unnest(tokens) AS term FROM texts)
    LEFT JOIN lexicon USING (term) WINDOW in_text AS (PARTITION BY review_id ORDER BY place)
)
SELECT review_id, count(worth)::INT AS n_hits, coalesce(sum(worth) / sqrt(sum(worth) ** 2 + 15), 0) AS score,
       if(score >= 0.1, 'positive', 'negative') AS polarity
FROM texts LEFT JOIN hits USING (review_id) GROUP BY review_id
