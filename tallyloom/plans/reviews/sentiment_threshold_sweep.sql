WITH labelled AS (
    SELECT rating >= 3 AS truth, score
    FROM {{review_lexicon_sentiment}} JOIN reviews USING (review_id) WHERE isfinite(rating)
), swept AS (
    SELECT point_no::INT AS point_no, threshold,
           (SELECT count(*) FROM labelled WHERE score >= threshold) AS n_predicted,
           (SELECT avg(((score >= threshold) = truth)::INT) FROM labelled) AS accuracy,
           (SELECT avg(truth::INT) FROM labelled WHERE score >= threshold) AS "precision",
           (SELECT avg((score >= threshold)::INT) FROM labelled WHERE truth) AS recall
    FROM (SELECT point_no, -1 + 2 * point_no / 1587 AS threshold FROM range(1588) grid(point_no))
)
SELECT *, accuracy IS NOT NULL AND row_number() OVER (ORDER BY accuracy DESC, point_no) = 1 AS best_accuracy,
       "precision" IS NOT NULL AND row_number() OVER (ORDER BY "precision" DESC, point_no) = 1 AS best_precision,
       recall IS NOT NULL AND row_number() OVER (ORDER BY recall DESC, point_no) = 1 AS best_recall
FROM swept
