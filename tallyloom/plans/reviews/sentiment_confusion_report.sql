WITH labelled AS (
    SELECT if(rating >= 3, 'positive', 'negative') AS truth, polarity
    FROM {{review_lexicon_sentiment}} JOIN reviews USING (review_id) WHERE isfinite(rating)
), cells AS (
    SELECT *, (SELECT count(*) FROM labelled WHERE actual IN (truth, 'all') AND predicted IN (polarity, 'all')) AS n,
           actual = predicted AND actual <> 'all' AS diagonal
    FROM (SELECT actual, unnest(['positive', 'negative', 'all']) AS predicted
          FROM unnest(['positive', 'negative', 'all']) classes(actual))
), margins AS (
    SELECT *, max(n) OVER (PARTITION BY predicted) AS n_predicted, max(n) OVER (PARTITION BY actual) AS n_actual
    FROM cells
)
SELECT actual, predicted, n, if(diagonal, n / nullif(n_predicted, 0), NULL) AS "precision",
       if(diagonal, n / nullif(n_actual, 0), NULL) AS recall,
       if(diagonal, 2 * n / nullif(n_predicted + n_actual, 0), NULL) AS f1,
       if(actual = 'all' AND predicted = 'all', (SELECT avg((truth = polarity)::INT) FROM labelled), NULL) AS accuracy
FROM margins
