WITH ratings AS {{filled_ratings}}, compared AS (
    SELECT a.response_id, b.response_id AS neighbour_id,
           count(*) FILTER (a.rating = b.rating AND a.rating <> 0)
           / greatest(count(*) FILTER (a.rating <> 0 OR b.rating <> 0), 1) AS similarity
    FROM ratings a JOIN ratings b USING (survey_id, item) WHERE a.response_id <> b.response_id GROUP BY ALL
)
SELECT response_id,
       (row_number() OVER (PARTITION BY response_id ORDER BY similarity DESC, neighbour_id))::INT AS rank_no,
       neighbour_id, similarity
FROM compared QUALIFY rank_no <= 3
