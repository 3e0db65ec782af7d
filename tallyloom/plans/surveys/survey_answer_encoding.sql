WITH pieces AS (
    SELECT *, [trim(piece, ' ') FOR piece IN string_split(services, ',')] AS s,
           [trim(piece, ' ') FOR piece IN string_split(interests, ',')] AS i,
           [trim(piece, ' ') FOR piece IN string_split(channels, ',')] AS c
    FROM {{complete_respondents}}
)
SELECT response_id, [list_contains(s, j::VARCHAR)::INT FOR j IN range(1, 6)] AS service_flags,
       [list_contains(i, j::VARCHAR)::INT FOR j IN range(1, 11)] AS interest_flags,
       [list_contains(c, j::VARCHAR)::INT FOR j IN range(1, 4)] AS channel_flags,
       [(age_code = j)::INT FOR j IN range(1, 7)] || [(gender_code = j)::INT FOR j IN range(1, 4)]
       || [(education_code = j)::INT FOR j IN range(1, 7)] || [(income_code = j)::INT FOR j IN range(1, 8)]
       AS code_flags
FROM pieces
