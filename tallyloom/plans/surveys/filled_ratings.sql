-- One row per complete respondent and rating; a skipped rating takes its fielding's median.
SELECT survey_id, response_id, item,
       coalesce(given, trunc(median(given) OVER (PARTITION BY survey_id, item)), 0)::INT AS rating
FROM {{complete_respondents}} UNPIVOT INCLUDE NULLS (given FOR item IN (COLUMNS('^q\d_p\d$')))
