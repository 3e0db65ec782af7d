-- The respondents who answered every multi-select and demographic question.
SELECT * FROM survey_answers
WHERE services || interests || channels IS NOT NULL AND age_code IS NOT NULL AND gender_code IS NOT NULL
  AND education_code IS NOT NULL AND income_code IS NOT NULL
