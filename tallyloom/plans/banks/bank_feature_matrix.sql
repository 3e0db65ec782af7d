WITH complete AS (
    SELECT filing_id, slot, x, county, state_code, age_band, mutual
    FROM {{measure_values}} JOIN bank_quarters USING (filing_id)
    WHERE county || state_code || age_band || mutual IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY filing_id) = 32
), encoded AS (
    SELECT filing_id, slot,
           [dense_rank() OVER (ORDER BY county) - 1, dense_rank() OVER (ORDER BY state_code) - 1,
            dense_rank() OVER (ORDER BY age_band) - 1, dense_rank() OVER (ORDER BY mutual) - 1]::DOUBLE[] AS codes,
           coalesce((x - min(x) OVER measure) / nullif(max(x) OVER measure - min(x) OVER measure, 0), 0) AS scaled
    FROM complete WINDOW measure AS (PARTITION BY slot)
)
SELECT filing_id, codes || list(scaled ORDER BY slot) AS features FROM encoded GROUP BY filing_id, codes
