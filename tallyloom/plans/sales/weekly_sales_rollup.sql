WITH sales AS {{parsed_sales}}, calendar AS (
    SELECT manufacturer, unnest((SELECT generate_series(min(week_start), max(week_start), INTERVAL 7 DAY)
                                 FROM sales))::DATE AS week_start
    FROM (SELECT DISTINCT manufacturer FROM sales)
)
SELECT manufacturer, week_start, count(amounts) AS n_rows,
       coalesce(sum(amounts[1]), 0)::DECIMAL(24, 2) AS ordered, coalesce(sum(amounts[2]), 0)::DECIMAL(24, 2) AS shipped,
       coalesce(sum(amounts[3]), 0)::DECIMAL(24, 2) AS refunded,
       coalesce(sum(amounts[4]), 0)::DECIMAL(24, 2) AS ordered_units,
       coalesce(sum(amounts[5]), 0)::DECIMAL(24, 2) AS shipped_units
FROM calendar LEFT JOIN sales USING (manufacturer, week_start) GROUP BY manufacturer, week_start
