SELECT product_group, week_start, count(*) AS n_rows, sum(amounts[1])::DECIMAL(24, 2) AS ordered,
       sum(amounts[2])::DECIMAL(24, 2) AS shipped, sum(amounts[3])::DECIMAL(24, 2) AS refunded
FROM {{parsed_sales}} GROUP BY product_group, week_start
