WITH products AS (
    SELECT product, count(*) AS n_lines, coalesce(sum(price), 0)::DECIMAL(24, 2) AS price
    FROM {{keyed_lines}} WHERE NOT contains(product, 'FREIGHT') GROUP BY product
)
SELECT product,
       CASE WHEN bool_or(list_name = 'override') THEN 'override'
            WHEN bool_or(list_name = 'service' AND detail = 'advisory') THEN 'advisory'
            WHEN bool_or(list_name = 'service' AND detail = 'support') THEN 'support'
            WHEN bool_or(list_name = 'scope' AND detail = 'primary_a') THEN 'primary_a'
            WHEN bool_or(list_name = 'scope' AND detail = 'primary_b') THEN 'primary_b'
            ELSE 'out_of_scope' END AS category,
       n_lines, price
FROM products LEFT JOIN lookup_lists ON trim(term, ' ') = product
GROUP BY product, n_lines, price
