WITH rates AS (
    SELECT sales_order, max(support_rate) FILTER (isfinite(support_rate)) AS support_rate,
           max(advisory_rate) FILTER (isfinite(advisory_rate)) AS advisory_rate
    FROM service_rates GROUP BY sales_order
), shares AS (
    SELECT account_entity AS entity, customer, invoice, txn_type,
           coalesce(sum(l.price), 0)::DECIMAL(24, 2) AS total_price,
           coalesce(sum(l.price) FILTER (category = 'primary_a') / nullif(total_price, 0), 0) AS primary_a,
           coalesce(sum(l.price) FILTER (category = 'primary_b') / nullif(total_price, 0), 0) AS primary_b,
           coalesce(sum(l.price) FILTER (category = 'override') / nullif(total_price, 0), 0) AS override,
           coalesce(sum(l.price * support_rate) FILTER (category = 'support') / nullif(total_price, 0), 0) AS support,
           coalesce(sum(l.price * advisory_rate) FILTER (category = 'advisory') / nullif(total_price, 0), 0) AS advisory
    FROM {{keyed_lines}} l JOIN {{product_scope_tagging}} t USING (product) LEFT JOIN rates USING (sales_order)
    WHERE account_entity = source_entity AND customer IS NOT NULL AND invoice IS NOT NULL AND txn_type IS NOT NULL
    GROUP BY account_entity, customer, invoice, txn_type
)
SELECT *, 1 - primary_a - primary_b - override - support - advisory AS out_of_scope,
       CASE WHEN abs(primary_a + primary_b - 1) <= 1e-9 THEN 'all_in'
            WHEN abs(out_of_scope - 1) <= 1e-9 THEN 'all_out' ELSE 'mixed' END AS scope_label
FROM shares
