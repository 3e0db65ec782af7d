SELECT entity, count(*) AS n_orders,
       count(*) FILTER (sales_order IN (SELECT sales_order FROM service_rates)) AS n_covered,
       n_covered / n_orders AS coverage
FROM (
    SELECT DISTINCT account_entity AS entity, sales_order
    FROM {{keyed_lines}} JOIN {{receivables_reconciliation}}
         USING (account_entity, source_entity, customer, invoice, txn_type)
    WHERE status = 'both' AND sales_order IS NOT NULL
)
GROUP BY entity
