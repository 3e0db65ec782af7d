WITH invoices AS MATERIALIZED (
    SELECT entity, customer, invoice, txn_type, coalesce(sum(outstanding), 0)::DECIMAL(24, 2) AS balance,
           row_number() OVER () AS id
    FROM {{keyed_ledger}} GROUP BY entity, customer, invoice, txn_type
), mix AS (
    SELECT * FROM {{invoice_category_mix}}
    UNPIVOT (ratio FOR category IN (primary_a, primary_b, override, support, advisory, out_of_scope))
), tier_1 AS (
    SELECT id, entity, customer, balance, 1 AS tier, category, ratio
    FROM invoices JOIN mix USING (entity, customer, invoice, txn_type)
), tiers_1_2 AS (
    FROM tier_1 UNION ALL
    SELECT id, entity, customer, balance, 2, category, ratio
    FROM invoices JOIN (SELECT entity, customer, category, sum(balance * ratio) / sum(balance) AS ratio
                        FROM tier_1 GROUP BY ALL HAVING sum(balance) <> 0) USING (entity, customer)
    WHERE id NOT IN (SELECT id FROM tier_1)
), tiers AS (
    FROM tiers_1_2 UNION ALL
    SELECT id, entity, customer, balance, 3, category, ratio
    FROM invoices JOIN (SELECT entity, category, sum(balance * ratio) / sum(balance) AS ratio
                        FROM tiers_1_2 GROUP BY ALL HAVING sum(balance) <> 0) USING (entity)
    WHERE id NOT IN (SELECT id FROM tiers_1_2)
), amounts AS (
    SELECT id, tier, map_from_entries(list((category, balance * ratio))) AS amount FROM tiers GROUP BY id, tier
)
SELECT entity, customer, invoice, txn_type, coalesce(amounts.tier, 0) AS tier, balance,
       coalesce(amount['primary_a'], 0) AS primary_a, coalesce(amount['primary_b'], 0) AS primary_b,
       coalesce(amount['override'], 0) AS override, coalesce(amount['support'], 0) AS support,
       coalesce(amount['advisory'], 0) AS advisory, coalesce(amount['out_of_scope'], 0) AS out_of_scope,
       if(amounts.tier IS NULL, balance::DOUBLE, 0) AS unallocated
FROM invoices LEFT JOIN amounts USING (id)
