SELECT CASE grouping(tier, entity) WHEN 0 THEN 'entity' WHEN 1 THEN 'tier' ELSE 'all' END AS total_level,
       tier, entity, count(*) AS n_invoices, coalesce(sum(a.balance), 0)::DECIMAL(24, 2) AS balance,
       coalesce(sum(primary_a), 0) AS primary_a, coalesce(sum(primary_b), 0) AS primary_b,
       coalesce(sum(override), 0) AS override, coalesce(sum(support), 0) AS support,
       coalesce(sum(advisory), 0) AS advisory, coalesce(sum(out_of_scope), 0) AS out_of_scope,
       coalesce(sum(unallocated), 0) AS unallocated, count(*) FILTER (negative) AS n_negative,
       coalesce(sum(a.balance) FILTER (negative), 0)::DECIMAL(24, 2) AS negative_balance
FROM (SELECT *, out_of_scope / nullif(balance, 0) < -0.000001 AS negative FROM {{receivables_allocation}}) a
GROUP BY ROLLUP (tier, entity)
