SELECT reporting_entity, aging_bucket, count(*) AS n_instalments,
       coalesce(sum(l.outstanding), 0)::DECIMAL(24, 2) AS balance, count(*) FILTER (status IS NULL) AS n_unmatched,
       coalesce(sum(l.outstanding) FILTER (status IS NULL), 0)::DECIMAL(24, 2) AS unmatched_balance
FROM {{keyed_ledger}} l
LEFT JOIN (SELECT *, account_entity AS entity FROM {{receivables_reconciliation}} WHERE status = 'both')
     USING (entity, customer, invoice, txn_type)
GROUP BY reporting_entity, aging_bucket
