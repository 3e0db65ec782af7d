-- The ledger with trimmed keys and padded entity codes.
SELECT lpad(trim(entity, ' '), greatest(3, length(trim(entity, ' ')))::INT, '0') AS entity,
       trim(customer, ' ') AS customer, trim(invoice, ' ') AS invoice, trim(txn_type, ' ') AS txn_type,
       reporting_entity, aging_bucket, outstanding
FROM ar_ledger
