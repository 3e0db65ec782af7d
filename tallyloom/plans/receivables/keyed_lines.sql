-- The line detail with trimmed keys and padded entity codes.
SELECT lpad(trim(account_entity, ' '), greatest(3, length(trim(account_entity, ' ')))::INT, '0') AS account_entity,
       lpad(trim(source_entity, ' '), greatest(3, length(trim(source_entity, ' ')))::INT, '0') AS source_entity,
       trim(customer, ' ') AS customer, trim(invoice, ' ') AS invoice, trim(txn_type, ' ') AS txn_type,
       sales_order, trim(product, ' ') AS product, price, tax, amount_due
FROM ar_lines
