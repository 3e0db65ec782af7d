WITH ledger AS (
    SELECT entity AS account_entity, entity AS source_entity, customer, invoice, txn_type,
           coalesce(sum(outstanding), 0)::DECIMAL(24, 2) AS outstanding
    FROM {{keyed_ledger}} GROUP BY ALL
), lines AS (
    SELECT account_entity, source_entity, customer, invoice, txn_type,
           coalesce(sum(amount_due), 0)::DECIMAL(24, 2) AS amount_due,
           coalesce(sum(price), 0)::DECIMAL(24, 2) AS price, coalesce(sum(tax), 0)::DECIMAL(24, 2) AS tax
    FROM {{keyed_lines}} GROUP BY ALL
), matched AS (
    SELECT *, CASE WHEN price IS NULL THEN 'ledger_only' WHEN outstanding IS NULL THEN 'lines_only'
                   ELSE 'both' END AS status,
           CASE WHEN status = 'both' THEN list_transform([amount_due, price + tax, price], lambda a: (
               (abs(a) < 0.5 AND abs(outstanding) < 0.5)
               OR (10 * a * sign(outstanding) > 9 * abs(outstanding)
                   AND 10 * a * sign(outstanding) < 11 * abs(outstanding)))::INT) END AS tied
    FROM ledger FULL JOIN lines USING (account_entity, source_entity, customer, invoice, txn_type)
)
SELECT account_entity, source_entity, customer, invoice, txn_type, status, outstanding, amount_due, price, tax,
       tied[1] AS ties_due, tied[2] AS ties_price_tax, tied[3] AS ties_price
FROM matched
