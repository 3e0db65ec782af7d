SELECT column_name, n_filled, n_rows - n_filled AS n_missing, n_rows
FROM (SELECT count(*) AS n_rows, count(nullif(COLUMNS(*)::VARCHAR, 'nan')) FROM bank_quarters)
UNPIVOT (n_filled FOR column_name IN (COLUMNS(* EXCLUDE (n_rows))))
