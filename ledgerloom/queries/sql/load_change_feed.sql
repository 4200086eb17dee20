SELECT kind, txn_date, category, envelope, amount,
    CASE WHEN o.source_file IS NULL THEN 'insert' WHEN n.source_file IS NULL THEN 'delete' ELSE 'update' END AS change_type,
    o.payee AS old_payee, n.payee AS new_payee,
    o.description AS old_description, n.description AS new_description,
    o.source_file AS old_source_file, n.source_file AS new_source_file
FROM ledger_rows o
FULL JOIN load_ledgers n USING (kind, txn_date, category, envelope, amount)
WHERE o.payee IS DISTINCT FROM n.payee
    OR o.description IS DISTINCT FROM n.description
    OR o.source_file IS DISTINCT FROM n.source_file
