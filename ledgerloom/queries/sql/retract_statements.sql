SELECT kind, txn_date, category, envelope, amount, payee, description, source_file, loaded_at
FROM ledger_rows
SEMI JOIN statement_files USING (source_file)
