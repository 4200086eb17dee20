SELECT source_file, seq, kind, txn_date, payee, category, description, envelope, amount
FROM typed_rows
WHERE kind != 'skip'
