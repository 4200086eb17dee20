SELECT kind, txn_date, category, envelope, amount,
    row_number() OVER (PARTITION BY kind, txn_date, category, envelope, amount ORDER BY turn)::INT AS version_no,
    load_id, source_file, payee, description, valid_from, valid_to, end_reason
FROM row_versions
