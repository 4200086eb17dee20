SELECT kind, txn_date, category, envelope, amount, payee, description, source_file,
    coalesce(max(stored_at) OVER same_key, min(requested_at) OVER same_key) AS loaded_at
FROM (SELECT * RENAME (loaded_at AS stored_at) FROM ledger_rows UNION ALL BY NAME SELECT * FROM sound_rows)
WINDOW same_key AS (PARTITION BY kind, txn_date, category, envelope, amount)
QUALIFY row_number() OVER (same_key ORDER BY requested_at DESC NULLS LAST, load_id DESC, seq DESC) = 1
