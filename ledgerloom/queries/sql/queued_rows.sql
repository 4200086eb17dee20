-- The parsed rows meant for a ledger, once each, with filled keys and their request if they have one.
SELECT DISTINCT load_id, seq, kind, txn_date, coalesce(category, '') AS category, coalesce(envelope, '') AS envelope,
    amount, payee, description, source_file, requested_at,
    (txn_date IS NULL OR amount IS NULL OR abs(amount) >= 10000000000) AS is_bad
FROM parsed_txns
LEFT JOIN load_requests USING (load_id)
WHERE kind IN ('expense', 'income')
