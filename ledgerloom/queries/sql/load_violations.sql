SELECT load_id, seq, reason, kind, txn_date, amount, source_file
FROM (
    SELECT *, 'null_date' AS reason FROM queued_rows WHERE txn_date IS NULL
    UNION ALL SELECT *, 'null_amount' FROM queued_rows WHERE amount IS NULL
    UNION ALL SELECT *, 'amount_overflow' FROM queued_rows WHERE abs(amount) >= 10000000000
    UNION ALL SELECT *, 'no_source' FROM queued_rows WHERE source_file IS NULL
)
