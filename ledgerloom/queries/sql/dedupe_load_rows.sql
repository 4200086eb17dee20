SELECT load_id, kind, txn_date, category, envelope, amount, seq, payee, description, source_file, count(*) OVER same_key AS merged_rows
FROM sound_rows
WINDOW same_key AS (PARTITION BY load_id, kind, txn_date, category, envelope, amount)
QUALIFY seq = max(seq) OVER same_key
