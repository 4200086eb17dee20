WITH active_days AS (
    SELECT DISTINCT if(contains(source_file, '/'), split_part(source_file, '/', 1), '') AS folder, txn_date FROM ledger_rows
)
SELECT folder, txn_date + 1 AS gap_start, next_date - 1 AS gap_end, (next_date - txn_date - 1)::INT AS gap_days
FROM (SELECT *, lead(txn_date) OVER (PARTITION BY folder ORDER BY txn_date) AS next_date FROM active_days)
WHERE gap_days >= 21
