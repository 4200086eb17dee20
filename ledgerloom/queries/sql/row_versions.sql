-- Every version of a ledger row, with the turn of the request that starts it and of the one that ends it.
WITH turns AS (
    SELECT load_id, kind, source_file, requested_at, dense_rank() OVER (ORDER BY requested_at, load_id) AS turn
    FROM load_summary
    JOIN load_requests USING (load_id, source_file)
    WHERE accepted
), versions AS (
    SELECT kind, txn_date, category, envelope, amount, load_id, source_file, payee, description, requested_at AS valid_from, turn
    FROM dedupe_load_rows
    JOIN turns USING (load_id, kind, source_file)
    UNION ALL
    SELECT kind, txn_date, category, envelope, amount, NULL, source_file, payee, description, loaded_at, 0 FROM ledger_rows
), endings AS (
    SELECT kind, txn_date, category, envelope, amount, v.turn, later.turn AS end_turn, later.valid_from AS valid_to,
        later.source_file AS end_file, 'replaced' AS end_reason
    FROM versions v
    JOIN versions later USING (kind, txn_date, category, envelope, amount)
    WHERE later.turn > v.turn
    UNION ALL
    SELECT kind, txn_date, category, envelope, amount, v.turn, later.turn, later.requested_at, source_file, 'deleted'
    FROM versions v
    JOIN turns later USING (kind, source_file)
    WHERE later.turn > v.turn
)
SELECT *
FROM versions
LEFT JOIN endings USING (kind, txn_date, category, envelope, amount, turn)
QUALIFY row_number() OVER (PARTITION BY kind, txn_date, category, envelope, amount, turn ORDER BY end_turn, end_reason DESC) = 1
