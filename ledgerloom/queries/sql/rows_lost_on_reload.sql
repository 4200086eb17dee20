WITH last_loads AS (
    SELECT kind, source_file, last(load_id ORDER BY requested_at, load_id) AS load_id
    FROM load_summary
    JOIN load_requests USING (load_id, source_file)
    WHERE accepted
    GROUP BY ALL
), claims AS (
    SELECT source_file, kind, txn_date, category, envelope, amount, payee, description
    FROM dedupe_load_rows SEMI JOIN last_loads USING (kind, load_id)
    UNION ALL
    SELECT source_file, kind, txn_date, category, envelope, amount, payee, description
    FROM ledger_rows ANTI JOIN last_loads USING (kind, source_file)
)
SELECT * FROM claims ANTI JOIN load_ledgers USING (kind, txn_date, category, envelope, amount)
