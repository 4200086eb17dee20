WITH statement_keys AS (
    SELECT DISTINCT source_file, kind, txn_date, coalesce(category, '') AS category, coalesce(envelope, '') AS envelope, amount
    FROM extract_transactions
    WHERE txn_date IS NOT NULL AND amount IS NOT NULL
), findings AS (
    SELECT s.source_file, kind,
        CASE WHEN l.source_file IS NULL THEN 'absent' WHEN l.source_file = s.source_file THEN 'owned' ELSE 'elsewhere' END AS finding
    FROM statement_keys s
    LEFT JOIN ledger_rows l USING (kind, txn_date, category, envelope, amount)
    UNION ALL
    SELECT source_file, kind, 'stale' FROM ledger_rows ANTI JOIN statement_keys USING (source_file, kind, txn_date, category, envelope, amount)
)
SELECT source_file, kind,
    count(*) FILTER (finding = 'owned') AS owned_keys,
    count(*) FILTER (finding = 'elsewhere') AS elsewhere_keys,
    count(*) FILTER (finding = 'absent') AS absent_keys,
    count(*) FILTER (finding = 'stale') AS stale_rows
FROM (SELECT source_file, unnest(['expense', 'income']) AS kind FROM (SELECT DISTINCT source_file FROM statement_words))
LEFT JOIN findings USING (source_file, kind)
GROUP BY ALL
