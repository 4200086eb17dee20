WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY source_file) AS key_count
    FROM (SELECT DISTINCT source_file, kind, txn_date, category, envelope, amount FROM sound_rows)
)
SELECT a.source_file AS file_a, b.source_file AS file_b, count(*) AS shared_keys,
    min(txn_date) AS first_date, max(txn_date) AS last_date, a.key_count AS keys_a, b.key_count AS keys_b
FROM held a
JOIN held b USING (kind, txn_date, category, envelope, amount)
WHERE a.source_file < b.source_file
GROUP BY ALL
