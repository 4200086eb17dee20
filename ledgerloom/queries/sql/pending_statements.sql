SELECT source_file, last_modified, count(kind) AS ledger_rows, max(loaded_at) AS last_loaded_at, CASE
    WHEN last_modified IS NULL THEN 'missing'
    WHEN count(kind) = 0 THEN 'new'
    WHEN last_modified > max(loaded_at) THEN 'changed'
    ELSE 'current'
END AS status
FROM statement_files
FULL JOIN ledger_rows USING (source_file)
GROUP BY source_file, last_modified
