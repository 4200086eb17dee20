SELECT kind, source_file, count(*) AS row_count, sum(amount)::DECIMAL(22, 2) AS amount,
    min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM load_ledgers
GROUP BY ALL
