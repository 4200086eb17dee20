WITH cells AS (
    SELECT kind, txn_date, unnest(['payee', 'category', 'description', 'envelope', 'source_file']) AS column_name,
        unnest([payee, category, description, envelope, source_file]) AS value
    FROM ledger_rows
), profiled AS (
    SELECT kind, unnest(['payee', 'category', 'description', 'envelope', 'source_file']) AS column_name
    FROM (SELECT unnest(['expense', 'income']) AS kind)
)
SELECT kind, column_name,
    count(txn_date) AS row_count,
    count(txn_date) - count(value) AS null_count,
    count(*) FILTER (value = '') AS empty_count,
    count(*) FILTER (value != trim(value, ' ')) AS padded_count,
    count(*) FILTER (contains(value, ',')) AS comma_count,
    count(*) FILTER (length(value) > 50) AS long_count,
    count(DISTINCT value) AS distinct_count,
    max(length(value))::INT AS max_length
FROM profiled
LEFT JOIN cells USING (kind, column_name)
GROUP BY ALL
