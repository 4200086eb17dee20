WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY source_file, kind) AS rows_blocked FROM typed_rows WHERE kind != 'skip'
)
SELECT source_file, seq, reason, page, kind, date_text, amount_text, rows_blocked
FROM (
    SELECT *, 'bad_date' AS reason FROM counted WHERE txn_date IS NULL
    UNION ALL
    SELECT *, if(amount_text IS NULL, 'missing_amount', 'bad_amount') FROM counted WHERE amount IS NULL
)
