-- The names that ledger rows put forward for the dimensions.
SELECT dimension, trim(label, ' ') AS member_name, kind, loaded_at
FROM (
    SELECT *, 'payee' AS dimension, payee AS label FROM ledger_rows
    UNION ALL SELECT *, 'category', category FROM ledger_rows WHERE regexp_matches(category, '^[A-ZА-Я]')
    UNION ALL SELECT *, 'envelope', envelope FROM ledger_rows
)
WHERE NOT contains(label, ',')
