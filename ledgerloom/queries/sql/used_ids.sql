-- One row per stored fact and id that it has.
SELECT *
FROM (
    SELECT kind, txn_date, amount, unnest(['payee', 'category', 'envelope']) AS dimension,
        unnest([payee_id, category_id, envelope_id]) AS member_id
    FROM stored_facts
)
WHERE member_id IS NOT NULL
