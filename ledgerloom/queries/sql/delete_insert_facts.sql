WITH batch AS (
    SELECT * EXCLUDE (kind, loaded_at)
    FROM resolved_rows
    WHERE kind = 'expense' AND loaded_at >= TIMESTAMPTZ '2024-03-01 00:00:00+00'
)
SELECT * FROM stage_expense ANTI JOIN batch USING (txn_date, payee_id, category_id, envelope_id, amount)
UNION ALL
SELECT * FROM batch
