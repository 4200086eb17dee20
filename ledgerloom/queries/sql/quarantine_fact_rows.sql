SELECT *
FROM (
    SELECT *, amount <= 0 AS bad_amount,
        payee_id IS NOT NULL AND payee_id NOT IN (SELECT payee_id FROM stage_payee) AS bad_payee,
        category_id IS NOT NULL AND category_id NOT IN (SELECT category_id FROM stage_category) AS bad_category,
        envelope_id IS NOT NULL AND envelope_id NOT IN (SELECT envelope_id FROM stage_envelope) AS bad_envelope
    FROM stored_facts
)
WHERE bad_amount OR bad_payee OR bad_category OR bad_envelope
