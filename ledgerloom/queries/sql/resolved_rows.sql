-- Ledger rows with the ids that the stored dimensions give them.
SELECT kind, txn_date,
    (SELECT min(payee_id) FROM stage_payee d WHERE d.payee = l.payee) AS payee_id,
    (SELECT min(category_id) FROM stage_category d WHERE d.category = l.first_category) AS category_id,
    (SELECT min(envelope_id) FROM stage_envelope d WHERE d.envelope = l.envelope) AS envelope_id,
    amount, loaded_at
FROM ledger_rows l
