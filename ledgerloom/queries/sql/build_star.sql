SELECT kind, txn_date, payee_id, category_id, envelope_id, amount, p.payee, c.category, e.envelope
FROM ledger_rows l
LEFT JOIN dim_payee p ON p.payee = l.payee
LEFT JOIN dim_category c ON c.category = l.first_category
LEFT JOIN dim_envelope e ON e.envelope = l.envelope
