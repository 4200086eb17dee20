SELECT i.txn_date, i.category, envelope, amount, payee,
    e.txn_date AS expense_date, e.category AS expense_category, (i.txn_date - e.txn_date)::INT AS days_between
FROM raw_income i
JOIN raw_expense e USING (payee, envelope, amount)
WHERE amount > 0 AND days_between BETWEEN 0 AND 30
QUALIFY row_number() OVER (PARTITION BY i.txn_date, i.category, envelope, amount ORDER BY e.txn_date DESC, e.category) = 1
