SELECT later.txn_date, later.category, envelope, amount, payee,
    count(*) AS earlier_charges, max(earlier.txn_date) AS previous_date
FROM raw_expense later
JOIN raw_expense earlier USING (payee, envelope, amount)
WHERE amount > 0 AND later.txn_date - earlier.txn_date BETWEEN 1 AND 3
GROUP BY ALL
