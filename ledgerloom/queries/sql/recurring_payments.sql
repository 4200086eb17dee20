WITH paid AS (
    SELECT payee, category, envelope, txn_date, sum(amount)::DECIMAL(22, 2) AS spent,
        txn_date - lag(txn_date) OVER (PARTITION BY payee, category, envelope ORDER BY txn_date) AS gap
    FROM raw_expense
    WHERE payee IS NOT NULL AND amount > 0
    GROUP BY payee, category, envelope, txn_date
)
SELECT payee, category, envelope, count(*) AS payment_days, min(txn_date) AS first_date, max(txn_date) AS last_date,
    arg_max(spent, txn_date) AS last_amount, (max(txn_date) + INTERVAL 1 MONTH)::DATE AS next_due
FROM paid
GROUP BY payee, category, envelope
HAVING count(*) >= 6 AND 4 * count(*) FILTER (gap BETWEEN 26 AND 35) >= 3 * count(gap)
