WITH centres AS (
    SELECT first_category, list(amount ORDER BY amount)[(count(*) + 1) // 2] AS median_amount
    FROM ledger_rows
    WHERE kind = 'expense'
    GROUP BY first_category
    HAVING count(*) >= 30
), measured AS (
    SELECT *, abs(amount - median_amount)::DECIMAL(22, 2) AS distance
    FROM ledger_rows
    JOIN centres USING (first_category)
    WHERE kind = 'expense'
), spreads AS (
    SELECT first_category, list(distance ORDER BY distance)[(count(*) + 1) // 2] AS median_deviation
    FROM measured
    GROUP BY first_category
)
SELECT txn_date, category, envelope, amount, payee, median_amount, median_deviation
FROM measured
JOIN spreads USING (first_category)
WHERE median_deviation > 0 AND amount - median_amount > 10 * median_deviation
