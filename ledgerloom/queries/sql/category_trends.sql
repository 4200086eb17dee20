WITH monthly AS (
    SELECT first_category AS category, month_start, sum(amount)::DECIMAL(22, 2) AS amount
    FROM ledger_rows
    WHERE kind = 'expense'
    GROUP BY first_category, month_start
)
SELECT m.*, m.amount::DOUBLE / nullif(sum(m.amount) OVER (PARTITION BY m.month_start), 0)::DOUBLE AS month_share,
    p.amount AS prior_month_amount, y.amount AS prior_year_amount
FROM monthly m
LEFT JOIN monthly p ON p.category = m.category AND p.month_start = m.month_start - INTERVAL 1 MONTH
LEFT JOIN monthly y ON y.category = m.category AND y.month_start = m.month_start - INTERVAL 12 MONTH
